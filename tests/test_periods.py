"""Tests for parsing and matching period labels as year ranges, and for label overrides."""

from hearthlink.operators import periods, reconcile
from hearthlink.sources.tables import SCHEMAS
from tests.support.builders import day, make_df
from tests.support.compare import assert_rows


def make_periods_df(spark, **labels: list[str]):
    rows = [
        (iso3, label)
        for iso3, country_labels in labels.items()
        for label in country_labels
    ]
    return make_df(spark, rows, "iso3 string, period_label string")


def test_parses_year_range_from_label(spark):
    year_ranges = {
        "2016": (2016, 2016),
        "2015-16": (2015, 2016),
        "1999-00": (1999, 2000),
    }
    year_ranges |= {
        "2015-15": (2015, 2015),
        "2015-14": (2015, 2114),
        "2016-2017": (2016, 2017),
    }
    invalid_labels = [
        "2017-2016",
        "2016\n",
        " 2016",
        "2015–16",
        "2015-6",
        "٢٠١٦",
        "",
        None,
    ]
    year_ranges |= dict.fromkeys(invalid_labels, (None, None))
    parsed_df = periods.with_years(make_periods_df(spark, X=list(year_ranges))).drop(
        "iso3"
    )
    assert_rows(parsed_df, [(label, *bounds) for label, bounds in year_ranges.items()])


def test_selects_best_overlapping_period(spark):
    held_df = make_periods_df(
        spark,
        A=["2016"],
        B=["2000"],
        C=["2015-16"],
        D=["2016-2017"],
        E=["2005", "HWS"],
        F=["2001-03"],
    )
    catalog_df = make_periods_df(
        spark,
        A=["2011", "2015-16"],
        B=["1996-97", "1999-00"],
        C=["2015", "2016", "2016"],
        D=["2016-17", "2016-2017"],
        E=["2006", "HWS"],
        F=["2000-02", "2003"],
    )
    assert_rows(
        periods.match_periods_by_overlap(held_df, catalog_df),
        [
            ("A", "2016", 1, "2015-16", 1),
            ("B", "2000", 1, "1999-00", 1),
            ("C", "2015-16", 2, "2016", 1),
            ("D", "2016-2017", 2, "2016-2017", 2),
            ("E", "2005", 0, None, None),
            ("E", "HWS", 0, None, None),
            ("F", "2001-03", 2, "2000-02", 2),
        ],
    )


def test_groups_transitive_overlaps_but_not_adjacent_years(spark):
    held_df = make_periods_df(spark, X=["2000-05", "2007"])
    catalog_df = make_periods_df(spark, X=["2001", "2005-06", "2007"])
    overlapping_rows = [
        ("X", label, 2000, 2006, 1, 2) for label in ("2000-05", "2001", "2005-06")
    ]
    assert_rows(
        periods.group_overlapping_periods(held_df, catalog_df),
        [*overlapping_rows, ("X", "2007", 2007, 2007, 1, 1)],
    )


def test_applies_latest_override_without_chaining(spark):
    override_rows = [
        (9, "X", "a", "outdated", day(1)),
        (1, "X", "a", "same day", day(2)),
        (2, "X", "a", "b", day(2)),
        (3, "X", "b", "c", day(2)),
        (4, "X", "d", "withdrawn", day(1)),
        (5, "X", "d", None, day(2)),
    ]
    overrides_df = make_df(spark, override_rows, SCHEMAS["match_overrides"])
    relabelled_df = reconcile.apply_label_overrides(
        make_periods_df(spark, X=["a", "d"], Y=["a"]), overrides_df
    )
    assert_rows(relabelled_df, [("X", "b"), ("X", "d"), ("Y", "a")])
