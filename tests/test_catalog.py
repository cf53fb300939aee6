"""Tests for catalog page and URL list parsing. Malformed pages are synthetic."""

from hearthlink.plans.catalog import build_catalog
from hearthlink.plans.gaps import gap_manifest
from hearthlink.sources.catalog_pages import catalog_entries, find_invalid_pages
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.url_list import parse_urls, read_url_list
from tests.support.builders import day, make_df, page, write_tables
from tests.support.compare import assert_rows
from tests.support.office import COUNTRIES, entry, url_line


def make_pages_df(spark, *bodies):
    return make_df(spark, enumerate(bodies), "page_id bigint, body string")


def test_page_requires_valid_json_with_data_array(spark):
    valid = page({"SurveyNum": 1})
    invalid = [
        None,
        "",
        "<html>",
        valid[:-1],
        f"{valid} x",
        f"{valid}]",
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    invalid += ['{"Data": {}}', '{"Data": null}', '{"data": [{}]}', "{'Data': [{}]}"]
    pages_df = make_pages_df(spark, f" {valid}\n", page(), *invalid)
    assert_rows(catalog_entries(pages_df).select("page_id", "survey_num"), [(0, 1)])
    assert_rows(
        find_invalid_pages(pages_df).select("body"), [(body,) for body in invalid]
    )


def test_parses_integers_from_numbers_or_digit_strings(spark):
    cases = [
        (7, 7),
        (-7, -7),
        ("007", 7),
        (2**63 - 1, 2**63 - 1),
        (2**63, None),
        (7.5, None),
    ]
    cases += [(value, None) for value in ("-7", " 7", "7\n", "", "x", True, [7], None)]
    pages_df = make_pages_df(spark, page(*({"SurveyNum": value} for value, _ in cases)))
    expected = [
        (entry_no, parsed) for entry_no, (_, parsed) in enumerate(cases, start=1)
    ]
    assert_rows(catalog_entries(pages_df).select("entry_no", "survey_num"), expected)


def test_malformed_entry_does_not_affect_other_entries(spark):
    body = page(
        7, None, {"surveyid": "a"}, {"SurveyId": " b", "SurveyYearLabel": 2015, "X": {}}
    )
    assert_rows(
        catalog_entries(make_pages_df(spark, body)).select(
            "entry_no", "survey_id", "period_label"
        ),
        [(1, None, None), (2, None, None), (3, None, None), (4, " b", "2015")],
    )


def test_parses_url_list_with_crlf_line_endings(spark, tmp_path):
    lines = [
        "?surv_id=007&Filename=aDT.zip&surv_id=8&Filename=b.zip",
        "?Filename=aDT.ZIP&surv_id=1",
        "?Filename=aDT.zip&surv_id=9223372036854775808",
        "\t",
        "   ",
        "",
    ]
    (tmp_path / "urls.txt").write_bytes("\r\n".join(lines).encode())
    assert_rows(
        parse_urls(read_url_list(spark, str(tmp_path / "urls.txt"))),
        [
            (lines[0], 7, "ADT.ZIP", True),
            (lines[1], 1, None, False),
            (lines[2], None, "ADT.ZIP", False),
            ("\t", None, None, False),
        ],
    )


def test_invalid_inputs_are_quarantined_or_reported(spark, tmp_path):
    entries = [
        entry(1, "wo"),
        entry(1, "men", FileType="Other"),
        entry(2, "wo", country="PR"),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        catalog_countries=COUNTRIES,
        catalog_pages=[(1, day(0), page(*entries)), (2, day(0), "<html>")],
        url_list=[*map(url_line, entries), ("# comment",)],
    )
    out_dir = tmp_path / "out"

    def read_report(path: str, schema: str):
        return read_sheet(spark, str(out_dir / path), schema)

    assert build_catalog(spark, data_dir, str(out_dir)).count() == 3
    assert_rows(
        read_report("quarantine/pages", "page_id bigint, body string"), [(2, "<html>")]
    )
    assert_rows(
        read_url_list(spark, str(out_dir / "quarantine/urls")), [("# comment",)]
    )
    assert_rows(
        read_report("catalog_snapshot", "country_code string"),
        [("NA",), ("NA",), ("PR",)],
    )

    manifest_df = gap_manifest(spark, data_dir, str(out_dir))
    assert_rows(manifest_df.select("module_key"), [("XAA_2001_wo",), (None,)])
    assert_rows(
        read_report("reports/unknown_modules", "file_type string"), [("Other",)]
    )
    assert_rows(
        read_report("reports/gaps_without_code", "period_label string"), [("2002",)]
    )
