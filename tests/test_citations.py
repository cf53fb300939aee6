"""Tests for extracting survey citations from notes. All notes are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlink.operators import citations
from tests.support.builders import make_df
from tests.support.compare import assert_rows

# Each case is (note, strict match, lenient match); a match is (country, period) or None.
CITATION_CASES = [
    ("Arland HWS 2014. Table 1", ("Arland", "2014"), ("Arland", "2014")),
    ("Arland HWS 2008-09. Table 1", ("Arland", "2008-09"), ("Arland", "2008-09")),
    ("Arland HWS 2016-2017.", ("Arland", "2016-2017"), ("Arland", "2016-2017")),
    ("Arland HWS 2000–01;", ("Arland", "2000–01"), ("Arland", "2000-01")),
    ("Arland HWS 2008-09", ("Arland", "2008"), ("Arland", "2008-09")),
    ("Arland HWS 2014", None, ("Arland", "2014")),
    ("Arland HWS 2014. 15 years", ("Arland", "2014."), ("Arland", "2014")),
    ("Arland HWS 20145.", ("Arland", "20145"), None),
    ("Arland  HWS 2014.", ("Arland", "HWS"), ("Arland", "2014")),
    ("Arland   HWS 2014.", ("Arland", ""), ("Arland", "2014")),
    ("Arland\xa0HWS 2014.", None, ("Arland", "2014")),
    ("\n Arland\tHWS 2014.", None, ("Arland", "2014")),
    ("Bélmark HWS 2010.", ("Bélmark", "2010"), ("Bélmark", "2010")),
    ("Be\u0301lmark HWS 2010.", None, ("Bélmark", "2010")),
    ("Upper Coria HWS 2010.", None, ("Upper Coria", "2010")),
    ("Oldland HWS 2010. Arland HWS 2011.", ("Newland", "2010"), ("Newland", "2010")),
    ("Source: Arland HWS 2010.", None, None),
    ("Arland hws 2010.", None, None),
    ("Arland Census 2009.\nArland HWS 2010.", None, None),
    ("", None, None),
    (None, None, None),
]


def apply_citation_rule(spark, rule, notes, marker="HWS"):
    submissions_df = make_df(spark, enumerate(notes), "row_no bigint, note string")
    return rule(submissions_df, marker, {"Oldland": "Newland"}).drop("note")


def test_strict_rule(spark):
    citations_df = apply_citation_rule(
        spark, citations.strict_citations, [case[0] for case in CITATION_CASES]
    )
    assert_rows(
        citations_df,
        [(n, *case[1]) for n, case in enumerate(CITATION_CASES) if case[1]],
    )


def test_lenient_rule(spark):
    citations_df = apply_citation_rule(
        spark, citations.lenient_citations, [case[0] for case in CITATION_CASES]
    )
    assert_rows(
        citations_df,
        [(n, *case[2]) for n, case in enumerate(CITATION_CASES) if case[2]],
    )


def test_marker_is_matched_literally(spark):
    notes = ["Arland M.S 2014.", "Arland MxS 2014.", "Arland HWS 2014."]
    for rule in (citations.strict_citations, citations.lenient_citations):
        assert_rows(
            apply_citation_rule(spark, rule, notes, marker="M.S"),
            [(0, "Arland", "2014")],
        )


def pieces(*choices: str):
    return st.lists(st.sampled_from(choices), min_size=1, max_size=3).map("".join)


citation_like_notes = st.tuples(
    pieces("A", "é", "_", "²", "\u0301"),
    pieces(" ", " ", "\t", "\xa0", "\x1c"),
    st.sampled_from(["HWS ", "HWS\n"]),
    pieces("20", "1", "٣"),
    pieces("-", " ", ".", "😀", "7"),
    pieces("15", ".", " ", "x", "😀"),
).map("".join)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(citation_like_notes, min_size=25, max_size=60))
def test_strict_rule_matches_python_regex_unicode_classes(spark, notes):
    matches = (re.match(r"(\w+\s+HWS\s\d+\W*\d+)\W", note) for note in notes)
    tokens_by_row = {n: match[1].split(" ") for n, match in enumerate(matches) if match}
    expected = [
        (n, tokens[0], tokens[2])
        for n, tokens in tokens_by_row.items()
        if len(tokens) > 2
    ]
    assert_rows(apply_citation_rule(spark, citations.strict_citations, notes), expected)


def test_fuzzy_country_match_is_accent_sensitive_and_case_insensitive(spark):
    countries = [("XB", "Arlund"), ("XA", "Arland"), ("XC", "Bélmark")]
    names = ["ARLUND", "Arlend", "Arlend", "Belmrk", "Belmk", "Q"]
    schema = "iso3 string, country_name string"
    citations_df = make_df(spark, [(None, name) for name in names] + countries, schema)
    assert_rows(
        citations.fuzzy_match_countries(
            citations_df, make_df(spark, countries, schema)
        ),
        [
            ("ARLUND", 1, "Arlund", "XB", 0),
            ("Arlend", 2, "Arland", "XA", 1),
            ("Belmrk", 1, "Bélmark", "XC", 2),
            ("Belmk", 1, None, None, None),
            ("Q", 1, None, None, None),
        ],
    )


def test_frequent_sources_ignore_null_and_empty_sources(spark):
    notes = [
        " Census. x",
        "CENSUS ; y",
        "Register, z",
        "Estimate",
        *[None, ". x", " "] * 5,
    ]
    submissions_df = make_df(spark, [(note,) for note in notes], "note string")
    assert_rows(
        citations.find_frequent_sources(submissions_df, one_in=2), [("census", 2)]
    )
