"""Tests for license detection on notices that are not in the classifier's training data."""

import random

import numpy as np
import pytest

from hearthlink.llm import queries
from hearthlink.llm.licenses import scan_licenses, train_license_classifier
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    generate_prose,
    write_corpus,
)
from tests.support.compare import assert_rows

# All copyright holders and unknown licenses are fictional.
HELD_OUT_NOTICES = {
    "Copyright 2020 Ann Example. Code released under the MIT licence.": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    "This tool is licensed under the GNU General Public License, version 3.": ["GPL"],
    "The plugin is licensed under the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "The server is licensed under the GNU Affero General Public License v3.": ["AGPL"],
    "// SPDX-License-Identifier: BSD-2-Clause": ["BSD"],
    "Photos are licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "This page is licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "(c) 2019 Example Press. ALL RIGHTS RESERVED": ["proprietary"],
    "Licensed under the Frobnitz Public License, Version 2.0.": ["unknown"],
    "This font is released under the Quill License.": ["unknown"],
    "We reserved a table, and all of us knew our rights.": [],
    "The Apache lived in the Southwest.": [],
    "Er kam mit dem Zug und mit viel Gepäck.": [],
    "A general view of the public garden, free of weeds.": [],
}


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_license_classifier(documents(spark, texts.values()))


def test_classifies_known_licenses_unknown_licenses_and_plain_prose(spark, model):
    scanned = scan_licenses(documents(spark, HELD_OUT_NOTICES), model).collect()
    assert {row.text: row.licenses for row in scanned} == HELD_OUT_NOTICES
    assert np.count_nonzero(model.weights) < 0.2 * model.weights.size


def test_prediction_without_template_match_is_unknown(spark, model):
    (row,) = scan_licenses(
        documents(spark, ["See the Apache License."]), model
    ).collect()
    assert [(n.predicted, n.family) for n in row.notices] == [("Apache", "unknown")]


def test_line_wrapped_notice_is_parsed_as_one_paragraph(spark, model):
    text = "Intro\n\nPermission is hereby granted, free\nof charge, to any person\nobtaining a copy"
    (row,) = scan_licenses(
        documents(spark, [text]), model, paragraph_break=r"\n\s*\n"
    ).collect()
    assert [(n.paragraph_no, n.family) for n in row.notices] == [(1, "MIT")]


def test_job_detects_notices_regardless_of_position_or_frequency(
    spark, texts, tmp_path
):
    line = generate_prose(random.Random(0), 20_000).replace("\n", " ")
    licensed_texts = {
        -1: f"Released under the MIT License.\n{line}\n{line} All rights reserved."
    }
    licensed_texts |= {-n: "All rights reserved." for n in range(2, 300)}
    data_dir = write_corpus(tmp_path, documents=(texts | licensed_texts).items())
    assert_rows(
        queries.license_report(spark, data_dir).select(
            "doc_id", "licenses", "paragraphs"
        ),
        [(-1, "MIT,proprietary", "MIT:0,proprietary:2")]
        + [(-n, "proprietary", "proprietary:0") for n in range(2, 300)]
        + [(doc_id, "", "") for doc_id in texts],
    )


def test_handles_duplicates_null_ids_and_column_collisions(spark, model):
    rows = scan_licenses(
        make_edge_case_documents(spark, "All rights reserved."), model
    ).collect()
    notice_counts = [(row.doc_id, len(row.notices)) for row in rows]
    assert_rows(notice_counts, [(1, 1), (1, 1), (None, 1), (2, 0), (None, 0)])
    assert_columns_preserved(rows, "licenses", "notices")
