"""Tests for the pipeline stages and invariants shared by all corpus jobs. All PII is synthetic."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from hearthlink.llm import queries
from hearthlink.storage.scratch import materialize
from tests.llm.corpus import (
    INSULTS,
    assert_columns_preserved,
    make_edge_case_documents,
    words_in,
)
from tests.llm.test_packing import reference_token_ids
from tests.support.compare import assert_rows

NATIVE_JOBS = [
    queries.source_mix,
    queries.personal_data_report,
    queries.quality_verdicts,
    queries.license_report,
]
JOBS = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.sequence_packing,
    queries.toxicity_scores,
    queries.nearest_vectors,
    queries.quality_selection,
    queries.near_duplicates,
    *NATIVE_JOBS,
]


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    """Run all jobs concurrently on empty tables; map each to a future of (rows, executed plan)."""

    def run_job(job):
        result = job(spark, empty_dir)
        return result.collect(), result._jdf.queryExecution().executedPlan().toString()

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in JOBS}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(on_empty_tables, job):
    assert on_empty_tables[job].result()[0] == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_plan_has_no_python_udfs_or_cross_joins(on_empty_tables, job):
    _, plan = on_empty_tables[job].result()
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_each_stage_transforms_previous_stage_output(spark, texts, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        outputs.append(docs.collect())
    non_toxic, deduped, redacted, mixed, packed = outputs

    non_toxic_ids = {
        doc_id for doc_id, text in texts.items() if not {*words_in(text)} & {*INSULTS}
    }
    assert {row.doc_id for row in non_toxic} == non_toxic_ids
    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len({row.text for row in non_toxic})
    )

    pattern = r"ann@mail\.example|10\.1\.2\.3|4111 1111 1111 1111|\[(EMAIL|IP|CARD)\]"
    masked = [
        {r.doc_id: re.sub(pattern, "?", r.text or "") for r in rows}
        for rows in outputs[1:3]
    ]
    assert masked[0] == masked[1] and not any(
        re.search("[@0-9]", r.text or "") for r in redacted
    )
    assert all(row.n_chars == len(row.text or "") for row in redacted)

    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 3
    word_counts = [
        sum(len(words_in(row.text)) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01)

    assert sum(row.length for row in packed) == sum(
        len(reference_token_ids(row.text)) + 1 for row in mixed
    )
    assert_rows(corpus_pipeline.run(spark, corpus_dir), packed)


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([5, 2, 5, 3, 5])))
def test_stages_handle_duplicates_nulls_and_column_collisions(
    spark, empty_dir, number, n_rows
):
    name, stage = corpus_pipeline.STAGES[number]
    docs = make_edge_case_documents(spark, "write to ann@mail.example")
    rows = stage(spark, docs, empty_dir).collect()
    assert len(rows) == n_rows
    if name != "packing":
        assert rows[0].__fields__ == docs.columns
        assert_columns_preserved(rows)
