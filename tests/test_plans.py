"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.operators import archives, survey_lookups
from hearthlink.operators.manifest import filter_by_surveys
from hearthlink.plans import (
    codebooks,
    data_files,
    literacy,
    persons,
    quality,
    reconciliation,
    submission,
)
from hearthlink.plans.archives import pending_archives, unpack_archives
from hearthlink.plans.codebooks_sql import DECODE_VALUE_LABELS
from hearthlink.plans.inputs import Inputs
from hearthlink.plans.persons_sql import LINK_SURVEYS
from hearthlink.storage.scratch import materialize
from hearthlink.storage.survey_folders import SurveyFolders
from tests.support.brute_force import BruteForce
from tests.support.builders import write_inbox_file
from tests.support.compare import assert_rows, run_sql
from tests.support.office import make_landed_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_inputs(df: DataFrame) -> str:
    """Return the input columns of every shuffle in the plan as a single string."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\d+\) Exchange\n(Input .*)", plan)
    assert inputs
    return " ".join(inputs)


@pytest.fixture
def cluster_like(spark):
    """Return a session configured to treat the small test tables as large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return session


@pytest.mark.parametrize(
    "job",
    [
        submission.extract_citations_lenient,
        submission.suggest_country_names,
        submission.frequent_note_sources,
        reconciliation.match_periods_overlap,
        quality.mother_chains,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, messy_dir, job):
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_final_plan(job(spark, messy_dir))
    )


def test_rates_read_four_columns_and_shuffle_once(spark, messy_dir):
    plan = get_final_plan(literacy.literacy_rates(spark, messy_dir))
    assert "ReadSchema: struct<survey_id:string,v005:bigint,v108:int,v155:int>" in plan
    assert plan.count("Exchange") == 1


def test_get_latest_copies_does_not_read_archive_bytes(spark, messy_dir):
    assert "zip_bytes" not in get_final_plan(
        archives.get_latest_copies(Inputs(spark, messy_dir).archives)
    )


def test_archive_bytes_are_not_shuffled(cluster_like, messy_dir):
    archives_df = Inputs(cluster_like, messy_dir).archives
    fetched_df = archives.fetch(cluster_like.range(5).toDF("archive_id"), archives_df)
    assert_rows(
        fetched_df.select("archive_id"), [(archive_id,) for archive_id in range(5)]
    )
    assert "hashpartitioning(archive_id" not in get_final_plan(fetched_df)


def test_saturated_filter_and_exceeded_broadcast_limit_preserve_results(
    cluster_like, messy_dir, monkeypatch
):
    monkeypatch.setattr(archives, "FILTER_WORDS", 1)
    monkeypatch.setattr(archives, "MAX_BROADCAST_WISHES", 10)
    for job in (data_files.load_modules, data_files.format_agreement, pending_archives):
        assert_rows(
            job(cluster_like, messy_dir), getattr(BruteForce(messy_dir), job.__name__)()
        )


def test_fetch_scans_only_file_containing_requested_archive(spark, tmp_path):
    for archive_id in range(3):
        write_inbox_file(
            tmp_path,
            "landed_archives",
            make_landed_rows([("a.zip", bytes([archive_id]))], archive_id),
        )
    table_dir = (tmp_path / "landed_archives").rename(
        tmp_path / "landed_archives.parquet"
    )
    requests_df = spark.range(1, 2).toDF("archive_id")
    fetched_df = archives.fetch(requests_df, Inputs(spark, str(tmp_path)).archives)
    # Corrupt the other files so that any attempt to scan them fails.
    for archive_id in (0, 2):
        (table_dir / f"{archive_id}.parquet").write_bytes(b"not Parquet")
    assert_rows(fetched_df, [(1, "A.ZIP", b"\x01")])


def test_large_member_list_is_unpacked_without_shuffling_bytes(
    cluster_like, messy_dir, monkeypatch
):
    monkeypatch.setattr(archives, "MAX_BROADCAST_WISHES", 100)
    requests_df = cluster_like.range(150).toDF("archive_id")
    batches = list(
        archives.fetch_in_batches(requests_df, Inputs(cluster_like, messy_dir).archives)
    )
    assert len(batches) == 2 and not any(
        "zip_bytes" in get_shuffle_inputs(batch_df) for batch_df in batches
    )
    assert_rows(
        unpack_archives(cluster_like, messy_dir),
        BruteForce(messy_dir).unpack_archives(),
    )


def test_label_decoding_joins_once_without_shuffling_interviews(
    cluster_like, messy_dir
):
    plan = get_final_plan(codebooks.decode_value_labels(cluster_like, messy_dir))
    assert "Exchange hashpartitioning" not in plan and plan.count("Join ") == 1


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_persons_are_never_shuffled_by_survey_id_alone(
    cluster_like, messy_dir, monkeypatch, max_broadcast
):
    linked_dfs = []
    monkeypatch.setattr(survey_lookups, "MAX_BROADCAST_SURVEYS", max_broadcast)
    monkeypatch.setattr(
        SurveyFolders, "replace", lambda _, rows: linked_dfs.append(rows)
    )
    persons.link_surveys(cluster_like, messy_dir)
    labelled_df = codebooks.decode_value_labels(cluster_like, messy_dir)
    for df, sql in (linked_dfs[0], LINK_SURVEYS), (labelled_df, DECODE_VALUE_LABELS):
        assert not re.search(
            r"hashpartitioning\(survey_id#\d+, \d+\)", get_final_plan(df)
        )
        assert_rows(df, run_sql(sql, messy_dir))
    if max_broadcast:
        assert get_final_plan(linked_dfs[0]).count("Exchange hashpartitioning") == 4


def test_counting_selected_surveys_prunes_other_partitions(spark, tmp_path):
    surveys_df = materialize(
        spark.range(3).selectExpr("string(id) AS key", "id"), "surveys"
    )
    folders = SurveyFolders(spark, str(tmp_path), surveys_df.schema, "key")
    folders.replace(surveys_df)
    # Add an unreadable file so that any scan of this partition fails.
    (tmp_path / "key=0" / "broken.csv.gz").write_text("not compressed")
    assert_rows(folders.sizes(surveys_df.filter("id > 0")), [("1", 1), ("2", 1)])


def test_large_survey_triggers_skew_join(cluster_like):
    join_key = (
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("survey_key")
    )
    skewed_df = cluster_like.range(100_000).select(join_key, "id")
    surveys_df = cluster_like.range(100).toDF("survey_key")
    assert "skew=true" in get_final_plan(
        filter_by_surveys(skewed_df, surveys_df).agg(F.sum("id"))
    )
