"""Task count grows with the number of persons while task size stays bounded. All test data is synthetic."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hearthlink.estimates import record_matching
from hearthlink.estimates.record_matching import (
    match_unlinked_records,
    unlinked_interviews,
)
from hearthlink.plans import literacy, quality, quality_sql, weights
from hearthlink.plans.inputs import Inputs
from hearthlink.sources.tables import SCHEMAS, get_table_path
from hearthlink.storage.keyed_table import KeyedTable, make_aggregate_combiner
from hearthlink.streaming import backfills, backfills_sql
from tests.support.builders import (
    PERSON_SCHEMA,
    make_arrow_table,
    day,
    make_df,
    make_person,
    write_tables,
)
from tests.support.compare import assert_rows, run_sql

N_MEMBERS = 2000


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write a small dataset padded to 20 MB by long case IDs, with one duplicate and one wrong line number."""
    rng = np.random.default_rng(0)
    common_fields = {"survey_id": "S", "loaded_at": day(0)}
    base_member = common_fields | {"hv002": 1, "hvidx": 1, "hv104": 2}
    members = [
        base_member | {"hv001": n, "hv105": 15 + n % 35, "hhid": rng.bytes(5000).hex()}
        for n in [*range(N_MEMBERS), 1]
    ]
    women = [
        common_fields
        | {
            "v001": n,
            "v002": 1,
            "v003": 1 if n else 9,
            "v012": 15 + n % 35,
            "v155": n % 3,
        }
        for n in range(N_MEMBERS // 2)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("bulky"), women_rows=women)
    table = make_arrow_table(members, SCHEMAS["member_rows"])
    pq.write_table(
        table,
        get_table_path(data_dir, "member_rows"),
        row_group_size=100,
        compression="none",
    )
    return data_dir


@pytest.fixture
def one_core(spark):
    """Return a session that processes an entire table in a single task by default."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@contextmanager
def tasks_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    task_counts += [
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def test_coverage_is_scanned_and_grouped_in_small_tasks(one_core, bulky_dir):
    with tasks_by_stage(one_core) as task_counts:
        coverage_df = quality.linkage_coverage(one_core, bulky_dir)
        assert_rows(coverage_df, run_sql(quality_sql.LINKAGE_COVERAGE, bulky_dir))
    assert min(task_counts[:2]) >= 5


def test_smaller_split_size_is_respected_and_session_conf_is_unchanged(
    one_core, bulky_dir
):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1MB")
    one_core.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    conf_before = one_core.conf.getAll
    with tasks_by_stage(one_core) as task_counts:
        quality.linkage_coverage(one_core, bulky_dir).collect()
    assert min(task_counts[:2]) >= 19
    assert one_core.conf.getAll == conf_before


def test_unlinked_records_are_matched_and_reported_in_small_tasks(one_core, bulky_dir):
    inputs = Inputs(one_core, bulky_dir)
    with tasks_by_stage(one_core) as match_task_counts:
        links_df = match_unlinked_records(inputs.interviews, inputs.members)
    assert_rows(links_df.select("cluster_no", "line_no", "member_line_no"), [(0, 9, 1)])
    with tasks_by_stage(one_core) as report_task_counts:
        assert_rows(
            unlinked_interviews(inputs.interviews, inputs.members, links_df), []
        )
    assert sorted(match_task_counts)[-2] >= 5 and sorted(report_task_counts)[-2] >= 5


def test_interviews_are_repartitioned_before_fan_out(one_core, monkeypatch):
    monkeypatch.setattr(record_matching, "INTERVIEWS_PER_TASK", 1)
    interviews_df, members_df = (
        make_df(
            one_core,
            [make_person(module, n, 1, line_no) for n in range(30)],
            PERSON_SCHEMA,
        ).coalesce(1)
        for module, line_no in (("wo", 9), ("hhm", 1))
    )
    with tasks_by_stage(one_core) as task_counts:
        links_df = match_unlinked_records(interviews_df, members_df)
    assert_rows(
        links_df.select("cluster_no", "member_line_no"), [(n, 1) for n in range(30)]
    )
    assert max(task_counts) >= 30


def test_duplicate_keys_are_scanned_and_grouped_in_small_tasks(one_core, bulky_dir):
    with tasks_by_stage(one_core) as task_counts:
        duplicates_df = quality.duplicate_person_keys(one_core, bulky_dir)
        assert_rows(duplicates_df, [("S", 1, 1, 1, 2, 1, 0, 2, True)])
    assert min(task_counts[:2]) >= 5


@pytest.mark.parametrize(
    "job",
    [
        quality.cross_module_conflicts,
        literacy.literacy_by_mother,
        literacy.impute_literacy,
        weights.nonresponse_weights,
    ],
)
def test_other_person_level_aggregations_run_in_small_tasks(one_core, bulky_dir, job):
    with tasks_by_stage(one_core) as task_counts:
        job(one_core, bulky_dir).collect()
    assert max(task_counts) >= 5


def test_streamed_persons_are_staged_and_merged_in_small_tasks(
    one_core, bulky_dir, tmp_path
):
    links_df = backfills.stream_link_modules(one_core, bulky_dir, str(tmp_path))
    assert_rows(links_df, run_sql(backfills_sql.STREAM_LINK_MODULES, bulky_dir))
    for subdir in ("inbox/member_rows", "person_links/part-0"):
        assert len(list((tmp_path / subdir).rglob("*.parquet"))) >= 5


@pytest.mark.parametrize("combine, value", [(None, 2), (F.sum, 3)])
def test_large_keyed_table_is_merged_in_small_tasks(one_core, tmp_path, combine, value):
    combiner = combine and make_aggregate_combiner(["id"], {"value": combine})
    table = KeyedTable(
        one_core, str(tmp_path), "id bigint, value bigint", ["id"], combiner
    )
    for batch_value in (1, 2):
        table.merge(
            one_core.range(600_000).selectExpr(
                "nullif(id, 0) id", f"{batch_value}L value"
            )
        )
    assert table.read().rdd.getNumPartitions() >= 3
    assert_rows(table.read().groupBy("value").count(), [(value, 600_000)])
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 200_000
    )
