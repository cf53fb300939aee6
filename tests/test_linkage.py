"""Tests for joining survey modules and persisting the linked tables."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from hearthlink.operators.linkage import join_modules
from hearthlink.operators.modules import (
    lowercase_column_names,
    harmonize,
    standardize_module_keys,
)
from hearthlink.plans import persons, persons_sql
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import WOMEN
from hearthlink.sources.sheets import read_sheet
from hearthlink.storage.keyed_table import KeyedTable
from tests.support.builders import day, make_df, write_tables
from tests.support.compare import assert_rows, run_sql
from tests.support.office import get_file_mtimes

JOIN_KEYS = ["k1", "k2"]


def nested_loop_join(modules: dict[str, list[tuple]]) -> list[tuple]:
    by_key = defaultdict(lambda: defaultdict(list))
    for code, rows in modules.items():
        for k1, k2, value in rows:
            by_key[k1, k2][code].append(value)
    return [
        (*key, *values)
        for key, values_by_module in by_key.items()
        for values in product(*(values_by_module[code] or [None] for code in modules))
    ]


@pytest.mark.parametrize(
    ("rows_per_slice", "order"), [(2_000, "abc"), (2_000, "cab"), (3, "abc")]
)
def test_join_modules_matches_nested_loop_join(spark, rows_per_slice, order):
    rng = random.Random(0)
    domains = [[None, None, 0, 1], [None, "", *"abcdefgh"], [None, 1, 2]]
    modules = {
        code: [tuple(map(rng.choice, domains)) for _ in range(size)]
        for code, size in {"a": 60, "b": 30, "c": 10}.items()
    }
    modules["a"] += [(None, None, 7)] * 20 + [(5, "only a", 7)] * 10
    modules["c"] += [(None, None, 8)] * 7
    tables = {
        code: make_df(spark, modules[code], "k1 int, k2 string, value int")
        for code in order
    }
    linked_df = join_modules(tables, JOIN_KEYS, rows_per_slice).select(
        *JOIN_KEYS, "value_a", "value_b", "value_c"
    )
    assert_rows(linked_df, nested_loop_join(modules))


def test_skewed_join_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    join_key = F.when(F.col("id") >= 60_000, F.col("id")).alias("key")
    members_df = session.range(180_000).select(join_key, F.lit("same").alias("member"))
    women_df = session.range(59_999, 61_000).select(
        join_key, F.col("id").alias("woman")
    )
    linked_df = join_modules({"hhm": members_df, "wo": women_df}, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    null_key_counts = (
        linked_df.filter(F.col("key").isNull())
        .groupBy("task")
        .agg(F.count("woman"))
        .collect()
    )
    assert sum(n for _, n in null_key_counts) == 60_000
    assert max(n for _, n in null_key_counts) < 20_000


def test_module_columns_are_case_insensitive_and_optional(spark):
    schema = "V003 double, SURVEY_ID string, V155 int, Cluster int, v002 int, s101 int"
    df = make_df(spark, [(3.0, "S", 2, 1, 2, 9)], schema)
    remapped_module = replace(WOMEN, names={**WOMEN.names, "cluster_no": "CLUSTER"})
    harmonized_df = harmonize(df, remapped_module).select(
        "cluster_no", "line_no", "test", "course"
    )
    assert_rows(harmonized_df, [(1, 3, 2, None)])
    assert_rows(
        standardize_module_keys(df, WOMEN),
        [("S", None, 2, 3, None, None, None, 2, None)],
    )


def test_rejects_columns_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="v001"):
        lowercase_column_names(spark.sql("SELECT 1 AS v001, 2 AS V001"))


def write_persons(folder, late_women=()):
    def make_rows(prefix, line_column, survey_ids, loaded_at):
        key = {f"{prefix}001": 1, f"{prefix}002": 1, line_column: 1}
        return [
            {"survey_id": survey_id, **key, "loaded_at": loaded_at}
            for survey_id in survey_ids
        ]

    return write_tables(
        folder,
        member_rows=make_rows("hv", "hvidx", "ABC", day(1)),
        women_rows=make_rows("v", "v003", "AB", day(1))
        + make_rows("v", "v003", late_women, day(100)),
    )


def test_rerun_reprocesses_only_incomplete_surveys(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    data_dir = write_persons(tmp_path / "first")
    out = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", interrupt)
        persons.link_surveys(spark, data_dir, str(out))
    # Simulate a partial file left by an interrupted write.
    (out / "persons" / "survey_id=A" / "part-torn.csv").write_text("cluster_no\n9,9")

    linked_df = persons.link_surveys(spark, data_dir, str(out))
    assert_rows(linked_df, run_sql(persons_sql.LINK_SURVEYS, data_dir))
    report_path = f"{out}/reports/unlinked_surveys"
    assert_rows(
        read_sheet(spark, report_path, "survey_id string, modules string"),
        [("C", "hhm")],
    )

    mtimes = get_file_mtimes(out / "persons" / "survey_id=A")
    data_dir = write_persons(tmp_path / "second", late_women="C")
    linked_df = persons.link_surveys(spark, data_dir, str(out))
    assert_rows(linked_df, run_sql(persons_sql.LINK_SURVEYS, data_dir))
    assert get_file_mtimes(out / "persons" / "survey_id=A") == mtimes


def test_relink_overwrites_only_changed_surveys(spark, tmp_path):
    data_dir = write_persons(tmp_path / "tables", late_women="BC")
    out = tmp_path / "out"
    expected_changes = [("A", False, 1, 1), ("B", True, 1, 2), ("C", True, 0, 1)]
    assert_rows(
        persons.relink_changed_surveys(spark, data_dir, str(out)), expected_changes
    )
    last_modified = {
        s: max(get_file_mtimes(out / "persons" / f"survey_id={s}").values())
        for s in "ABC"
    }
    assert last_modified["A"] < min(last_modified["B"], last_modified["C"])
    mtimes = get_file_mtimes(out)
    assert_rows(
        persons.relink_changed_surveys(spark, data_dir, str(out)), expected_changes
    )
    assert get_file_mtimes(out) == mtimes

    data_dir = write_persons(tmp_path / "more", late_women="BCC")
    tables = Inputs(spark, data_dir).module_tables
    linked_df, _ = persons.relink_touched_surveys(tables, str(out), day(50))
    assert_rows(linked_df, run_sql(persons_sql.LINK_SURVEYS, data_dir))
    rewritten_partitions = {
        path.parent.name for path in get_file_mtimes(out / "persons").keys() - mtimes
    }
    assert rewritten_partitions == {"survey_id=C"}


def test_upsert_is_independent_of_batching(spark, messy_dir, tmp_path):
    persons.upsert_person_rows(spark, messy_dir, str(tmp_path), since=day(150))
    stored_df = persons.upsert_person_rows(
        spark, messy_dir, str(tmp_path), since=day(20)
    )
    assert_rows(stored_df, run_sql(persons_sql.UPSERT_PERSON_ROWS, messy_dir))
    null_key_sql = f"FROM ({persons_sql.PERSONS}) WHERE cluster_no + household_no + line_no IS NULL"
    quarantined_df = read_sheet(
        spark, f"{tmp_path}/quarantine/person_rows", "module string"
    )
    assert quarantined_df.count() == len(run_sql(null_key_sql, messy_dir))
