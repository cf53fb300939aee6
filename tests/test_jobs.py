"""Compare every job that has an exact result against an independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from hearthlink.jobs import discover_jobs
from tests.support.brute_force import BruteForce
from tests.support.compare import assert_rows, run_sql

JOBS = discover_jobs()
SAMPLE_TABLE_JOBS = [
    "close_coverage_gaps",
    "gap_manifest",
    "exchange_submission_csv",
    "scan_sas",
    "load_modules",
    "value_dictionary",
    "link_surveys",
    "literacy_rates",
    "import_raw_files",
    "convert_data_files",
    "ingest_person_tables",
]


def get_job_sql(name: str) -> str | None:
    """Return the job's reference query from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@cache
def brute_force(data_dir: str) -> BruteForce:
    return BruteForce(data_dir)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since one job leaves cores idle on tables this small."""

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [
        item.callspec.params
        for item in module_items
        if not item.get_closest_marker("skip")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (name, "messy_dir")
        for name in JOBS
        if get_job_sql(name) or hasattr(BruteForce, name)
    ]
    + [(name, "sample_dir") for name in SAMPLE_TABLE_JOBS],
)
def test_job_matches_reference(request, results, name, tables):
    actual = results[name, tables].result()
    data_dir = request.getfixturevalue(tables)
    if sql := get_job_sql(name):
        expected = run_sql(sql, data_dir)
        assert get_column_types(actual) == get_column_types(expected)
    else:
        expected = getattr(brute_force(data_dir), name)()
    assert_rows(actual, expected)
    assert len(actual) > 0
