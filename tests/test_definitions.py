"""Test every entry point against its reference SQL and on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.cli import discover_entry_points
from cohortlens.definitions import has_sql_definition
from tests.comparing import assert_same_rows, run_reference_sql
from tests.records import write_tables

ENTRY_POINTS = discover_entry_points()


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit all selected cases to a thread pool up front, since one small query leaves most cores idle."""

    def run_entry_point(name, tables):
        return ENTRY_POINTS[name](spark.newSession(), folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_entry_point, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in ENTRY_POINTS if has_sql_definition(name)]
)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_result_matches_reference_sql(results, folders, name, tables):
    expected = run_reference_sql(name, folders[tables])
    assert (
        expected.num_rows or tables == "sample"
    ), "the awkward rows should exercise every definition"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", ENTRY_POINTS)
@pytest.mark.parametrize("tables", ["empty"])
def test_handles_empty_tables(results, folders, name, tables):
    actual = results[name, tables].result()
    if has_sql_definition(name):
        assert_same_rows(actual, run_reference_sql(name, folders[tables]))
    else:
        assert actual.num_rows == 0
