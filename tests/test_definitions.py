"""Check that every exact query returns the same rows as its reference SQL definition.

Each query runs on sample, empty and edge-case tables. The edge-case runs force the plans used for large tables.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.awkward_data import write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import LARGE_DATA_CONF
from tillroll.cli import discover_queries
from tillroll.definitions import sql_definitions
from tillroll.session import settings
from tillroll.workspace import scratch_scope

QUERIES = discover_queries()
DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(empty_dir, empty=True)
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, each in its own session, since small jobs leave most cores idle."""

    def run_query(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        with settings(
            session, LARGE_DATA_CONF if tables == "awkward" else {}
        ), scratch_scope():
            return QUERIES[name](session, folders[tables]).toArrow()

    # The first streaming query would start the callback server, but concurrent starts could race.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = run_sql(folders[tables], DEFINITIONS[name])
    assert expected.num_rows or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)
