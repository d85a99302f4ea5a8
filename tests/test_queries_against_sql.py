"""Tests that each named query matches its declared schema and its DuckDB reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartloom.execution import get_checkpoint_root
from tests.support import QUERIES, STATEMENTS, rows_in_shape

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def runs(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def get_source_dirs(name):
        if name not in STATEMENTS:
            return [small_dir]
        # Skip empty input for training, which raises without itemsets (covered by the job tests).
        return [small_dir, odd_dir] + (
            [] if name == "train_association_rules" else [empty_dir]
        )

    get_checkpoint_root(spark)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        name: {
            folder: pool.submit(rows_in_shape, spark, name, folder)
            for folder in get_source_dirs(name)
        }
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_rows_on_generated_data(
    runs, name, small_dir
):
    assert runs[name][small_dir].result()
