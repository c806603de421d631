"""Every job with a SQL equivalent must return exactly the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from scrubline.catalog import JOBS, get_standalone_sql
from tests.support import assert_matches_sql, routes_of_huge_tables

JOBS_WITH_SQL = [name for name in JOBS if get_standalone_sql(name)]

# Orders with the same date may be assigned IDs in any order; ID assignment is tested separately.
NONDETERMINISTIC_COLUMNS = {"cafe_clean_orders": ["order_id"]}


def compare(spark, name, data_dir):
    assert_matches_sql(
        JOBS[name](spark, data_dir),
        data_dir,
        name,
        NONDETERMINISTIC_COLUMNS.get(name, ()),
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run all selected comparisons concurrently on one dataset, since a single small job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    execution_context = (
        routes_of_huge_tables(spark) if request.param == "odd_dir" else nullcontext()
    )
    with execution_context, ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare, spark, name, data_dir) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
