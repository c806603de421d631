"""Helpers for building small input tables and comparing results."""

import math
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType

from scrubline.catalog import get_standalone_sql
from scrubline.sources.files import Location
from scrubline.sources.schemas import SCHEMAS


def write_rows(data_dir, table, rows):
    """Append a Parquet file to an input table. Rows are tuples or dicts of their non-null fields."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"{uuid4().hex}.parquet"
    )


def make_posting(posting_id, **overrides):
    defaults = {
        "scraped_at": datetime(2024, 5, 1),
        "job_title": "Analyst",
        "company_name": "Velmor",
    }
    return {"posting_id": posting_id, **defaults, **overrides}


def make_sale(transaction_id, **overrides):
    defaults = {
        "item": "Tea",
        "quantity": "2",
        "total_spent": "3",
        "transaction_date": "2024-03-01",
    }
    return {"transaction_id": transaction_id, **defaults, **overrides}


def order(order_id, **overrides):
    return {
        "id": order_id,
        "item": "Tea",
        "total_spent": 3.0,
        "transaction_date": date(2024, 3, 1),
        **overrides,
    }


def make_order_change(change_id, order_id, hour, change_type="upsert", **overrides):
    ids = {"change_id": change_id, "order_id": order_id}
    return {
        **order(None, **overrides),
        **ids,
        "change_type": change_type,
        "changed_at": datetime(2024, 6, 1, hour),
    }


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_sql(data_dir, statement, tables=SCHEMAS):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in tables:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples, in an order that doesn't depend on floating-point noise."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row):
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _cells_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_rows_match_tuples(actual_df, *expected):
    assert_same_rows(
        actual_df,
        pa.table(
            [list(column) for column in zip(*expected, strict=True)], actual_df.columns
        ),
    )


def assert_matches_sql(actual_df, data_dir, name, ignored_columns=()):
    expected = run_sql(data_dir, get_standalone_sql(name))
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(
        actual_df.drop(*ignored_columns), expected.drop_columns(list(ignored_columns))
    )


def evaluate_expression(spark, expression, values, data_type="string", name="value"):
    """Evaluate the expression for each value of the column ``name`` and return the results in input order."""
    df = create_dataframe(spark, [(value,) for value in values], f"{name} {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, action):
    """Run the action and return Spark's metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    # In a long-running session, skipped stages are evicted from the status store immediately.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def count_input_and_shuffle_records(spark, action):
    """Run the action and return its input and shuffle write record counts, summed across stages."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


@contextmanager
def routes_of_huge_tables(spark):
    """Force large-table code paths on small inputs: no partition coalescing and no broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, ExitStack() as cleanup:
        patch.setattr("scrubline.sources.sizes.BROADCAST_BYTES", 0)
        patch.setattr("scrubline.operators.joins.HOT_KEY_SAMPLE", 0.5)
        patch.setattr("scrubline.operators.near_duplicates.SMALL_GROUP_BYTES", 0)
        for key, value in settings.items():
            spark.conf.set(key, value)
            cleanup.callback(spark.conf.unset, key)
        yield


@contextmanager
def stopped_before(target, after=0):
    """Inject and expect a failure on renaming to a path containing ``target``, once ``after`` such renames succeed."""
    original_rename = Location.rename
    renamed_paths = []

    def rename_or_fail(source, destination):
        if target in str(destination):
            if len(renamed_paths) == after:
                raise OSError("stopped for the test")
            renamed_paths.append(destination)
        original_rename(source, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Location, "rename", rename_or_fail)
        yield
