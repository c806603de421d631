import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from scrubline.operators import joins
from tests.support import assert_same_rows, get_executed_plan, create_dataframe


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    return spark.range(6000).withColumn(
        "key", when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 997)
    )


@pytest.fixture
def table(spark):
    return create_dataframe(
        spark,
        [(key, f"entry {key}") for key in [None, *range(0, 997, 2)]],
        "key long, entry string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(either_route, rows, table, how):
    expected_df = rows.join(
        table.withColumnRenamed("key", "other"),
        col("key").eqNullSafe(col("other")),
        how,
    )
    assert_same_rows(
        joins.lookup_join(rows, table, ["key"], how), expected_df.drop("other")
    )


def test_hot_keys_match_when_join_key_types_differ(as_if_large, rows, table):
    int_key_df = table.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        joins.lookup_join(rows, int_key_df, ["key"]),
        joins.lookup_join(rows, table, ["key"]),
    )


def test_large_lookup_uses_sort_merge_join_without_partition_skew(
    as_if_large, rows, table
):
    joined_df = joins.lookup_join(rows.repartition(8), table, ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 1000


def test_group_aggregates_are_attached_to_every_row(spark, either_route):
    df = create_dataframe(
        spark, [("a", 1), ("a", 5), (None, 2), (None, None)], "label string, pay long"
    )
    actual_df = joins.with_group_aggregates(df, ["label"], pay=F.max("pay"))
    assert_same_rows(
        actual_df,
        create_dataframe(
            spark, [("a", 5), ("a", 5), (None, 2), (None, 2)], "label string, pay long"
        ),
    )


def test_lookup_join_supports_hundreds_of_columns(spark):
    wide_df = spark.range(2).selectExpr(
        "id", *[f"id + {i} AS c{i}" for i in range(300)]
    )
    assert joins.lookup_join(spark.range(1, 2), wide_df, ["id"]).first() == (
        1,
        *range(1, 301),
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_keys_are_salted_when_entries_exceed_broadcast_limit(
    as_if_large, rows, table, monkeypatch, how
):
    expected_df = joins.lookup_join(rows, table, ["key"], how)
    monkeypatch.setattr(joins, "HOT_ENTRY_BYTES", 0)
    salted_df = joins.lookup_join(rows, table, ["key"], how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert (
        salted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )
    assert_same_rows(salted_df, expected_df)


def test_precomputed_counts_identify_hot_keys_without_sampling(
    as_if_large, rows, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.0)
    joined_df = joins.Lookup(rows.groupBy("key").count(), ["key"], uses="count").join(
        rows.repartition(8)
    )
    assert (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        < 1000
    )
