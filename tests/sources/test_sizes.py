from pyspark.sql.functions import array, array_repeat, lit, repeat, struct

from scrubline.sources import sizes
from tests.support import get_executed_plan


def test_measures_decoded_size_of_flat_and_nested_columns(spark):
    text = repeat(lit("x"), 10_000).alias("text")
    for column in (text, struct(text), array(text), array_repeat(lit(0), 1250)):
        assert (
            1_000_000
            < sizes.measure_size_bytes(spark.range(100).select(column.alias("cell")))
            < 1_100_000
        )


def test_broadcasts_join_side_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 1000)
    left_df = spark.range(500)
    small_df = spark.range(10)
    large_df = spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        left_df.join(sizes.with_join_hint(small_df), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        left_df.join(sizes.with_join_hint(large_df), "id")
    )
