import pytest
from pyspark.sql.functions import col, count

from scrubline.operators import validation
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "month string, cell string"
ROWS = [("may", "a"), ("may", "a"), ("june", None)]


def test_copy_validation_ignores_row_order(spark):
    source_df = create_dataframe(spark, ROWS, SCHEMA)
    copy_df = create_dataframe(spark, ROWS[::-1], SCHEMA)
    validation.require_same_rows(source_df, copy_df, "the copy")
    totals_df = validation.verify_copy_totals(
        source_df, copy_df, "month", [count("*").alias("rows")], "the copy"
    )
    assert collect_sorted_rows(totals_df) == [("june", 1), ("may", 2)]


@pytest.mark.parametrize(
    "damaged", [ROWS[1:], ROWS + ROWS[:2], [*ROWS[:2], ("june", "")], ROWS[:2]]
)
def test_copy_validation_detects_missing_duplicated_or_modified_rows(spark, damaged):
    source_df = create_dataframe(spark, ROWS, SCHEMA)
    copy_df = create_dataframe(spark, damaged, SCHEMA)
    with pytest.raises(validation.CopyMismatchError):
        validation.require_same_rows(source_df, copy_df, "the copy")
    with pytest.raises(validation.CopyMismatchError, match="where month is"):
        validation.verify_copy_totals(source_df, copy_df, "month", [], "the copy")


def test_quarantine_writes_accepted_and_rejected_rows_with_reason_counts(
    spark, output_dir
):
    df = create_dataframe(spark, [(1,), (2,), (4,), (None,)], "id long")
    failure_conditions = {"even": col("id") % 2 == 0, "large": col("id") > 3}
    assert collect_sorted_rows(
        validation.quarantine(df, ["id"], failure_conditions, output_dir)
    ) == [(2, "even"), (4, "even,large")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/accepted").select("id")
    ) == [(1,), (None,)]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/reason_counts")) == [
        ("even", 2),
        ("large", 1),
    ]


def test_check_numbering_counts_duplicate_and_skipped_ids(spark):
    ids_df = create_dataframe(
        spark,
        [(row_id,) for row_id in [-65, -1, 0, 63, 63, 63, 64, 200, None]],
        "id long",
    )
    assert collect_sorted_rows(validation.check_numbering(ids_df, "id")) == [
        ("repeated_id", 2),
        ("skipped_id", 260),
    ]
