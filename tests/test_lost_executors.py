"""Results must not change when shuffle output is lost and recomputed."""

import pytest

from scrubline.catalog import JOBS
from tests.support import collect_sorted_rows


def unregister_all_map_outputs(spark):
    """Unregister shuffle map outputs to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name", ["cafe_clean_orders", "postings_salary_index", "ledger_review_sample"]
)
def test_row_numbering_is_stable_after_executor_loss(spark, odd_dir, as_if_large, name):
    result_df = JOBS[name](spark, odd_dir)
    expected_rows = collect_sorted_rows(result_df)
    unregister_all_map_outputs(spark)
    assert collect_sorted_rows(result_df) == expected_rows
