"""Data quality checks that the published orders are still valid after manual edits and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, rint

from scrubline.functions.text import is_one_of
from scrubline.operators.validation import check_numbering, count_violations
from scrubline.plans.cafe.rules import HALF_CENT, LABEL_COLUMNS, PLACEHOLDERS
from scrubline.sources.readers import load
from scrubline.sources.schemas import ORDER_COLUMNS


def check_orders(orders: DataFrame) -> DataFrame:
    """Count ``violations`` per check; row-level checks also report the lowest failing id as an ``example``."""
    price = col("item_price")
    quantity = col("quantity")
    total = col("total_spent")
    # Only the item column is nullable after cleaning.
    null_checks = {
        f"null_{name}": isnull(name) for name in ORDER_COLUMNS if name != "item"
    }
    placeholder_checks = {
        f"placeholder_{name}": is_one_of(name, [*PLACEHOLDERS, ""])
        for name in LABEL_COLUMNS
    }
    amount_checks = {
        "price_not_positive": price <= 0,
        "fractional_quantity": quantity != rint(quantity),
        "opposite_signs": quantity * total < 0,
        "total_off_price": F.abs(total - price * quantity) > HALF_CENT,
    }
    row_violations = count_violations(
        orders, "id", null_checks | placeholder_checks | amount_checks
    )
    return row_violations.unionByName(
        check_numbering(orders, "id"), allowMissingColumns=True
    )


def ledger_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published orders that violate each constraint the reports rely on."""
    return check_orders(load(spark, data_dir, "cafe_ledger"))
