"""Maintenance, export and analysis jobs for the published order table."""

from scrubline.plans.ledger.analysis import (
    ledger_allocate_ambiguous,
    ledger_daily_revenue,
    ledger_item_month_trend,
    ledger_outlier_orders,
    ledger_revenue_cube,
)
from scrubline.plans.ledger.checks import ledger_check_constraints
from scrubline.plans.ledger.exports import cafe_csv_export, ledger_review_sample
from scrubline.plans.ledger.maintenance import (
    ledger_append_delivery,
    ledger_merge_corrections,
    ledger_restate_months,
)

__all__ = [
    "cafe_csv_export",
    "ledger_allocate_ambiguous",
    "ledger_append_delivery",
    "ledger_check_constraints",
    "ledger_daily_revenue",
    "ledger_item_month_trend",
    "ledger_merge_corrections",
    "ledger_outlier_orders",
    "ledger_restate_months",
    "ledger_revenue_cube",
    "ledger_review_sample",
]
