"""Jobs on raw cafe transactions: ingestion, cleaning, publishing, reports and audits."""

from scrubline.plans.cafe.cleaning import (
    cafe_changed_cells,
    cafe_clean_orders,
    cafe_enforce_types,
)
from scrubline.plans.cafe.intake import (
    cafe_csv_ingest,
    cafe_merge_resends,
    cafe_validate_and_quarantine,
)
from scrubline.plans.cafe.labels import (
    cafe_map_categories,
    cafe_resolve_label_chains,
    cafe_suggest_mappings,
)
from scrubline.plans.cafe.pricing import (
    cafe_impute_by_group,
    cafe_item_from_price,
    cafe_price_from_menu,
    cafe_suggest_menu_prices,
)
from scrubline.plans.cafe.publishing import cafe_publish_orders, cafe_raw_to_reports
from scrubline.plans.cafe.quality import (
    cafe_amount_mismatches,
    cafe_imputation_audit,
    cafe_imputation_backtest,
    cafe_missing_profile,
    cafe_quality_drift,
    cafe_revenue_bridge,
)
from scrubline.plans.cafe.redelivery import (
    cafe_reconcile_deliveries,
    cafe_replay_quarantine,
)
from scrubline.plans.cafe.reports import (
    cafe_item_contribution,
    cafe_location_distribution,
    cafe_monthly_report,
    cafe_payment_distribution,
)

__all__ = [
    "cafe_amount_mismatches",
    "cafe_changed_cells",
    "cafe_clean_orders",
    "cafe_csv_ingest",
    "cafe_enforce_types",
    "cafe_imputation_audit",
    "cafe_imputation_backtest",
    "cafe_impute_by_group",
    "cafe_item_contribution",
    "cafe_item_from_price",
    "cafe_location_distribution",
    "cafe_map_categories",
    "cafe_merge_resends",
    "cafe_missing_profile",
    "cafe_monthly_report",
    "cafe_payment_distribution",
    "cafe_price_from_menu",
    "cafe_publish_orders",
    "cafe_quality_drift",
    "cafe_raw_to_reports",
    "cafe_reconcile_deliveries",
    "cafe_replay_quarantine",
    "cafe_resolve_label_chains",
    "cafe_revenue_bridge",
    "cafe_suggest_mappings",
    "cafe_suggest_menu_prices",
    "cafe_validate_and_quarantine",
]
