"""Jobs for profiling, comparison and spec-driven cleaning of any dataset, and jobs covering both built-in datasets."""

from scrubline.plans.datasets.cleaning import dataset_clean_by_spec
from scrubline.plans.datasets.documented import dataset_cleaning_notes
from scrubline.plans.datasets.drift import dataset_compare_deliveries
from scrubline.plans.datasets.inference import dataset_infer_cleaning_rules
from scrubline.plans.datasets.lookups import dataset_discover_lookups
from scrubline.plans.datasets.warehouse import dataset_clean_in_catalog

__all__ = [
    "dataset_clean_by_spec",
    "dataset_clean_in_catalog",
    "dataset_cleaning_notes",
    "dataset_compare_deliveries",
    "dataset_discover_lookups",
    "dataset_infer_cleaning_rules",
]
