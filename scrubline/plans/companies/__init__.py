"""Jobs that derive company data from job postings."""

from scrubline.plans.companies.networks import (
    company_competitor_groups,
    company_name_clusters,
)
from scrubline.plans.companies.records import (
    company_master,
    company_rating_history,
    postings_fill_from_company,
    postings_top_employers,
)

__all__ = [
    "company_competitor_groups",
    "company_master",
    "company_name_clusters",
    "company_rating_history",
    "postings_fill_from_company",
    "postings_top_employers",
]
