"""Parsing, classification, deduplication and analysis jobs for scraped job postings."""

from scrubline.plans.postings.analysis_table import postings_analysis_table
from scrubline.plans.postings.classification import (
    postings_job_level,
    postings_job_requirements,
    postings_job_role,
    postings_keyword_accidents,
    postings_normalize_title,
)
from scrubline.plans.postings.cleaning import (
    postings_clean,
    postings_clean_lineage,
    postings_validate_and_quarantine,
)
from scrubline.plans.postings.exchange import postings_csv_round_trip
from scrubline.plans.postings.fields import (
    postings_company_facts,
    postings_numeric_bands,
    postings_parse_salary,
    postings_split_company,
    postings_split_headquarters,
    postings_split_location,
)
from scrubline.plans.postings.quality import (
    postings_approx_distinct,
    postings_format_census,
    postings_missing_profile,
    postings_sector_conflicts,
)
from scrubline.plans.postings.reposts import postings_edited_reposts
from scrubline.plans.postings.salaries import (
    postings_approx_salary_quantiles,
    postings_salary_benchmarks,
    postings_salary_clipping,
    postings_salary_index,
    postings_skill_demand,
)
from scrubline.plans.postings.tagging import (
    postings_dictionary_skills,
    postings_role_review,
    postings_rule_coverage,
    postings_tag_by_rules,
)
from scrubline.plans.postings.titles import postings_title_families
from scrubline.plans.postings.vacancies import postings_upsert_vacancies

__all__ = [
    "postings_analysis_table",
    "postings_approx_distinct",
    "postings_approx_salary_quantiles",
    "postings_clean",
    "postings_clean_lineage",
    "postings_company_facts",
    "postings_csv_round_trip",
    "postings_dictionary_skills",
    "postings_edited_reposts",
    "postings_format_census",
    "postings_job_level",
    "postings_job_requirements",
    "postings_job_role",
    "postings_keyword_accidents",
    "postings_missing_profile",
    "postings_normalize_title",
    "postings_numeric_bands",
    "postings_parse_salary",
    "postings_role_review",
    "postings_rule_coverage",
    "postings_salary_benchmarks",
    "postings_salary_clipping",
    "postings_salary_index",
    "postings_sector_conflicts",
    "postings_skill_demand",
    "postings_split_company",
    "postings_split_headquarters",
    "postings_split_location",
    "postings_tag_by_rules",
    "postings_title_families",
    "postings_upsert_vacancies",
    "postings_validate_and_quarantine",
]
