"""Tests for posting deduplication and the outputs of the postings jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from scrubline.operators.validation import CopyMismatchError
from scrubline.plans import companies, postings
from scrubline.plans.postings import exchange
from scrubline.plans.postings.cleaning import clean_postings
from scrubline.plans.postings.rules import PostingRules
from scrubline.sources.csv import read_csv
from scrubline.sources.readers import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_posting,
    collect_sorted_rows,
    stopped_before,
    write_rows,
)


def test_reposts_share_salary_range_and_are_deduplicated_unless_text_differs(
    spark, data_dir
):
    posting_rows = [
        make_posting(1, salary_estimate="$100K-$150K (Paygauge est.)"),
        make_posting(
            2, salary_estimate="$90K-$120K (paygauge est.)", job_title="ANALYST "
        ),
        make_posting(3, salary_estimate="$95K-$160K (Employer est.)"),
        make_posting(4, salary_estimate="$10K-$20K (Paygauge est.)", location="Remote"),
    ]
    write_rows(data_dir, "job_postings", posting_rows)
    cleaned_df = clean_postings(load(spark, data_dir, "job_postings"))
    assert collect_sorted_rows(
        cleaned_df.select(
            "job_title", "salary_estimation_method", "min_salary", "max_salary"
        )
    ) == [
        ("Analyst", "Employer", 90, 160),
        ("Analyst", "Paygauge", 10, 20),
        ("Analyst", "Paygauge", 90, 160),
    ]


def test_deduplication_ignores_trailing_spaces_unless_custom_rules_match_them(
    spark, data_dir
):
    descriptions = ["knows go", "knows Go ", "knows go  ", "knows sql", "knows SQL "]
    write_rows(
        data_dir,
        "job_postings",
        [
            make_posting(key, job_description=text)
            for key, text in enumerate(descriptions)
        ],
    )
    rules = PostingRules(
        skill_tokens={"go ": "go"},
        roles_by_title={},
        default_level="any",
        fallback_label="none",
    )
    cleaned_df = clean_postings(load(spark, data_dir, "job_postings"), rules)
    assert collect_sorted_rows(
        cleaned_df.select(
            "job_description", "job_requirements", "job_role", "job_level", "sector"
        )
    ) == [
        ("knows Go ", "go ", None, "any", "none"),
        ("knows go", "none", None, "any", "none"),
        ("knows sql", "none", None, "any", "none"),
    ]


def test_keyword_false_positive_report_uses_custom_rules(spark, data_dir):
    titles = ["Cook", "Cookie Baker", "Cookie Baker", "Cook, Cookies"]
    write_rows(
        data_dir,
        "job_postings",
        [make_posting(key, job_title=title) for key, title in enumerate(titles)],
    )
    false_positives_df = postings.postings_keyword_accidents(
        spark, data_dir, PostingRules(roles_by_title={"Kitchen": ["cook"]})
    )
    assert collect_sorted_rows(false_positives_df) == [
        ("Kitchen", "cook", "cookie", 2, "Cookie Baker")
    ]


def test_duplicating_every_posting_does_not_change_cleaned_output(spark, odd_dir):
    postings_df = load(spark, odd_dir, "job_postings")
    duplicated_df = postings_df.union(
        postings_df.withColumn("posting_id", col("posting_id") + 10**6)
    )
    assert_matches_sql(clean_postings(duplicated_df), odd_dir, "postings_clean")


def test_cleaned_table_is_published_atomically_and_never_overwritten(
    spark, data_dir, output_dir
):
    write_rows(data_dir, "job_postings", [make_posting(1)])
    with stopped_before("cleaned/job_postings"):
        postings.postings_clean(spark, data_dir, output_dir)
    assert not Path(output_dir, "cleaned/job_postings").exists()
    assert postings.postings_clean(spark, data_dir, output_dir).count() == 1
    with pytest.raises(FileExistsError):
        postings.postings_clean(spark, data_dir, output_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_csv_round_trip_preserves_postings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    original_df = load(spark, data_dir, "job_postings").drop("scraped_at")
    assert_same_rows(postings.postings_csv_round_trip(spark, data_dir), original_df)


def test_csv_round_trip_does_not_publish_table_when_row_is_lost(
    spark, odd_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(
        exchange, "read_csv", lambda *args: read_csv(*args).filter("posting_id != 7")
    )
    with pytest.raises(CopyMismatchError):
        postings.postings_csv_round_trip(spark, odd_dir, output_dir)
    assert not Path(output_dir, "raw/job_postings").exists()


def test_union_of_accepted_and_quarantined_postings_equals_input(
    spark, odd_dir, output_dir
):
    postings.postings_validate_and_quarantine(spark, odd_dir, output_dir)
    combined_df = spark.read.parquet(
        *[
            f"{output_dir}/validated/job_postings/{status}"
            for status in ("accepted", "quarantined")
        ]
    )
    assert_same_rows(combined_df.drop("reasons"), load(spark, odd_dir, "job_postings"))


def test_vacancy_upsert_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, output_dir
):
    with stopped_before("_commits", after=1):
        postings.postings_upsert_vacancies(spark, odd_dir, output_dir)
    for _ in range(2):
        vacancies_df = postings.postings_upsert_vacancies(spark, odd_dir, output_dir)
        assert_matches_sql(vacancies_df, odd_dir, "postings_upsert_vacancies")


def test_vacancy_upsert_counts_each_posting_once_when_input_grows(
    spark, data_dir, output_dir
):
    for posting_ids in (range(10, 20), [5, *range(20, 35)]):
        write_rows(
            data_dir,
            "job_postings",
            [
                make_posting(key, salary_estimate=f"${key}K-${key}K")
                for key in posting_ids
            ],
        )
        vacancies_df = postings.postings_upsert_vacancies(spark, data_dir, output_dir)
        assert_matches_sql(vacancies_df, data_dir, "postings_upsert_vacancies")


def test_company_rating_history_is_written_to_parquet(spark, odd_dir, output_dir):
    companies.company_rating_history(spark, odd_dir, output_dir)
    history_df = spark.read.parquet(f"{output_dir}/cleaned/company_rating_history")
    assert_matches_sql(history_df, odd_dir, "company_rating_history")
