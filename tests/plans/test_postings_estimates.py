"""Validate the approximate and exploratory jobs against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from scrubline.catalog import get_standalone_sql
from scrubline.plans import postings
from tests.operators.test_near_duplicates import assert_links_valid_and_complete
from tests.support import make_posting, collect_sorted_rows, run_sql, write_rows

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT coalesce(month, 'all'), name, count(value), count(DISTINCT value)
    FROM (
        SELECT strftime(scraped_at, '%Y-%m') AS month, name, nullif(nullif(lower(rtrim(cell, ' ')), ''), '-1') AS value
        FROM job_postings UNPIVOT INCLUDE NULLS (cell FOR name IN (job_title, company_name, location, job_description))
    )
    GROUP BY name, ROLLUP (month)
"""


def query_keyed_postings(data_dir, columns, clauses=""):
    return collect_sorted_rows(
        run_sql(
            data_dir,
            f"SELECT {columns} FROM ({get_standalone_sql('keyed_postings')}) {clauses}",
        )
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, output_dir, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(
        postings.postings_approx_distinct(spark, data_dir, output_dir)
    )
    exact = collect_sorted_rows(run_sql(data_dir, EXACT_DISTINCT_COUNTS_SQL))
    assert actual == [
        (*row, pytest.approx(distinct_count, rel=0.05, abs=2))
        for *row, distinct_count in exact
    ]
    assert (
        spark.read.parquet(f"{output_dir}/summaries/posting_values").count()
        == len(actual) - 4
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_quantiles_are_input_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    columns = "lower(rtrim(location, ' ')), list(midpoint ORDER BY midpoint)"
    salaries_by_location = dict(
        query_keyed_postings(data_dir, columns, "WHERE midpoint IS NOT NULL GROUP BY 1")
    )
    actual = postings.postings_approx_salary_quantiles(spark, data_dir).collect()
    assert (
        len(actual) == len({row[:2] for row in actual}) == 5 * len(salaries_by_location)
    )
    for location, percentile, count, salary in actual:
        values = salaries_by_location[location]
        target_rank = count * percentile / 100
        tolerance = count / 100 + 1
        assert count == len(values) and salary in values
        assert (
            bisect_left(values, salary) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, salary) + tolerance
        )


def test_edited_reposts_match_all_pairs_comparison(spark, large_sample_dir):
    rows = query_keyed_postings(
        large_sample_dir, "posting_id, company, job_description"
    )
    links = collect_sorted_rows(
        postings.postings_edited_reposts(spark, large_sample_dir)
    )
    assert len(links) == len(rows)
    assert_links_valid_and_complete(
        [link for link in links if link[1:] != (None, None)], rows
    )


def test_groups_titles_into_families_with_canonical_title_and_keyword(spark, data_dir):
    counts = {
        "Data Scientist": 9,
        "Senior Data Scientist": 4,
        "Data Scientist II - Pricing": 2,
        "Engineer": 4,
    }
    counts |= {
        "Software Engineer": 8,
        "Barista": 6,
        "Head Barista (Nights)": 1,
        None: 2,
        "-1": 2,
    }
    titles = [title for title, count in counts.items() for _ in range(count)]
    write_rows(
        data_dir,
        "job_postings",
        [make_posting(key, job_title=title) for key, title in enumerate(titles)],
    )
    families_df = postings.postings_title_families(spark, data_dir)
    assert collect_sorted_rows(
        families_df.select("canonical_title", "postings", "keyword", "needs_rule")
    ) == [
        ("Barista", 7, "barista", True),
        ("Data Scientist", 15, "data scientist", False),
        ("Engineer", 4, "engineer", False),
        ("Software Engineer", 8, "software engineer", False),
    ]


def test_groups_long_title_with_its_variants(spark, data_dir):
    base_title = "Applied Machine Learning Research Scientist"
    titles = [base_title] * 6 + [f"{base_title} - Ads", f"Remote {base_title}"]
    write_rows(
        data_dir,
        "job_postings",
        [make_posting(key, job_title=title) for key, title in enumerate(titles)],
    )
    families_df = postings.postings_title_families(spark, data_dir)
    assert collect_sorted_rows(
        families_df.select("canonical_title", "postings", "keyword")
    ) == [(base_title, 8, base_title.lower())]
