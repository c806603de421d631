"""Test the postings profiling and analysis jobs on small inputs with hand-computed results."""

from datetime import datetime

from scrubline.plans import postings
from tests.support import assert_rows_match_tuples, make_posting


def make_postings_with_values(column, values):
    return [make_posting(key, **{column: value}) for key, value in enumerate(values)]


def test_missing_profile_uses_raw_valid_values_and_breaks_ties_by_smallest(run):
    long_text = "a long text " * 20
    descriptions = [
        None,
        "  ",
        "-1 ",
        "Unknown / Secret",
        " -1",
        "Zé",
        "ZÉ ",
        long_text,
        long_text.upper(),
    ]
    profile_df = run(
        postings.postings_missing_profile,
        job_postings=make_postings_with_values("job_description", descriptions),
    )
    assert profile_df.count() == 13
    assert_rows_match_tuples(
        profile_df.filter("column_name IN ('job_description', 'sector')"),
        ("job_description", 1, 1, 1, 1, 5, 2, 240, 97.6, long_text.rstrip(), 2),
        ("sector", 9, 0, 0, 0, 0, None, None, None, None, None),
    )


def test_format_census_reports_count_and_smallest_example_per_pattern(run):
    locations = ["Velm, QX", "Åby, DK", "Velm 12 ", "", None]
    patterns_df = run(
        postings.postings_format_census,
        job_postings=make_postings_with_values("location", locations),
    )
    assert_rows_match_tuples(
        patterns_df.filter("column_name = 'location'"),
        ("location", "a, a", 2, 0.4, "Velm, QX"),
        ("location", "a 9 ", 1, 0.2, "Velm 12 "),
        ("location", "", 1, 0.2, ""),
        ("location", None, 1, 0.2, None),
    )


def test_role_review_compares_keyword_roles_with_latest_non_null_label(run):
    titles = [
        "Data Analyst",
        "Analytics Lead ",
        "Data Analyst",
        "Baker",
        None,
        "Data Analyst",
    ]
    labels = [
        (0, "other"),
        (0, "analytics"),
        (0, None),
        (1, "analytics"),
        (2, "software"),
        (3, "other"),
    ]
    reviews = [
        (key, *label)
        for key, label in enumerate([*labels, (4, "other"), (5, None), (99, "other")])
    ]
    assert_rows_match_tuples(
        run(
            postings.postings_role_review,
            job_postings=make_postings_with_values("job_title", titles),
            posting_reviews=reviews,
        ),
        ("Data Analyst", "analytics", 2, 2 / 3, "analytics lead"),
        ("Data Analyst", "software", 1, 1 / 3, "data analyst"),
        (None, "other", 2, 1.0, "baker"),
    )


def test_flags_sectors_that_differ_from_most_frequent_in_industry(run):
    pairs = [
        ("Banks", "Finance"),
        ("BANKS ", "finance "),
        ("Banks", "Retail"),
        ("Banks", "-1"),
        ("Toys", "Retail"),
    ]
    pairs += [
        ("Toys", "Media"),
        ("Unknown", "Media"),
        ("Unknown", "Retail"),
        ("Ships", "Transport"),
    ]
    raw_postings = [
        make_posting(key, industry=industry, sector=sector)
        for key, (industry, sector) in enumerate(pairs)
    ]
    assert_rows_match_tuples(
        run(postings.postings_sector_conflicts, job_postings=raw_postings),
        (2, "banks", "retail", "finance", 2 / 3),
        (4, "toys", "retail", "media", 0.5),
    )


def test_skill_demand_uses_first_posting_per_vacancy(run):
    raw_postings = [
        make_posting(
            1, job_description="PYTHON, excellent", salary_estimate="$10K-$20K"
        ),
        make_posting(
            2,
            job_title="ANALYST ",
            job_description="spark",
            scraped_at=datetime(2024, 1, 1),
        ),
        make_posting(
            3, location="Velm", job_description="python", salary_estimate="$30k - $50k"
        ),
        make_posting(
            4, location="Oss", job_description="python on aws", salary_estimate="-1"
        ),
        make_posting(5, location="Remote"),
    ]
    assert_rows_match_tuples(
        run(postings.postings_skill_demand, job_postings=raw_postings),
        ("2024-Q2", "python", 3, 0.75, 27.5),
        ("2024-Q2", "excel", 1, 0.25, 15.0),
        ("2024-Q2", "aws", 1, 0.25, None),
        *[
            ("2024-Q2", skill, 0, 0.0, None)
            for skill in ("spark", "hadoop", "big data", "tableau")
        ],
    )


def test_lineage_maps_each_posting_to_its_cleaned_row(run):
    raw_postings = [
        make_posting(1, salary_estimate="$10K-$20K"),
        make_posting(2, salary_estimate="$15K-$30K", job_title="ANALYST "),
        make_posting(3, salary_estimate="-1", job_description="reworded"),
        make_posting(4, salary_estimate="$1K-$2K", location="Oss"),
    ]
    assert_rows_match_tuples(
        run(postings.postings_clean_lineage, job_postings=raw_postings),
        (1, 1, 2, 10.0, 20.0, 10.0, 30.0),
        (2, 1, 2, 15.0, 30.0, 10.0, 30.0),
        (3, 3, 1, None, None, 10.0, 30.0),
        (4, 4, 1, 1.0, 2.0, 1.0, 2.0),
    )


def test_analysis_table_ignores_salary_outlier_and_parses_all_location_formats(run):
    shared_fields = {
        "location": "Velm QX",
        "headquarters": "Oss,ZB",
        "company_name": "Velmor\n4.5",
    }
    raw_postings = [
        make_posting(1, salary_estimate="$60K-$66K", **shared_fields),
        make_posting(2, salary_estimate="$50K-$66000K", **shared_fields),
        make_posting(3, salary_estimate="$62K-$70K", **shared_fields),
        make_posting(
            4,
            salary_estimate="$9K-$1K",
            location="Velm, Marr County, qx",
            headquarters="Åby, Norland",
        ),
        make_posting(
            5, location="Remote", headquarters="Ossia", company_name="Velmor 2020"
        ),
        make_posting(6, location="-1", headquarters="Oss, 061"),
    ]
    analysis_df = run(postings.postings_analysis_table, job_postings=raw_postings)
    assert_rows_match_tuples(
        analysis_df.select(
            "posting_id",
            analysis_df.colRegex("`location_.*|hq_.*|m.._salary|company_rating`"),
        ),
        (1, "Velm", "QX", "Oss", "ZB", "United States", 60.0, 70.0, 4.5),
        (4, "Velm", "QX", "Åby", None, "Norland", None, None, None),
        (5, "Remote", None, "Ossia", None, None, None, None, None),
        (6, None, None, "Oss", None, None, None, None, None),
    )
