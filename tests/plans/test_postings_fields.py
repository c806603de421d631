"""Test posting field parsing and classification against hand-computed results."""

from pyspark.sql.functions import struct

from scrubline.plans.postings import fields
from scrubline.plans.postings.classification import classify
from tests.support import evaluate_expression, create_dataframe


def assert_parses(spark, source_column, columns, expected):
    actual = evaluate_expression(spark, struct(*columns), expected, name=source_column)
    assert dict(zip(expected, actual, strict=True)) == expected


def test_parses_salary(spark):
    expected = {
        "$90K-$109K(Employer est.)": (90, 109, "Employer"),
        " $87.5k - $70k": (87.5, 70, None),
        "$60K-$95K ( est.)": (60, 95, ""),
        "$60K-$95K )odd( est.)": (60, 95, None),
        "$45-$57 Per Hour (Employer est.)": (None, None, None),
        None: (None, None, None),
    }
    assert_parses(spark, "salary_estimate", fields.salary_columns().values(), expected)


def test_parses_company_and_rating(spark):
    expected = {
        "Velmor\n4.5": ("Velmor", 4.5, "velmor"),
        "Velmor 2020": ("Velmor ", 2020, "velmor 2020"),
        " Q7 ": (" Q7 ", None, "q7"),
        "4.2": ("4.2", None, "4.2"),
        "-1": ("-1", None, None),
    }
    assert_parses(
        spark,
        "company_name",
        [*fields.company_columns().values(), fields.company_key()],
        expected,
    )


def test_parses_location(spark):
    expected = {
        "Velm, Lake County, QX": ("Velm, Lake County", "QX"),
        "Velm QX": ("Vel", "QX"),
        "Velm,QX": ("Velm,QX", None),
        " Remote": (" Remote", None),
    }
    assert_parses(spark, "location", fields.location_columns().values(), expected)


def test_parses_headquarters(spark):
    expected = {
        "Velm, QX": ("Velm", "QX", "United state"),
        "Velm, Tarnia": ("Velm", None, "Tarnia"),
        "Velm,": ("Velm", "", "United state"),
        "Tarnia": (None, None, "arnia"),
        "-1": (None, None, None),
    }
    assert_parses(
        spark, "headquarters", fields.headquarters_columns().values(), expected
    )


def test_parses_company_size(spark):
    bands = fields.numeric_band_columns()
    columns = [
        fields.company_fact_columns()["company_size"],
        bands["min_employees"],
        bands["max_employees"],
    ]
    expected = {
        "26 TO 100 employees": ("26-100 ", 26, 100),
        "8000+ Employees": ("8000+", 8000, None),
        "many": ("", None, None),
        "unknown ": (None, None, None),
    }
    assert_parses(spark, "size", columns, expected)


def test_parses_revenue(spark):
    bands = fields.numeric_band_columns()
    columns = [
        fields.company_fact_columns()["revenue_usd"],
        bands["min_revenue"],
        bands["max_revenue"],
    ]
    expected = {
        "$2 to $8 million (USD)": ("2 to 8 million ", 2e6, 8e6),
        "$400 million to $1.1 billion (usd)": (
            "400 million to 1.1 billion ",
            4e8,
            1.1e9,
        ),
        "$12+ billion (USD)": ("12+ billion ", 12e9, None),
        "Less than $2 million (USD)": ("Less than 2 million ", 0, 2e6),
        "$ (USD)": (None, None, None),
        "Unknown / Not disclosed": (None, None, None),
    }
    assert_parses(spark, "revenue", columns, expected)


def classify_postings(spark, titles_and_descriptions, *columns):
    postings_df = create_dataframe(
        spark, titles_and_descriptions, "job_title string, job_description string"
    )
    return classify(postings_df).select(*columns).collect()


def test_classifies_level_and_role_from_title(spark):
    scientist_role = "Data Scientist / Applied Scientist"
    ml_role = "ML / AI Engineer or Scientist / Director"
    expected = [
        ("Sr. Data Scientist, NLP", "sr data scientist nlp", "Senior", ml_role),
        ("Data Scientist III", "data scientist sr", "Senior", scientist_role),
        ("Data Engineer II", "data engineer mid", "Mid-Level", "Data Engineer"),
        ("Data Analyst (I)", "data analyst jr", "Entry / junior", "Data Analyst"),
        ("Data Scientist I", "data scientist i", "Mid-Level", scientist_role),
        (
            "Manager, Data Science",
            "manager data science",
            "Manager / Director",
            scientist_role,
        ),
        ("Data Science Manager", "data science manager", "Mid-Level", scientist_role),
        ("Retail Analyst", "retail analyst", "Mid-Level", ml_role),
        ("Barista", "barista", "Mid-Level", None),
        (None, None, "Mid-Level", None),
    ]
    titles = [(title, None) for title, *_ in expected]
    assert (
        classify_postings(
            spark, titles, "job_title", "job_title_cleaned", "job_level", "job_role"
        )
        == expected
    )


def test_extracts_skills_and_fallback_level_from_description(spark):
    expected = {
        ("Analyst", "Excellent PYTHON, to lead others"): (
            "Lead / Principal",
            "python - excel ",
            ["python", "excel"],
        ),
        ("Jr Analyst", "Big Data for the director "): (
            "Entry / junior",
            "big-data ",
            ["big-data"],
        ),
        ("Analyst", "x" * 50_000 + "tableau"): ("Mid-Level", "tableau  ", ["tableau"]),
        ("Analyst", None): ("Mid-Level", "N/A", []),
    }
    assert classify_postings(
        spark, expected, "job_level", "job_requirements", "skills"
    ) == list(expected.values())
