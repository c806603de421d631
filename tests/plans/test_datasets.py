"""Tests for spec-driven cleaning and spec inference."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, rand, rint, when

from scrubline.plans import datasets
from scrubline.plans.datasets.cleaning import apply_spec, clean_dataset
from scrubline.plans.datasets.inference import inspect_table, propose_spec
from scrubline.plans.datasets.relations import find_relations
from scrubline.plans.datasets.spec import ColumnSpec, DatasetSpec, Imputation
from scrubline.sources.readers import SchemaError, load
from tests.support import create_dataframe, collect_sorted_rows

FLAT_FEE = Imputation("lookup", "depot", {"south": 9})
PARCELS = DatasetSpec(
    "parcels",
    [
        ColumnSpec("code", required=True),
        ColumnSpec(
            "depot", mapping={"n": "North"}, use_mapping_sheet=True, fallback="other"
        ),
        ColumnSpec(
            "kilos",
            source="weight",
            extract="(.*)kg",
            type="number",
            impute=[Imputation("median", "depot")],
        ),
        ColumnSpec(
            "fee", type="number", impute=[FLAT_FEE, Imputation("formula", "kilos * 2")]
        ),
        ColumnSpec(
            "sent", type="date", date_formats=["dd.MM.yyyy"], fallback="2000-01-01"
        ),
    ],
    placeholders=["?"],
    drop_repeated_rows=True,
)


def test_clean_dataset_applies_counts_and_documents_every_step_type(spark, output_dir):
    rows = [("a", "N", "1kg", "5", "01.02.2024")] * 2 + [
        ("b", " North", "3kg", "?", None)
    ]
    rows += [
        ("c", "North", "?", "x", "31.02.2024"),
        ("d", "S", "8kg", None, None),
        ("e", "?", None, "1", None),
    ]
    raw_df = create_dataframe(
        spark,
        [*rows, ("?",) * 5],
        "code string, depot string, weight string, fee string, sent string",
    )
    mapping_schema = (
        "mapping_id long, field_name string, from_label string, to_label string"
    )
    counts_df = clean_dataset(
        raw_df,
        PARCELS,
        output_dir,
        create_dataframe(spark, [(1, "depot", "s", "South")], mapping_schema),
    )

    accepted_df = spark.read.parquet(f"{output_dir}/parcels/cleaned/accepted")
    fallback_date = date(2000, 1, 1)
    assert collect_sorted_rows(
        accepted_df.select("code", "depot", "kilos", "fee", "sent")
    ) == [
        ("a", "North", 1, 5, date(2024, 2, 1)),
        ("b", "North", 3, 6, fallback_date),
        ("c", "North", 2, 4, fallback_date),
        ("d", "South", 8, 9, fallback_date),
        ("e", "other", 3, 1, fallback_date),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/parcels/cleaned/reason_counts")
    ) == [("no_code", 1)]
    assert ("parcels", "depot", 2, 2, 0, 1, 0) in collect_sorted_rows(counts_df)
    assert (
        DatasetSpec.from_json(Path(output_dir, "parcels/docs/spec.json").read_text())
        == PARCELS
    )
    notes = Path(output_dir, "parcels/docs/notes.md").read_text()
    assert (
        "Gaps are computed as `kilos * 2`." in notes
        and "2 kept, 0 mapped, 3 imputed" in notes
    )


def test_invalid_spec_raises_descriptive_errors(spark):
    with pytest.raises(ValueError, match="unknown type"):
        ColumnSpec("fee", type="money")
    with pytest.raises(ValueError, match="unknown imputation"):
        Imputation("guess", "depot")
    with pytest.raises(SchemaError, match="column weight is absent"):
        apply_spec(
            create_dataframe(
                spark, [], "code string, depot string, fee string, sent string"
            ),
            PARCELS,
        )


def test_bundled_specs_account_for_every_distinct_row(spark, odd_dir, output_dir):
    counts = datasets.dataset_clean_by_spec(spark, odd_dir, output_dir).collect()
    for name in ("cafe_transactions", "job_postings"):
        (accepted_count,) = {sum(row[2:]) for row in counts if row.dataset == name}
        quarantined_count = spark.read.parquet(
            f"{output_dir}/{name}/cleaned/quarantined"
        ).count()
        assert (
            accepted_count + quarantined_count
            == load(spark, odd_dir, name).distinct().count()
        )


def test_proposed_spec_recovers_masked_values(spark, output_dir):
    rng = random.Random(1)
    rows = []
    expected_rows = []
    for key in range(600):
        net = rng.randrange(10**4)
        tax = rng.randrange(10**4)
        due_date = date(2024, 3, rng.randint(1, 31))
        amounts = [str(net), str(tax), str(net + tax)]
        if key % 4 == 0:
            amounts[key % 3] = "tbd"
        rows.append((f"bill {key}", *amounts, due_date.strftime("%m/%d/%Y")))
        expected_rows.append((f"bill {key}", net, tax, net + tax, due_date))
    raw_df = create_dataframe(
        spark, rows, "bill string, net string, tax string, gross string, due string"
    )
    propose_spec(raw_df, "bills", output_dir)
    spec = DatasetSpec.from_json(
        Path(output_dir, "bills/proposal/spec.json").read_text()
    )
    assert sorted(apply_spec(raw_df, spec).drop("provenance").collect()) == sorted(
        expected_rows
    )


def test_finds_relations_among_many_columns(spark):
    random_df = spark.range(8000).select(
        *[rint(rand(seed * 99) * 1000).alias(f"n{seed}") for seed in range(20)]
    )
    sparse_product = when(col("n0") < 100, col("n5") * col("n6"))
    numeric_df = random_df.withColumns(
        {"sum": col("n1") + col("n2"), "product": sparse_product}
    )
    assert find_relations(numeric_df, 0.9) == [
        (1, ("n1", "+", "n2", "sum")),
        (1, ("n5", "*", "n6", "product")),
    ]


def test_infers_known_cleaning_rules_from_sample_tables(spark, sample_dir):
    report = datasets.dataset_infer_cleaning_rules(spark, sample_dir).collect()
    findings = {row.column_name: row for row in report}
    non_text_types = {
        row.column_name: row.proposed_type
        for row in report
        if row.proposed_type != "text"
    }
    numeric_types = dict.fromkeys(
        ["quantity", "price_per_unit", "total_spent", "founded"], "number"
    )
    assert non_text_types == {**numeric_types, "transaction_date": "date"}
    assert {"error", "unknown"} <= set(
        findings["item"].placeholders
    ) and "-1" in findings["founded"].placeholders
    assert (
        "unknown / not disclosed" in findings["revenue"].placeholders
        and "-1" not in findings["quantity"].placeholders
    )
    assert findings["transaction_date"].date_formats[0] == "yyyy-MM-dd"
    assert findings["total_spent"].formula == "`quantity` * `price_per_unit`"


def test_finds_very_sparse_relation_among_seven_columns(spark):
    random_df = spark.range(600_000).withColumns(
        {f"n{seed}": rint(rand(seed * 99) * 1000) for seed in range(5)}
    )
    numeric_df = random_df.withColumn(
        "product", when(col("id") % 20_000 == 7, col("n1") * col("n2"))
    )
    assert find_relations(numeric_df, 0.9) == [(1, ("n1", "*", "n2", "product"))]


def test_inference_keeps_flags_and_codes_as_text_and_detects_outlier_and_long_placeholders(
    spark,
):
    rng = random.Random(2)
    long_placeholder = (
        "Unknown / Not disclosed by the applicant for reasons that were never recorded"
    )
    generators = {
        **dict.fromkeys(
            ["paid", "sent", "signed"], lambda key: rng.choice(["yes", "no"])
        ),
        "account": lambda key: str(10**18 + key),
        "zip": lambda key: f"{key * 111:05d}",
        "age": lambda key: str(rng.randint(18, 90)) if key % 4 else "-999",
        "balance": lambda key: str(rng.randint(-3, 3)),
        "employer": lambda key: f"firm {key}" if key % 5 else long_placeholder,
    }
    rows = [[generate(key) for generate in generators.values()] for key in range(900)]
    columns = [
        finding.column
        for finding in inspect_table(
            create_dataframe(spark, rows, " string, ".join(generators) + " string")
        )
    ]
    assert [column.name for column in columns if column.type != "text"] == [
        "age",
        "balance",
    ]
    placeholders = {
        column.name: column.placeholders for column in columns if column.placeholders
    }
    assert placeholders == {"age": ["-999"], "employer": [long_placeholder.lower()]}
