"""Tests for model-based imputation: test set performance and absence of label leakage."""

import math
import random
from datetime import date
from statistics import fmean, median, mode

import pytest

from scrubline.plans import learning
from scrubline.plans.learning.postings import predict_roles
from scrubline.sources.readers import load
from tests.support import (
    create_dataframe,
    order,
    make_posting,
    collect_sorted_rows,
    write_rows,
)


def split(predictions_df):
    rows = predictions_df.collect()
    return [row for row in rows if row.subset == "train"], [
        row for row in rows if row.subset == "test"
    ]


def read_validation_metrics(spark, output_dir, model_name):
    return collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/models/{model_name}/validation")
    )


def compute_accuracies(predictions_df, label_col, prediction_col):
    train, test = split(predictions_df)
    majority_class = mode(row[label_col] for row in train)
    accuracy = fmean(row[prediction_col] == row[label_col] for row in test)
    return len(test), accuracy, fmean(row[label_col] == majority_class for row in test)


def test_role_model_beats_majority_baseline_and_saved_model_scores_new_postings(
    spark, sample_dir, output_dir
):
    predictions_df = learning.postings_learn_role(spark, sample_dir, output_dir)
    _, accuracy, baseline = metrics = compute_accuracies(
        predictions_df, "reviewed_role", "predicted_role"
    )
    assert accuracy >= baseline + 0.3
    assert read_validation_metrics(spark, output_dir, "role") == [
        pytest.approx(metrics)
    ]
    assert fmean(row.confidence for row in split(predictions_df)[1]) == pytest.approx(
        accuracy, abs=0.1
    )

    new_postings_df = create_dataframe(
        spark,
        [(1, "Data Engineer", None)],
        "posting_id long, job_title string, job_description string",
    )
    prediction = predict_roles(
        new_postings_df, spark.read.parquet(f"{output_dir}/models/role/model")
    ).first()
    assert (
        prediction.predicted_role == "data_engineering"
        and 0 < prediction.confidence <= 1
    )


def test_role_model_is_accurate_and_calibrated_on_large_sample(spark, large_sample_dir):
    _, test = split(learning.postings_learn_role(spark, large_sample_dir))
    accuracy = fmean(row.predicted_role == row.reviewed_role for row in test)
    assert accuracy > 0.92
    assert fmean(row.confidence for row in test) == pytest.approx(accuracy, abs=0.05)


def test_sector_model_beats_majority_baseline(spark, large_sample_dir, output_dir):
    predictions_df = learning.postings_learn_sector(spark, large_sample_dir, output_dir)
    _, accuracy, baseline = metrics = compute_accuracies(
        predictions_df, "stated_sector", "predicted_sector"
    )
    assert accuracy >= baseline + 0.2
    assert read_validation_metrics(spark, output_dir, "sector") == [
        pytest.approx(metrics)
    ]


def test_salary_model_beats_median_baseline(spark, sample_dir, output_dir):
    train, test = split(learning.postings_learn_salary(spark, sample_dir, output_dir))
    median_salary = median(row.stated_salary for row in train)
    mae = fmean(abs(row.predicted_salary - row.stated_salary) for row in test)
    baseline = fmean(abs(median_salary - row.stated_salary) for row in test)
    assert mae <= 0.7 * baseline
    assert read_validation_metrics(spark, output_dir, "salary") == [
        pytest.approx((len(test), mae, baseline), rel=0.01)
    ]


def test_ambiguous_item_model_beats_class_prior_baseline(
    spark, large_sample_dir, output_dir
):
    ledger_df = load(spark, large_sample_dir, "cafe_ledger")
    labels_df = ledger_df.selectExpr(
        "id", "lower(rtrim(item)) IN ('juice', 'smoothie') AS is_first"
    )
    train, test = split(
        learning.ledger_learn_ambiguous_item(spark, large_sample_dir, output_dir).join(
            labels_df, "id"
        )
    )
    metrics = []
    for pair in ("juorca", "smorsa"):
        prior, pair_test_rows = fmean(
            row.is_first for row in train if row.pair == pair
        ), [r for r in test if r.pair == pair]
        log_loss = fmean(
            -math.log(r.first_probability if r.is_first else 1 - r.first_probability)
            for r in pair_test_rows
        )
        baseline = fmean(
            -math.log(prior if row.is_first else 1 - prior) for row in pair_test_rows
        )
        assert log_loss <= 0.9 * baseline
        metrics.append(
            (
                pair,
                len(pair_test_rows),
                pytest.approx(log_loss),
                pytest.approx(baseline, rel=1e-3),
            )
        )
    assert read_validation_metrics(spark, output_dir, "ambiguous_item") == metrics


def write_training_data(data_dir, flipped_job):
    """Write tables whose text and month determine the labels, flipping the test labels for ``flipped_job``."""
    rng = random.Random(1)
    posting_rows = []
    reviews = []
    orders = []
    for key in range(1, 60):
        label = rng.randrange(2)
        role, salary, sector, item = (
            label ^ (key % 5 == 0 and name == flipped_job) for name in PREDICTIONS
        )
        text_fields = {
            "job_title": f"Title{label}",
            "job_description": f"about topic{label}",
            "company_name": f"Firm {key}x",
        }
        posting_rows.append(
            make_posting(
                key,
                **text_fields,
                sector=f"sector {sector}",
                salary_estimate=f"${50 + 50 * salary}K-$120K",
            )
        )
        reviews.append((key, key, f"role {role}"))
        orders.append(
            order(
                key,
                item=["Juice", "Cake"][item],
                transaction_date=date(2024, 1 + label, 5),
            )
        )
    ambiguous_orders = [
        order(98, item="juorca ", transaction_date=None),
        order(99, item="SmORSa"),
    ]
    write_rows(
        data_dir, "job_postings", [*posting_rows, make_posting(99, job_title=None)]
    )
    write_rows(data_dir, "posting_reviews", reviews)
    write_rows(data_dir, "cafe_ledger", orders + ambiguous_orders)
    return str(data_dir)


PREDICTIONS = {
    "postings_learn_role": ["posting_id", "predicted_role", "confidence"],
    "postings_learn_salary": ["posting_id", "predicted_salary"],
    "postings_learn_sector": ["company", "predicted_sector"],
    "ledger_learn_ambiguous_item": ["id", "first_probability", "predicted_item"],
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_held_out_labels_do_not_leak_and_rows_with_nulls_are_scored(
    spark, tmp_path, name
):
    data_dirs = write_training_data(tmp_path / "honest", None), write_training_data(
        tmp_path / "falsified", name
    )
    original_rows, flipped_rows = (
        collect_sorted_rows(
            getattr(learning, name)(spark, path).select(*PREDICTIONS[name])
        )
        for path in data_dirs
    )
    assert original_rows == flipped_rows
    assert len(original_rows) >= 60 and all(None not in row for row in original_rows)


def test_empty_training_set_yields_null_or_default_predictions(spark, data_dir):
    write_rows(
        data_dir,
        "job_postings",
        [make_posting(5, sector="Retail", salary_estimate="$1K-$2K")],
    )
    write_rows(data_dir, "posting_reviews", [(1, 5, "other"), (2, 6, "other")])
    write_rows(data_dir, "cafe_ledger", [order(5, item="Cake")])
    predictions = [
        getattr(learning, name)(spark, data_dir).select(*columns).first()
        for name, columns in PREDICTIONS.items()
    ]
    assert predictions == [
        (5, None, None),
        (5, None),
        ("velmor", None),
        (5, 0.5, "juice"),
    ]


def test_models_train_on_single_row(spark, data_dir):
    write_rows(
        data_dir,
        "job_postings",
        [make_posting(1, job_title=None, sector="Retail", salary_estimate="$1K-$2K")],
    )
    write_rows(data_dir, "posting_reviews", [(1, 1, "other")])
    write_rows(data_dir, "cafe_ledger", [order(1, item="Cake")])
    predictions = [
        getattr(learning, name)(spark, data_dir).select(*columns).first()
        for name, columns in PREDICTIONS.items()
    ]
    assert predictions[:3] == [(1, "other", 1.0), (1, 1.5), ("velmor", "retail")]
    assert 0 < predictions[3].first_probability <= 0.5


def test_classifiers_predict_hundreds_of_separable_classes(spark, data_dir):
    labels_by_id = {key: key // 5 for key in range(1300)}
    posting_rows = [
        make_posting(
            key,
            company_name=f"F{key}x",
            sector=f"s{label}",
            job_title=f"T{label}",
            job_description=f"on t{label}",
        )
        for key, label in labels_by_id.items()
    ]
    write_rows(data_dir, "job_postings", posting_rows)
    write_rows(
        data_dir,
        "posting_reviews",
        [(key, key, f"role {label}") for key, label in labels_by_id.items()],
    )
    roles_df = learning.postings_learn_role(spark, data_dir)
    sectors_df = learning.postings_learn_sector(spark, data_dir)
    assert roles_df.filter("predicted_role = reviewed_role").count() == 1300
    assert sectors_df.filter("predicted_sector = stated_sector").count() == 1300


def test_rare_company_in_large_vocabulary_affects_salary_prediction(spark, data_dir):
    typical_rows = [
        make_posting(
            key,
            company_name=f"Firm {key // 6}x",
            job_title=f"Title{key // 6}",
            salary_estimate="$90K-$110K",
        )
        for key in range(9000)
    ]
    rare_rows = [
        make_posting(key, company_name="Rare", salary_estimate="$290K-$310K")
        for key in (9001, 9002, 9003)
    ]
    write_rows(
        data_dir,
        "job_postings",
        [
            *typical_rows,
            *rare_rows,
            make_posting(9004, company_name="Rare"),
            make_posting(9006),
        ],
    )
    imputed_df = learning.postings_learn_salary(spark, data_dir).filter(
        "subset = 'impute'"
    )
    rare_company_salary, other_company_salary = (
        row.predicted_salary for row in sorted(imputed_df.collect())
    )
    assert rare_company_salary > 1.05 * other_company_salary
