import random
import zlib
from statistics import fmean

import pytest

from scrubline.llm import jobs
from scrubline.llm.quality import score_quality, train_quality_model
from scrubline.llm.tables import CORPUS_TABLES, load_corpus_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import create_dataframe


def make_junk_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


def make_training_data(spark, labels):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            (
                random_text(rng, 150)
                if doc_id % 2
                else make_junk_text(random_text(rng, 150))
            ),
        )
        for doc_id in range(60)
    ]
    return make_documents(spark, rows), create_dataframe(
        spark, labels, CORPUS_TABLES["labels"]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        *make_training_data(spark, [(doc_id, doc_id % 2) for doc_id in range(60)])
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_dir):
    labels_df = load_corpus_table(spark, large_sample_dir, "labels")
    rows = (
        jobs.quality_scores(spark, large_sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert fmean(row.predicted for row in held_out if row.quality) > 0.98
    assert fmean(row.predicted for row in held_out if not row.quality) < 0.1
    assert fmean((row.score - row.quality) ** 2 for row in held_out) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    models = []
    for flip_held_out in (False, True):
        labels = [
            (
                doc_id,
                (doc_id + flip_held_out * (zlib.crc32(str(doc_id).encode()) % 3 == 1))
                % 2,
            )
            for doc_id in range(60)
        ]
        for name, df in zip(
            ("documents", "labels"), make_training_data(spark, labels), strict=True
        ):
            df.write.parquet(f"{tmp_path}/{flip_held_out}/{name}.parquet")
        models.append(jobs.fit_quality_model(spark, f"{tmp_path}/{flip_held_out}"))
    assert models[0] == models[1]


def test_long_text_is_scored_without_truncation(model):
    clean_score, junk_suffix_score = model.scores(
        [LONG_TEXT.encode(), (LONG_TEXT[:50_000] + make_junk_text(LONG_TEXT)).encode()]
    )
    assert junk_suffix_score < 0.5 < clean_score


def test_edge_case_rows_are_all_scored_on_text_only(spark, model):
    rows = score_quality(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["size"] for row in rows} == {
        "extra"
    }
    assert [row.score for row in rows] == pytest.approx(
        model.scores([(row.text or "").encode() for row in rows])
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        (
            [
                (1, 1),
                (1, 1),
                (3, 1),
                (None, 0),
                (2, None),
                (4, 7),
                (6, 0),
                (6, 1),
                (99, 0),
            ],
            3 / 4,
        ),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    assert train_quality_model(*make_training_data(spark, labels)).scores(
        [b"", b"any text"]
    ) == pytest.approx(score)


def test_trains_on_edge_case_rows(spark):
    labels_df = create_dataframe(
        spark, [(1, 0), (2, 0), (4, 1), (6, 1), (7, 1)], CORPUS_TABLES["labels"]
    )
    assert (
        0
        < train_quality_model(make_edge_case_documents(spark), labels_df).scores(
            [b"any text"]
        )[0]
        < 1
    )
