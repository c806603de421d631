import random
import shutil
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from scrubline.llm.tables import CORPUS_TABLES
from scrubline.plans.notes import NOTES_FILE
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text
from tests.support import create_dataframe, collect_sorted_rows, stopped_before

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a test corpus and return its directory.

    IDs 0-59 are high quality, 60-89 are junk, and 90 and 91 are an exact and a near duplicate of 0.
    The junk text and the email address are synthetic.
    """
    directory = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    texts = [random_text(rng, 200) for _ in range(60)]
    texts += [random_text(rng, 200).upper().replace(" ", "!! ") for _ in range(30)]
    texts += [texts[0], f"{texts[0]} and more"]
    texts[3] += " kim@mail.example.com"
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    make_documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels_df = create_dataframe(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(20, 85)],
        CORPUS_TABLES["labels"],
    )
    labels_df.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, output_dir, monkeypatch, capsys
):
    pieces = corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name in list(STAGES)[:-1]
    ]
    assert all(df.dtypes == make_documents(spark, []).dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (sorted(df.collect()) for df in stage_dfs)

    assert [row.doc_id for row in filtered] == [*range(60), 90, 91]
    assert deduplicated == filtered[:60]
    (changed,) = set(redacted) - set(deduplicated)
    assert (
        len(redacted) == 60
        and changed.text.endswith(" [EMAIL]")
        and changed.n_chars == len(changed.text)
    )
    assert set(mixed) <= set(redacted)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 37.5, "b": 15, "c": 7.5}, abs=0.6
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)
    assert (
        "Rows read: 62, written: 60."
        in Path(output_dir, "near_duplicates", NOTES_FILE).read_text()
    )

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    corpus_pipeline.main(["--data", corpus_dir, "--output", output_dir])
    num_tokens = sum(piece.length for piece in pieces)
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert (
        f"{num_tokens} tokens in {num_sequences} sequences" in capsys.readouterr().out
    )


def test_interrupted_run_resumes_and_new_documents_trigger_rerun(
    spark, corpus_dir, data_dir, output_dir, monkeypatch
):
    started_stages = []

    def make_passthrough_stage(name):
        return name, lambda spark, docs, sf_dir: started_stages.append(name) or docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_passthrough_stage("first"), make_passthrough_stage("second")],
    )
    shutil.copytree(corpus_dir, data_dir)
    with stopped_before("output/second"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    for _ in range(2):
        assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 92
        assert started_stages == ["first", "second", "second"]

    make_documents(spark, [(92, "a late text")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 93


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_does_not_modify_edge_case_rows(spark, corpus_dir, name):
    docs_df = make_edge_case_documents(spark)
    result_df = STAGES[name](spark, docs_df, corpus_dir)
    rows = collect_sorted_rows(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and rows
        and set(rows) <= set(collect_sorted_rows(docs_df))
    )
    if name == "near_duplicates":
        assert Counter(row[0] for row in rows) == Counter(
            [1, 2, 3, 4, -5, 6, 7, None, None]
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name):
    assert STAGES[name](spark, make_documents(spark, []), corpus_dir).collect() == []
