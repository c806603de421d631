"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns.

Run it as ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from scrubline import __version__
from scrubline.llm.jobs import SOURCE_MIX_CONFIG, fit_quality_model, pack_documents
from scrubline.llm.mixing import mix_documents
from scrubline.llm.near_duplicates import drop_near_duplicates
from scrubline.llm.pii import redact_pii, train_pii_tagger
from scrubline.llm.quality import score_quality
from scrubline.llm.rows import wrap_rows, unwrap_rows
from scrubline.llm.tables import load_documents, table_version
from scrubline.llm.tokens import default_tokenizer_file
from scrubline.plans.notes import write_notes
from scrubline.session import build_session
from scrubline.sources.scratch import discarding_steps, resolve_output_folder
from scrubline.sources.writers import publish_if_stale


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels table. Null and empty texts are scored as typical."""
    scored_df = score_quality(
        wrap_rows(docs, text=col("text")), fit_quality_model(spark, sf_dir)
    )
    return unwrap_rows(scored_df.filter(col("predicted") == 1))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate ids are reduced to one row. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts. No rows are dropped."""
    redacted_df = redact_pii(wrap_rows(docs, text=col("text")), train_pii_tagger(docs))
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return unwrap_rows(redacted_df.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated rows keep their id."""
    return mix_documents(docs, SOURCE_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows and pack them into sequences, treating each copy separately. Null text becomes an end token."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the output of the last stage.

    Each output is published under its stage name in ``output_dir`` (default: the checkpoint directory) and
    read back from there. Its ``_NOTES.md`` describes the stage and records input and output row counts.
    A stage's intermediate tables are deleted when it completes.

    An interrupted run resumes after its last completed stage when given the same ``output_dir``.
    Tables are rebuilt if the input files, upstream stages or library version have changed.
    Code changes within a stage are not detected and require a new output directory.
    """
    root = resolve_output_folder(spark, output_dir)
    docs = load_documents(spark, sf_dir)
    input_versions = [
        table_version(spark, sf_dir, table) for table in ("documents", "labels")
    ]
    lineage = "\n".join([__version__, default_tokenizer_file(), *input_versions])
    for name, stage in STAGES:
        lineage += f"\n{name}"
        publish_if_stale(
            spark,
            f"{root}/{name}",
            lineage,
            partial(_write_stage, name, stage, docs, sf_dir),
        )
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


def _write_stage(
    name: str,
    stage: Callable[..., DataFrame],
    docs: DataFrame,
    sf_dir: str,
    folder: str,
) -> None:
    spark = docs.sparkSession
    with discarding_steps():
        stage(spark, docs, sf_dir).write.parquet(folder)
    steps = filter(None, (inspect.getdoc(stage) or "").split("\n\n"))
    row_counts = {"read": docs.count(), "written": spark.read.parquet(folder).count()}
    write_notes(spark, folder, f"Corpus stage {name}", steps, row_counts)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Take raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where each stage's table is published",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session(args.master), args.data, args.output)
    num_sequences, num_tokens = packed_df.agg(
        F.max("sequence_id") + 1, F.sum("length")
    ).first()
    print(f"{num_tokens or 0} tokens in {num_sequences or 0} sequences")


if __name__ == "__main__":
    main()
