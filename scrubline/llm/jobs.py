"""Corpus operators with their production settings, exposed as jobs that take ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size, when

from scrubline.llm.block_max_search import exact_top_k
from scrubline.llm.collision_search import approximate_neighbours
from scrubline.llm.mixing import MixConfig, mix_report, cyclic_weights
from scrubline.llm.near_duplicates import near_duplicate_classes
from scrubline.llm.packing import pack_pieces
from scrubline.llm.pii import find_pii, format_spans, train_pii_tagger
from scrubline.llm.pii_patterns import KINDS
from scrubline.llm.quality import QualityModel, score_quality, train_quality_model
from scrubline.llm.repeats import find_repeated_wording, remove_repeated_passages
from scrubline.llm.sharding import shard_manifest
from scrubline.llm.tables import load_corpus_table, load_documents
from scrubline.llm.tokens import token_pieces

SEQUENCE_TOKENS, MAX_GAP_TOKENS = 1024, 16
SOURCE_MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), share=1.0, max_repeats=3)


def is_held_out() -> Column:
    """Flag the third of the documents that is held out for evaluating the quality model."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    train_labels_df = load_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out()
    )
    return train_quality_model(
        load_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence."""
    return pack_pieces(
        token_pieces(documents, SEQUENCE_TOKENS), SEQUENCE_TOKENS, MAX_GAP_TOKENS
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks_df = token_pieces(documents, SEQUENCE_TOKENS).withColumn(
        "uncut_crc32", crc32("token_ids")
    )
    # A chunk that fills a sequence is never split again, so its token ids don't need to be stored or shuffled.
    chunks_df = chunks_df.withColumn(
        "token_ids", when(col("length") < SEQUENCE_TOKENS, col("token_ids"))
    )
    packed_df = pack_pieces(chunks_df, SEQUENCE_TOKENS, MAX_GAP_TOKENS)
    checksum = coalesce(crc32("token_ids"), "uncut_crc32").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put documents that share 85% of their three-word shingles into classes, and keep the first of each."""
    return near_duplicate_classes(
        load_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences with little padding."""
    return packing_manifest(load_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into eight shards of equal byte size, each of similar language, source and length."""
    manifest_df = shard_manifest(
        load_corpus_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        shards=8,
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out from training."""
    scored_df = score_quality(
        load_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate passages of at least 400 bytes and report what is removed and retained per document.

    Also count each document's words in duplicate passages of over 50 words, whether or not those are removed.
    """
    documents = load_documents(spark, data_dir)
    deduped_df = remove_repeated_passages(documents, length=400)
    stats_df = deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )
    word_counts_df = find_repeated_wording(documents, words=51).select(
        "doc_id", "n_repeated_words"
    )
    return stats_df.join(word_counts_df, "doc_id", "left").fillna(0, "n_repeated_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return mix_report(load_documents(spark, data_dir), SOURCE_MIX_CONFIG)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding among all other embeddings."""
    embeddings_df = load_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        embeddings_df.filter(col("vec_id") % 20 == 0), embeddings_df, k=20
    )


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every hundredth embedding by quantized inner product."""
    embeddings_df = load_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings_df.filter(col("vec_id") % 100 == 0), embeddings_df, k=10, scale=1024
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern-only matches."""
    documents = load_documents(spark, data_dir)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(documents, train_pii_tagger(documents)).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
