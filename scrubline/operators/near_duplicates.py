"""Link each text to an earlier near-duplicate in its group, with no false positives or false negatives.

Similarity is the Jaccard index of the texts' three-word shingles (the ``phrases`` column). Small groups
are shuffled once and compared within a single task. Large groups are distributed across all tasks and
avoid an all-pairs comparison by using the lossless filters of a set-similarity join (Xiao et al., 2008):

* Exact duplicates are linked first and excluded from the join.
* Prefix filter: shingles are ordered by ascending frequency within their group. A shared shingle yields
  a candidate pair only if each text has enough shingles from that position on to meet the threshold,
  given the other's size. Boilerplate sorts last, so it generates no pairs.
* Each text is first compared with two likely candidates, which resolves large near-duplicate clusters.
  Only unmatched texts are compared with all their candidates. That join is split into tiles so that no
  task receives every text containing a frequent shingle.
* Bitmap filter: a tile emits a pair only if the Hamming distance between the texts' bitmaps is small
  enough (Sandes et al., 2020). This avoids shuffling pairs that share one rare shingle by chance.
"""

import operator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scrubline.functions.text import split_words
from scrubline.operators.joins import Lookup, lookup_join, with_group_aggregates
from scrubline.operators.small_groups import ROUNDING_TOLERANCE, find_group_links
from scrubline.session import run_in_parallel
from scrubline.sources.scratch import materialize
from scrubline.tasks import bounded_tasks

TILE_TEXTS = 4096
# Approximate number of texts per salted block when looking up the previous text containing a shingle.
CHAIN_TEXTS = 256
# A group is small if it has at most this many bytes and at most TILE_TEXTS // 4 texts.
SMALL_GROUP_BYTES = 2**19
_BUNDLE_BYTES, _BUNDLES_PER_TASK = 2**20, 32
_BITMAP_WORDS = [f"bits_{number}" for number in range(6)]
_FINE_BITMAP_WORDS = 128
# The shingles from this many bytes of text cost about as much to shuffle as one typical row.
_TEXT_BYTES_PER_ROW = 32


def link_near_duplicates(
    df: DataFrame, row_id: str, group: str, text: str, threshold: float = 0.7
) -> DataFrame:
    """Link each near-duplicate row to a lower ``original_id`` and return their exact ``similarity``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = df.sparkSession
    texts = (
        df.dropna(subset=[row_id, group])
        .select(row_id, group, text)
        .toDF("id", "group", "text")
    )
    sizes = texts.groupBy("group").agg(
        count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    )
    sizes = materialize(sizes.fillna({"bytes": 0}))
    is_large = (col("rows") > TILE_TEXTS // 4) | (col("bytes") > SMALL_GROUP_BYTES)
    byte_totals = dict(sizes.groupBy(is_large).sum("bytes").collect())
    large_groups = Lookup(
        sizes.filter(is_large).select("group", "rows"),
        ["group"],
        stored=True,
        uses="rows",
    )

    def link_small() -> DataFrame:
        return materialize(
            _link_in_tasks(
                large_groups.join(texts, how="left_anti"),
                byte_totals.get(False, 0),
                threshold,
            )
        )

    def link_large() -> DataFrame:
        return materialize(
            _link_by_joins(large_groups.join(texts, how="left_semi"), threshold)
        )

    with bounded_tasks(spark, byte_totals.get(True, 0) // _TEXT_BYTES_PER_ROW):
        links = (
            DataFrame.union(*run_in_parallel(spark, link_small, link_large))
            if byte_totals.get(True)
            else link_small()
        )
    return links.withColumnRenamed("id", row_id)


def _link_in_tasks(df: DataFrame, text_bytes: int, threshold: float) -> DataFrame:
    """Hash small groups into buckets and link each in memory. Shingle after the shuffle, as raw text is smaller."""
    block_size = CHAIN_TEXTS

    def link_bucket(bucket: pa.Table) -> pa.Table:
        texts = bucket.filter(pc.greater(pc.list_value_length(bucket["phrases"]), 0))
        texts = texts.sort_by([("group", "ascending"), ("id", "ascending")])
        ids = texts["id"].to_pylist()
        salts = texts["salt"].to_numpy()
        shingles = texts["phrases"].to_numpy()
        group_offsets = np.unique(texts["group"].to_numpy(), return_index=True)[1]
        id_type = bucket["id"].type
        schema = pa.schema(
            {"id": id_type, "original_id": id_type, "similarity": pa.float64()}
        )
        links = [
            dict(zip(schema.names, link, strict=True))
            for start, stop in pairwise([*group_offsets, len(ids)])
            for link in find_group_links(
                ids[start:stop],
                salts[start:stop],
                shingles[start:stop],
                threshold,
                block_size,
            )
        ]
        return pa.Table.from_pylist(links, schema)

    num_buckets = text_bytes // _BUNDLE_BYTES + 1
    num_partitions = max(
        num_buckets // _BUNDLES_PER_TASK,
        min(num_buckets, df.sparkSession.sparkContext.defaultParallelism),
    )
    bucketed = df.withColumn(
        "bundle", pmod(xxhash64("group"), num_buckets)
    ).repartition(num_partitions, "bundle")
    texts = _with_phrases(bucketed).withColumns(
        {"group": xxhash64("group"), "salt": F.hash("id")}
    )
    id_type = df.schema["id"].dataType.simpleString()
    return texts.groupBy("bundle").applyInArrow(
        link_bucket, f"id {id_type}, original_id {id_type}, similarity double"
    )


def _link_by_joins(df: DataFrame, threshold: float) -> DataFrame:
    fingerprint = unhex(sha2(col("phrases").cast("string"), 256))
    texts = materialize(
        _with_phrases(df).withColumn("fingerprint", fingerprint)
    ).filter(F.size("phrases") > 0)

    by_content = texts.groupBy("group", "fingerprint").agg(
        F.min("id").alias("original_id"), count("*").alias("n")
    )
    labelled = lookup_join(
        texts, by_content.filter(col("n") > 1).drop("n"), ["group", "fingerprint"]
    )
    is_duplicate = coalesce(col("original_id") < col("id"), lit(False))
    exact_links = labelled.filter(is_duplicate).select(
        "id", "original_id", lit(1.0).alias("similarity")
    )

    prefix_index = materialize(_rare_phrases(labelled.filter(~is_duplicate), threshold))
    shingles = Lookup(texts.select("id", "phrases"), ["id"], stored=True)
    first_pass_links = materialize(
        _verified(_find_likely_candidates(prefix_index), shingles, threshold)
    )
    candidates = materialize(
        _find_all_candidates(
            prefix_index,
            first_pass_links.select("id"),
            _build_bitmaps(texts),
            threshold,
        )
    )
    candidate_ids = candidates.select(
        explode(array("id", "original_id")).alias("id")
    ).distinct()
    shingles = Lookup(
        lookup_join(shingles.table, candidate_ids, ["id"], "left_semi"), ["id"]
    )
    second_pass_links = _verified(
        _filter_by_fine_bitmaps(candidates, shingles.table, threshold),
        shingles,
        threshold,
    )
    return exact_links.union(first_pass_links).union(second_pass_links)


def _with_phrases(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``phrases``: its distinct three-word shingles, each hashed with the group key."""
    tokens = col("words")
    start_tokens = F.slice(tokens, 1, greatest(F.size(tokens) - 2, lit(0)))
    shingles = transform(
        start_tokens,
        lambda token, i: xxhash64("group", token, tokens[i + 1], tokens[i + 2]),
    )
    tokenized = df.withColumn("words", split_words("text"))
    return tokenized.withColumn("phrases", sort_array(array_distinct(shingles))).drop(
        "text", "words"
    )


def _phrase_bits(texts: DataFrame, bitmap_words: int) -> DataFrame:
    """Map each shingle of each text to the ``bit`` it flips in a 64-bit ``word`` of the text's bitmap."""
    postings = texts.select(
        "id", F.size("phrases").alias("size"), explode("phrases").alias("phrase")
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("phrase", 64).cast("int")
    )
    return postings.withColumns(
        {"word": pmod(shiftright("phrase", 6), bitmap_words).cast("short"), "bit": bit}
    )


def _build_bitmaps(texts: DataFrame) -> DataFrame:
    """Build a ``bitmap`` per text, small enough to shuffle with each of its prefix shingles."""
    word, bit = col("word"), col("bit")
    word_aggs = [
        bit_xor(when(word == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_WORDS)
    ]
    return (
        _phrase_bits(texts, len(_BITMAP_WORDS))
        .groupBy("id")
        .agg(struct(*word_aggs).alias("bitmap"))
    )


def _rare_phrases(texts: DataFrame, threshold: float) -> DataFrame:
    """Build the prefix index: every shingle that could be the rarest one a text shares with a near-duplicate.

    The ``text`` struct holds the id, the shingle count (``size``) and the maximum size of such a match (``reach``).
    """
    postings = texts.select(
        "id", F.size("phrases").alias("size"), explode("phrases").alias("phrase")
    )
    shared_shingles = (
        postings.groupBy("phrase")
        .agg(count("*").alias("users"))
        .filter(col("users") > 1)
    )
    size = col("size")
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("users"), desc("phrase"))
    )
    max_match_size = floor(
        suffix_length * (1 + threshold) / threshold - size + ROUNDING_TOLERANCE
    )
    with_bounds = lookup_join(
        postings, shared_shingles, ["phrase"], "inner"
    ).withColumn("reach", max_match_size)
    prefixes = with_bounds.filter(col("reach") + ROUNDING_TOLERANCE >= threshold * size)
    return prefixes.select("phrase", "id", struct("id", "size", "reach").alias("text"))


def _passes_size_filter(text: Column, earlier: Column) -> Column:
    return (
        (earlier["id"] < text["id"])
        & (earlier["size"] <= text["reach"])
        & (text["size"] <= earlier["reach"])
    )


def _passes_bitmap_filter(
    text: Column, other: Column, distance: Column, threshold: float
) -> Column:
    """Check the bitmaps' Hamming ``distance``, a lower bound on the number of shingles found in only one text."""
    return (
        distance
        <= (text["size"] + other["size"]) * ((1 - threshold) / (1 + threshold))
        + ROUNDING_TOLERANCE
    )


def _block_count(condition: Column) -> Column:
    return ceil(count_if(condition) / TILE_TEXTS)


def _find_likely_candidates(prefix_index: DataFrame) -> DataFrame:
    """Pair each text with the most frequent first text and predecessor in its prefix shingles' posting lists."""
    with_stats = with_group_aggregates(
        prefix_index,
        ["phrase"],
        first=F.min("text"),
        blocks=ceil(count("*") / CHAIN_TEXTS),
    )
    previous = lag("text").over(
        Window.partitionBy("phrase", pmod(F.hash("id"), "blocks")).orderBy("id")
    )
    pairs = with_stats.withColumn("previous", previous).select(
        "id", "text", posexplode(array("first", "previous")).alias("kind", "other")
    )
    candidates = pairs.filter(_passes_size_filter(col("text"), col("other")))
    pair_counts = candidates.groupBy(
        "id", "kind", col("other.id").alias("original_id")
    ).count()
    most_frequent = F.max(struct("count", "original_id"))["original_id"].alias(
        "original_id"
    )
    return pair_counts.groupBy("id", "kind").agg(most_frequent).drop("kind").distinct()


def _find_all_candidates(
    prefix_index: DataFrame,
    matched_ids: DataFrame,
    bitmaps: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return all candidate pairs for the texts that are still unmatched.

    The smaller text of a pair must have ``reach >= size``, which defines its short prefix. Most index
    entries are outside the short prefix and are never joined to each other.
    """
    is_unmatched = isnull("settled")
    in_short_prefix = col("text.reach") >= col("text.size")
    flagged = prefix_index.join(
        matched_ids.withColumn("settled", lit(True)), "id", "left"
    )
    # Lane 0 joins all unmatched entries to short-prefix entries; lane 1 joins unmatched short-prefix entries to the rest.
    lanes = [
        (is_unmatched, in_short_prefix),
        (is_unmatched & in_short_prefix, ~in_short_prefix),
    ]
    roles = array(
        *[
            struct(is_probe.alias("seeks"), is_target.alias("offers"))
            for is_probe, is_target in lanes
        ]
    )
    with_roles = flagged.select(
        "phrase", "id", "text", posexplode(roles).alias("lane", "role")
    )
    with_roles = materialize(with_roles.filter("role.seeks OR role.offers"))
    grid_sizes = with_roles.groupBy("phrase", "lane").agg(
        _block_count(col("role.seeks")).alias("rows"),
        _block_count(col("role.offers")).alias("columns"),
    )
    with_grid = lookup_join(
        with_roles,
        grid_sizes.filter("rows > 0 AND columns > 0"),
        ["phrase", "lane"],
        "inner",
    )
    with_grid = with_grid.join(bitmaps.hint("merge"), "id")
    with_grid = materialize(
        with_grid.withColumn(
            "text", col("text").withField("bitmap", col("bitmap"))
        ).drop("bitmap")
    )

    def hash_to_block(count_col: str) -> Column:
        return pmod(F.hash("id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    tile_keys = ["phrase", "lane", "row", "column"]
    probes = with_grid.filter("role.seeks").select(
        "phrase", "lane", hash_to_block("rows"), explode_blocks("columns"), "text"
    )
    targets = with_grid.filter("role.offers").select(
        "phrase", "lane", explode_blocks("rows"), hash_to_block("columns"), "text"
    )
    pairs = probes.toDF(*tile_keys, "text").join(
        targets.toDF(*tile_keys, "other").hint("merge"), tile_keys
    )
    text, other = col("text"), col("other")
    distance = sum(
        bit_count(text["bitmap"][name].bitwiseXOR(other["bitmap"][name]))
        for name in _BITMAP_WORDS
    )
    candidates = pairs.filter(
        _passes_size_filter(text, other)
        & _passes_bitmap_filter(text, other, distance, threshold)
    )
    return candidates.select("text.id", col("other.id").alias("original_id")).distinct()


def _filter_by_fine_bitmaps(
    candidates: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Prune candidates with wider bitmaps, since long texts saturate the compact ones."""
    words = (
        _phrase_bits(texts, _FINE_BITMAP_WORDS)
        .groupBy("id", "size", "word")
        .agg(bit_xor("bit").alias("bits"))
    )
    bitmap = map_from_entries(collect_list(struct("word", "bits"))).alias("bitmap")
    bitmaps = Lookup(
        words.groupBy("id").agg(
            struct(F.max("size").alias("size"), bitmap).alias("text")
        ),
        ["id"],
    )
    pairs = bitmaps.join(
        bitmaps.join(candidates, on=["original_id"]).withColumnRenamed("text", "other")
    )

    def count_differing_bits(_: Column, left: Column, right: Column) -> Column:
        return bit_count(coalesce(left.bitwiseXOR(right), left, right))

    distance = aggregate(
        map_values(map_zip_with("text.bitmap", "other.bitmap", count_differing_bits)),
        lit(0),
        operator.add,
    )
    return pairs.filter(
        _passes_bitmap_filter(col("text"), col("other"), distance, threshold)
    ).select("id", "original_id")


def _verified(candidates: DataFrame, phrases: Lookup, threshold: float) -> DataFrame:
    """Return each text's best candidate by exact Jaccard similarity, if it meets the threshold."""
    with_original = phrases.join(
        materialize(candidates), on=["original_id"]
    ).withColumnRenamed("phrases", "theirs")
    with_overlap = phrases.join(with_original).withColumn(
        "common", F.size(array_intersect("theirs", "phrases"))
    )
    similarity = col("common") / (F.size("theirs") + F.size("phrases") - col("common"))
    best_matches = with_overlap.groupBy("id").agg(
        F.max(struct(similarity.alias("similarity"), "original_id")).alias("best")
    )
    return best_matches.select("id", "best.original_id", "best.similarity").filter(
        col("similarity") >= threshold
    )
