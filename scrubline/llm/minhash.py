"""Shingling and tensored MinHash LSH (Andoni and Indyk, 2006) for finding near-duplicate candidates.

Standard banding needs independent minhashes for every hash table. Here each set gets m half keys of
three minhashes each, and every pair of half keys forms the key for one table. This yields m(m-1)/2
tables with six-minhash keys from only 3m minhashes: 57 instead of 1,026 for 171 tables.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    xxhash64,
)

from scrubline.llm.rows import list_array
from scrubline.operators.joins import lookup_join
from scrubline.sources.scratch import materialize

_MINHASHES_PER_HALF = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def half_keys_needed(similarity: float, miss_chance: float) -> int:
    """Return the fewest half keys that give a false negative rate of at most ``miss_chance`` at ``similarity``."""
    match_prob = similarity**_MINHASHES_PER_HALF
    return next(
        m
        for m in count(2)
        if (1 - match_prob) ** (m - 1) * (1 - match_prob + m * match_prob)
        <= miss_chance
    )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word n-grams. A text of 1 to n words yields one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - shingle_words + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_sets(content: Column, shingle_words: int) -> Column:
    """Apply :func:`shingle_set` to a column of UTF-8 encoded text."""

    @arrow_udf("array<long>")
    def shingle_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in texts]
            yield list_array(sets, pa.array(np.concatenate(sets).view(np.int64)))

    return shingle_udf(content)


def compute_sketches(content: Column, shingle_words: int, num_half_keys: int) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and ``half_keys`` of each UTF-8 text's shingle set."""
    coeffs = (
        np.random.default_rng(0).integers(
            2**32, size=(num_half_keys * _MINHASHES_PER_HALF, 1), dtype=np.uint32
        )
        | 1
    )

    @arrow_udf("size long, digest binary, half_keys array<long>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = []
            digests = []
            signatures = np.full((len(texts), len(coeffs)), 2**32 - 1, np.uint32)
            for text, signature in zip(texts, signatures, strict=True):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                for start in range(0, len(shingles), 2048):
                    chunk = (shingles[start : start + 2048] >> 32).astype(np.uint32)
                    np.minimum(signature, (coeffs * chunk).min(axis=1), out=signature)
            keys = np.arange(num_half_keys, dtype=np.uint64)
            for minhashes in np.hsplit(signatures, _MINHASHES_PER_HALF):
                keys = keys * _HASH_MULTIPLIER + minhashes
            columns = [
                pa.array(sizes),
                pa.array(digests),
                list_array(keys, pa.array(keys.ravel().view(np.int64))),
            ]
            yield pa.StructArray.from_arrays(columns, ["size", "digest", "half_keys"])

    return sketch_udf(content)


def find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Map (id, size, half_keys) rows to (leader, id, size) groups so that each LSH bucket lies within one group.

    Buckets with the same minimum id (the leader) are merged into one group, so sets that collide in many
    of those buckets are compared only once.
    """
    # Table keys collide only if both halves do, so dropping unique half keys prunes most sets before bucketing.
    half_keys = sketches.select("id", explode("half_keys").alias("half"))
    key_counts = half_keys.groupBy("half").agg(
        F.count("*").alias("uses"), F.min("id").alias("id")
    )
    unshared = (
        key_counts.filter(col("uses") == 1)
        .groupBy("id")
        .agg(collect_list("half").alias("unshared"))
    )
    shared = coalesce(array_except("half_keys", "unshared"), "half_keys").alias(
        "shared"
    )
    candidates = materialize(
        sketches.join(unshared, "id", "left")
        .select("id", "size", shared)
        .filter(size("shared") > 1)
    )

    key_pairs = candidates.select(
        "*", posexplode("shared").alias("place", "first")
    ).select(
        "id",
        "size",
        "first",
        explode(F.slice("shared", 1, col("place"))).alias("second"),
    )
    entries = key_pairs.select(
        "id", "size", xxhash64("first", "second").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("entries")
    )
    leaders = buckets.filter(col("entries") > 1).drop("entries")
    return (
        lookup_join(entries, leaders, ["bucket"], "inner")
        .select("leader", "id", "size")
        .distinct()
    )
