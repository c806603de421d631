"""Exact substring deduplication across a corpus, using suffix sorting with bucket-pointer refinement.

A full suffix array is many times the size of the corpus, so only candidate regions are sorted.
Identical windows share an anchor q-gram, and the first pass shuffles only these anchors: a segment of
windows whose anchor occurs once can't contain duplicates. The remaining segments are partitioned by
anchor, and each task sorts the suffixes in its bucket. Hashes are used only for routing; matching is exact.

Only the ranges of *unique* windows are joined back, and each belongs to exactly one document. This avoids
skew: a passage shared by a third of all documents is aggregated during the shuffle and never joined back.

Repeated word sequences are found with the same algorithm, using word hashes instead of bytes as symbols.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from scrubline.llm.rows import (
    wrap_rows,
    flatten_to_bytes,
    list_array,
    deduplicate_by_id,
    slices_by_size,
    text_or_empty,
    unwrap_rows,
    use_small_batches,
)
from scrubline.llm.suffixes import find_anchor_segments, mark_unique_windows
from scrubline.operators.joins import Lookup, lookup_join
from scrubline.sources.scratch import materialize

# Skew threshold: an anchor whose distinct snippets exceed this size is split further using longer q-grams.
CROWDED_BYTES = 2 * 2**20
_BYTES_PER_SORT = 2**17
_WORD_HASH_BYTES = 8
_SNIPPET_COLUMNS = ["anchor", "doc_id", "start", "copies", "content"]


def remove_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches are
    computed on the input and never cross documents. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes). A removal may split a multibyte character.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows with a null id
    are excluded from matching and keep their full text. Existing columns with the four output names are
    replaced; all others are preserved. Empty input produces empty output.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    use_small_batches(documents)
    deduplicated = deduplicate_by_id(documents, "doc_id", "text")
    wrapped = wrap_rows(
        deduplicated,
        doc_id=col("doc_id").cast("long"),
        content=text_or_empty().cast("binary"),
    )
    texts = wrapped.drop("row").filter(
        col("doc_id").isNotNull() & (F.length("content") >= length)
    )
    with_ranges = lookup_join(
        wrapped, _find_repeated_ranges(texts, length, width=1), ["doc_id"]
    )

    n_bytes = F.length("content").cast("long")
    empty_array = array().cast("array<long>")
    removal_starts = coalesce("starts", empty_array)
    removal_stops = transform(
        coalesce("stops", empty_array), lambda stop: stop + length - 1
    )
    gaps = arrays_zip(
        array_prepend(removal_stops, 0).alias("start"),
        array_append(removal_starts, n_bytes).alias("stop"),
    )
    with_ranges = with_ranges.withColumn(
        "gaps", F.filter(gaps, lambda gap: gap.start < gap.stop)
    )
    parts = transform(
        "gaps",
        lambda gap: substring("content", gap.start + 1, gap.stop - gap.start).cast(
            "string"
        ),
    )
    n_retained = aggregate(
        "gaps", lit(0).cast("long"), lambda total, gap: total + gap.stop - gap.start
    )
    runs_after_gaps = size(F.filter("gaps", lambda gap: gap.stop < n_bytes))
    return unwrap_rows(
        with_ranges,
        n_bytes=n_bytes,
        n_removed=n_bytes - n_retained,
        n_spans=runs_after_gaps + array_contains(removal_starts, 0).cast("long"),
        kept=array_join(parts, "").cast("binary"),
    )


def find_repeated_wording(documents: DataFrame, words: int = 51) -> DataFrame:
    """Find sequences of ``words`` words that occur more than once, regardless of byte length or spacing.

    Returns only documents with a match: ``doc_id``, ``word_spans`` (the maximal ranges covered by matches, as
    zero-based word offsets with ``stop`` exclusive) and ``n_repeated_words`` (their total word count). Words
    are split on ASCII whitespace and compared by 64-bit hash. Matching is case-sensitive.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows with a null id
    are excluded. Other columns are dropped. Empty input produces empty output.
    """
    if words < 2:
        raise ValueError("words must be at least 2")
    use_small_batches(documents)
    deduplicated = deduplicate_by_id(documents, "doc_id", "text").filter(
        col("doc_id").isNotNull()
    )
    hashed = _hash_words(deduplicated).filter(
        F.length("content") >= words * _WORD_HASH_BYTES
    )
    ranges = _find_repeated_ranges(hashed, words, _WORD_HASH_BYTES)

    ends = transform("stops", lambda stop: stop + words - 1)
    prev_ends = array_prepend(ends, -1)
    next_starts = F.slice("starts", 2, size("starts"))
    merged_starts = zip_with(
        "starts", prev_ends, lambda start, prev_end: when(start > prev_end, start)
    )
    merged_stops = zip_with(
        ends,
        next_starts,
        lambda end, next_start: when(next_start.isNull() | (end < next_start), end),
    )
    spans = arrays_zip(
        array_compact(merged_starts).alias("start"),
        array_compact(merged_stops).alias("stop"),
    )
    n_repeated = aggregate(
        "word_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return ranges.select("doc_id", spans.alias("word_spans")).withColumn(
        "n_repeated_words", n_repeated
    )


def _hash_words(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its concatenated word hashes as ``content``."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                b"".join(map(xxhash.xxh3_64_digest, text.split()))
                for text in batch["content"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "content": pa.array(hashes, pa.binary())}
            )

    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("content")
    )
    return texts.mapInArrow(hash_words, "doc_id long, content binary")


def _find_repeated_ranges(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return the offset ranges where repeated windows begin, as sorted ``starts`` and ``stops`` per matching document.

    Lengths and offsets are measured in symbols of ``width`` bytes.
    """
    span = length // 2
    sketches = materialize(
        texts.select(
            "doc_id",
            unhex(sha2("content", 256)).alias("digest"),
            ((F.length("content") / width).cast("long") - length + 1).alias("windows"),
            _anchor_segments_column(col("content"), length, span, width).alias(
                "stretches"
            ),
        )
    )
    full_range_cols = (
        "doc_id",
        array(lit(0).cast("long")).alias("starts"),
        array("windows").alias("stops"),
    )

    # Exact duplicate texts are searched once and marked as fully repeated regardless of the result.
    dedup_aggs = (
        F.min("doc_id").alias("doc_id"),
        first("stretches").alias("stretches"),
        count("*").alias("copies"),
    )
    distinct_sketches = sketches.groupBy("digest", "windows").agg(*dedup_aggs)
    duplicate_digests = distinct_sketches.filter(col("copies") > 1).select("digest")
    exact_duplicates = lookup_join(
        sketches, duplicate_digests, ["digest"], "left_semi"
    ).select(*full_range_cols)

    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start", "stop")]
    by_anchor = distinct_sketches.select("doc_id", inline("stretches")).groupBy(
        "anchor"
    )
    unique_segments = by_anchor.agg(F.sum("uses").alias("uses"), *location_aggs).filter(
        col("uses") == 1
    )
    candidates = Lookup(
        _subtract_ranges(distinct_sketches.select(*full_range_cols), unique_segments),
        ["doc_id"],
    )

    def extract_passage(start: Column, stop: Column) -> Column:
        content = substring(
            "content", start * width + 1, (stop - start + length - 1) * width
        )
        return struct(start.alias("start"), content.alias("content"))

    passages = candidates.join(texts, how="inner").select(
        "doc_id",
        lit(1).cast("long").alias("copies"),
        inline(zip_with("starts", "stops", extract_passage)),
    )
    repeated_ranges = _subtract_ranges(
        candidates.table, _find_unique_ranges(passages, length, span, width)
    )
    return repeated_ranges.join(exact_duplicates, "doc_id", "left_anti").union(
        exact_duplicates
    )


def _subtract_ranges(ranges: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Subtract disjoint ``exclusions`` (doc_id, start, stop) from the ranges that contain them.

    Documents with no remaining ranges are dropped.
    """
    boundaries = exclusions.groupBy("doc_id").agg(
        collect_list("start").alias("opens"), collect_list("stop").alias("closes")
    )

    def merge_bounds(range_col: str, exclusion_col: str) -> Column:
        return sort_array(coalesce(concat(range_col, exclusion_col), range_col)).alias(
            range_col
        )

    nonempty_ranges = F.filter(
        arrays_zip(merge_bounds("starts", "closes"), merge_bounds("stops", "opens")),
        lambda r: r.starts < r.stops,
    )
    remaining = ranges.join(boundaries, "doc_id", "left").select(
        "doc_id", nonempty_ranges.alias("left")
    )
    return remaining.filter(size("left") > 0).select(
        "doc_id", "left.starts", "left.stops"
    )


def _anchor_segments_column(
    content: Column, length: int, span: int, width: int
) -> Column:
    @arrow_udf("array<struct<anchor: long, start: long, stop: long, uses: long>>")
    def find_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            segments = [
                find_anchor_segments(text.as_py(), length, span, width)
                for text in texts
            ]
            fields = list(np.concatenate(segments).T)
            yield list_array(
                segments,
                pa.StructArray.from_arrays(fields, ["anchor", "start", "stop", "uses"]),
            )

    return find_segments(content)


def _find_unique_ranges(
    passages: DataFrame, length: int, span: int, width: int
) -> DataFrame:
    """Return the ranges (doc_id, start, stop) of windows that occur exactly once across the passages.

    Anchors become skewed at the boundaries of common passages, where varying context yields many distinct snippets.
    Those snippets are repeatedly split using longer q-grams, up to the full window length.
    """
    partial_results = []
    while True:
        snippets = materialize(_distinct_snippets(passages, length, span, width))
        anchor_sizes = snippets.groupBy("anchor").agg(F.sum("bytes").alias("bytes"))
        total_bytes, max_bytes = (
            anchor_sizes.agg(F.sum("bytes"), F.max("bytes")).fillna(0).first()
        )
        n_buckets = total_bytes // _BYTES_PER_SORT + 1
        if max_bytes <= CROWDED_BYTES or span == 1:
            return reduce(
                lambda acc, df: acc.union(df),
                partial_results,
                _sort_suffixes(snippets, length, n_buckets, width),
            )
        skewed_anchors = Lookup(
            anchor_sizes.filter(col("bytes") > CROWDED_BYTES).select("anchor"),
            ["anchor"],
        )
        partial_results.append(
            _sort_suffixes(
                skewed_anchors.join(snippets, how="left_anti"), length, n_buckets, width
            )
        )
        passages = skewed_anchors.join(snippets, how="left_semi")
        span = max(span // 6, 1)


def _distinct_snippets(
    passages: DataFrame, length: int, span: int, width: int
) -> DataFrame:
    """Return each distinct segment's bytes, anchor and occurrence count (``copies``).

    The source ``doc_id`` and ``start`` are meaningful only when ``copies`` is 1.
    """

    def extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = zip(
                *(batch[name].to_pylist() for name in ("doc_id", "start", "copies")),
                strict=True,
            )
            for texts in slices_by_size(batch["content"], 2**20):
                rows = [
                    (
                        anchor,
                        doc_id,
                        offset + start,
                        copies,
                        text[start * width : (stop + length - 1) * width],
                    )
                    for text, (doc_id, offset, copies) in zip(
                        texts.to_pylist(), metadata, strict=False
                    )
                    for anchor, start, stop, _ in find_anchor_segments(
                        text, length, span, width
                    ).tolist()
                ]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows, strict=True)],
                    _SNIPPET_COLUMNS,
                )

    snippets = passages.mapInArrow(
        extract_snippets,
        "anchor long, doc_id long, start long, copies long, content binary",
    )
    metadata_aggs = (
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )
    return (
        snippets.groupBy("anchor", "content")
        .agg(*metadata_aggs)
        .withColumn("bytes", F.length("content"))
    )


def _sort_suffixes(
    snippets: DataFrame, length: int, n_buckets: int, width: int
) -> DataFrame:
    def refine_bucket(bucket: pa.Table) -> pa.Table:
        data, offsets = flatten_to_bytes(bucket["content"].combine_chunks())
        data = data.view(f"u{width}")
        offsets = offsets // width
        is_unique = mark_unique_windows(data, offsets, length) & np.repeat(
            bucket["copies"].to_numpy() == 1, np.diff(offsets)
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = bucket["start"].to_numpy()[row_indices] - offsets[row_indices]
        return pa.table(
            {
                "doc_id": bucket["doc_id"].take(row_indices),
                "start": starts + shift,
                "stop": stops + shift,
            }
        )

    buckets = snippets.withColumn("share", pmod(xxhash64("anchor"), n_buckets)).groupBy(
        "share"
    )
    return buckets.applyInArrow(refine_bucket, "doc_id long, start long, stop long")
