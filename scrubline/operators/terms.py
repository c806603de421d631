"""Multi-pattern search that matches all dictionary terms in a single pass over each text."""

import math
from collections import defaultdict
from functools import reduce
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    inline_outer,
    lower,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from scrubline.functions.hashing import row_hash
from scrubline.sources.sizes import measure_size_bytes

DICTIONARY_BYTES = 8 * 2**20


def find_terms(
    df: DataFrame,
    row_id: str,
    columns: list[str],
    terms: DataFrame,
    whole_words: bool,
    positions: bool = True,
) -> DataFrame:
    """Return each input row's id and ``found``, an array of ``(label, starts)`` matches.

    ``terms`` has a ``column_name`` to search, a non-empty ``term`` and a ``label`` of any type.
    Matches are literal and case-insensitive, and may overlap. ``starts`` holds the distinct start
    offsets of a label's terms. With ``whole_words``, a match cannot be adjacent to an ASCII letter or digit.
    If ``whole_words`` and ``positions`` are both false, ``starts`` is left empty to avoid per-match work.

    The dictionary is measured and broadcast to avoid shuffling the texts. If it is too large to
    broadcast, it is split into shards, with one pass over the texts per shard.
    """
    texts = df.select(row_id, *[lower(name).alias(name) for name in columns])
    terms = terms.select("column_name", lower("term").alias("term"), "label")
    size_bytes = measure_size_bytes(terms)
    if size_bytes <= DICTIONARY_BYTES:
        return _search(texts, terms, whole_words, positions)

    num_shards = math.ceil(2 * size_bytes / DICTIONARY_BYTES)
    shard_id = pmod(row_hash(*terms.columns), num_shards)
    shards = [terms.filter(shard_id == i).distinct() for i in range(num_shards)]
    shard_results = [_search(texts, shard, whole_words, positions) for shard in shards]
    matches = reduce(DataFrame.union, shard_results).select(
        row_id, inline_outer("found")
    )
    by_label = matches.groupBy(row_id, "label").agg(
        array_distinct(flatten(collect_list("starts"))).alias("starts")
    )
    match_struct = when(col("label").isNotNull(), struct("label", "starts"))
    return by_label.groupBy(row_id).agg(collect_list(match_struct).alias("found"))


def _search(
    texts: DataFrame, terms: DataFrame, whole_words: bool, positions: bool
) -> DataFrame:
    """Search ``texts`` for the terms with an Aho-Corasick automaton. The first column must be the row id.

    For whole-word matching, texts and terms are padded with spaces and non-alphanumeric characters are
    replaced with spaces. A term such as "r" then adds no overhead where it only occurs inside a word.
    """
    by_label = terms.groupBy("label").agg(
        collect_set(struct("column_name", "term")).alias("terms")
    )
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(by_label.toArrow())
    non_alnum_to_space = bytes(
        code if bytes([code]).isalnum() else ord(" ") for code in range(256)
    )

    def normalize(text):
        if not whole_words:
            return text
        return (
            f" {text} ".encode("ascii", "replace")
            .translate(non_alnum_to_space)
            .decode()
        )

    def build_indexes():
        by_column = defaultdict(lambda: (ahocorasick.Automaton(), defaultdict(list)))
        for label_idx, entries in enumerate(broadcast_terms.value["terms"].to_pylist()):
            for entry in entries:
                (automaton, labels_by_term), term = (
                    by_column[entry["column_name"]],
                    entry["term"],
                )
                automaton.add_word(normalize(term), (len(normalize(term)) - 1, term))
                labels_by_term[term].append(label_idx)
        for automaton, _ in by_column.values():
            automaton.make_automaton()
        return by_column

    def record_matches(text, automaton, labels_by_term, starts_by_label):
        if not (positions or whole_words):
            for _, term in set(map(itemgetter(1), automaton.iter(text))):
                starts_by_label.update(dict.fromkeys(labels_by_term[term], ()))
            return
        for end, (offset, term) in automaton.iter(normalize(text)):
            start = end - offset
            for label_idx in labels_by_term.get(text[start : start + len(term)], ()):
                starts_by_label.setdefault(label_idx, set()).add(start)

    def search_batches(batches):
        by_column = build_indexes()
        label_values = broadcast_terms.value["label"].combine_chunks()
        for batch in batches:
            row_matches = [{} for _ in range(len(batch))]
            for name, index in by_column.items():
                for text, starts_by_label in zip(
                    batch[name].to_pylist(), row_matches, strict=True
                ):
                    record_matches(text or "", *index, starts_by_label)
            labels = pa.array([list(row) for row in row_matches], pa.list_(pa.int32()))
            starts = pa.array(
                [sorted(offsets) for row in row_matches for offsets in row.values()],
                pa.list_(pa.int32()),
            )
            matches = pa.StructArray.from_arrays(
                [label_values.take(labels.values), starts], ["label", "starts"]
            )
            yield batch.select([0]).append_column(
                "found", pa.ListArray.from_arrays(labels.offsets, matches)
            )

    match_schema = (
        StructType()
        .add("label", by_label.schema["label"].dataType)
        .add("starts", ArrayType(IntegerType()))
    )
    return texts.mapInArrow(
        search_batches,
        StructType([texts.schema[0]]).add("found", ArrayType(match_schema)),
    )
