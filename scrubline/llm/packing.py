"""Pack document pieces into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence capacity
rather than the corpus size. The n-th piece of a given length is assigned to the n-th slot for that length.

Some lengths pack poorly under any plan, such as those just over half the capacity. To reduce padding,
the least-filled sequences can optionally be split to fill large gaps in the others.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from scrubline.llm.rows import wrap_rows, unwrap_rows
from scrubline.operators.joins import lookup_join
from scrubline.operators.ordering import number_within
from scrubline.sources.scratch import materialize

Pattern = tuple[int, ...]

_PLACEMENT_COLUMNS = (
    "place_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "sequences",
)
_PART_FIELDS = ("sequence_id", "offset", "skipped", "taken")


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs, where a pattern lists the piece lengths in one sequence.

    Pieces are placed longest first into the least-filled sequences. Pieces that do not fit go into the
    minimum number of new sequences. Each length adds at most two patterns.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                used, pattern, count = heapq.heappop(packs)
            else:
                used, pattern, count = 0, (), -(-remaining // (capacity // length))
            num_placed = min(count, remaining)
            if num_placed < count:
                heapq.heappush(packs, (used, pattern, count - num_placed))
            heapq.heappush(packs, (used + length, (*pattern, length), num_placed))
            remaining -= num_placed
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


class GapFiller:
    """Redistribute tokens, in order, from a plan's least-filled sequences into gaps larger than ``max_gap`` tokens.

    Tokens and gaps are both indexed by prefix sums over the patterns, so each piece's new placement can
    be computed independently. Only the plan's sequences with an id below ``sequences`` are retained.
    """

    def __init__(self, plan: list[tuple[Pattern, int]], capacity: int, max_gap: int):
        used = np.array([sum(pattern) for pattern, _ in plan], np.int64)
        counts = np.array([count for _, count in plan], np.int64)
        is_underfilled = capacity - used > max_gap
        self.sequences = int(
            counts[~is_underfilled].sum()
            - (-(used * counts)[is_underfilled].sum() // capacity)
        )
        self._used = used
        self._gaps = (capacity - used) * is_underfilled
        self._firsts = _exclusive_cumsum(counts)
        retained_counts = (self.sequences - self._firsts).clip(0, counts)
        self._room_before = _exclusive_cumsum(self._gaps * retained_counts)
        self._moved_before = _exclusive_cumsum(used * counts) - used @ retained_counts

    def parts(
        self, sequence_id: int, offset: int, length: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the final (sequence id, offset in sequence, offset in piece, length) of each part of a piece."""
        if sequence_id < self.sequences:
            yield sequence_id, offset, 0, length
            return
        src_idx = self._firsts.searchsorted(sequence_id, "right") - 1
        start = (
            self._moved_before[src_idx]
            + (sequence_id - self._firsts[src_idx]) * self._used[src_idx]
            + offset
        )
        consumed = 0
        while consumed < length:
            dst_idx = self._room_before.searchsorted(start + consumed, "right") - 1
            gap_idx, gap_offset = divmod(
                start + consumed - self._room_before[dst_idx], self._gaps[dst_idx]
            )
            part_length = min(length - consumed, self._gaps[dst_idx] - gap_offset)
            yield self._firsts[dst_idx] + gap_idx, self._used[
                dst_idx
            ] + gap_offset, consumed, part_length
            consumed += part_length


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, max_gap: int | None = None
) -> DataFrame:
    """Assign each (doc_id, start, length) piece a zero-based ``sequence_id`` and an ``offset``, without gaps.

    Pieces of equal length are ranked by a hash of (doc_id, start), so the result is deterministic.
    Duplicate rows and rows with null ids each get their own slot. Pieces whose length is null or not
    between 1 and ``capacity`` get nulls. Other columns, such as token ids, are excluded from the ranking
    and joined back once. Existing ``sequence_id`` and ``offset`` columns are overwritten.

    Pieces are split only if ``max_gap`` is set. Padding is then at most ``max_gap`` tokens per sequence,
    plus less than one full sequence overall. Where the plan would exceed that, some pieces are split into
    multiple rows, each with its own ``start``, ``length`` and ``token_ids``.
    """
    if capacity < 1 or max_gap is not None and max_gap < 0:
        raise ValueError("capacity must be positive, and max_gap must not be negative")
    staged = materialize(
        wrap_rows(
            pieces, length=col("length").cast("long"), order=xxhash64("doc_id", "start")
        )
    )
    # Use the materialized file name and row index as a surrogate key to distinguish duplicate pieces.
    staged = staged.withColumns(
        {"file": xxhash64("_metadata.file_name"), "index": col("_metadata.row_index")}
    )
    histogram = dict(
        staged.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    plan = shortest_pack_first(histogram, capacity)
    slots = pieces.sparkSession.createDataFrame(_places(plan))
    ranked = number_within(
        staged.drop("row"), ["length"], ["order", "file", "index"], "rank"
    )
    join_condition = (col("length") == col("place_length")) & expr(
        "rank BETWEEN first_rank AND last_rank"
    )
    placements = ranked.join(broadcast(slots), join_condition).selectExpr(
        "file",
        "index",
        "length AS taken",
        "first_sequence + (rank - first_rank) % sequences AS sequence_id",
        "first_offset + (rank - first_rank) DIV sequences * length AS offset",
    )
    if max_gap is None:
        packed = lookup_join(staged, placements, ["file", "index"])
    else:
        parts = placements.select(
            "file",
            "index",
            inline(_split_into_parts(GapFiller(plan, capacity, max_gap))),
        )
        packed = lookup_join(staged, parts, ["file", "index"]).withColumn(
            "row", _slice_piece(col("row"))
        )
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with concatenated ``token_ids`` and piece ``lengths`` for attention masks.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        concatenated, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("lengths"),
        padded.alias("token_ids"),
    )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return values.cumsum() - values


def _split_into_parts(filler: GapFiller) -> Column:
    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in _PART_FIELDS)}>>")
    def split_udf(
        sequence_ids: pa.Array, offsets: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        splits = map(
            filler.parts,
            sequence_ids.to_pylist(),
            offsets.to_pylist(),
            lengths.to_pylist(),
        )
        return pa.array(
            [list(parts) for parts in splits],
            pa.list_(pa.struct(dict.fromkeys(_PART_FIELDS, pa.int64()))),
        )

    return split_udf("sequence_id", "offset", "taken")


def _slice_piece(piece: Column) -> Column:
    offset, length = col("skipped"), col("taken")
    ids = substring(piece["token_ids"], 4 * offset + 1, 4 * length)
    part = (
        piece.withField("start", piece["start"] + offset)
        .withField("length", length)
        .withField("token_ids", ids)
    )
    return when(length < piece["length"], part).otherwise(piece)


def _places(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build the slot table: one row per pattern and distinct length in it, fewer than (2 * capacity) ** 1.5 in total."""
    rows, last_rank, sequence_id = [], Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = last_rank[length] + 1
            last_rank[length] += repeats * count
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            last_rank[length],
                            sequence_id,
                            offset,
                            count,
                        ),
                        strict=True,
                    )
                )
            )
            offset += repeats * length
        sequence_id += count
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )
