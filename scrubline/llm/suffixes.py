"""Per-task NumPy routines for duplicate substring detection.

A *window* is the first ``length`` symbols of a suffix. A symbol is ``width`` bytes wide: a text byte or a word hash.
"""

from collections.abc import Iterator

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_SECTION = 2**16
_INITIAL_GRAM = 8


def find_anchor_segments(
    text: bytes, length: int, span: int, width: int = 1
) -> np.ndarray:
    """Return an (anchor, start, stop, uses) row for each run of up to ``span`` windows that share an anchor.

    A window's anchor is its minimizer, the smallest hash of its ``span`` q-grams, so identical windows get the
    same anchor regardless of position. ``uses`` is 2 if that q-gram repeats within the run, and 1 otherwise.
    """
    data = np.frombuffer(text, f"u{width}")
    return np.concatenate(
        [
            _find_section_segments(
                data[start : start + _WINDOWS_PER_SECTION + length - 1],
                length,
                span,
                start,
            )
            for start in range(0, len(data) - length + 1, _WINDOWS_PER_SECTION)
        ]
    )


def _doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield the prefix-doubling offsets that extend a prefix from ``length`` to ``target_length``."""
    while length < target_length:
        step = min(length, target_length - length)
        length += step
        yield step


def _find_section_segments(
    data: np.ndarray, length: int, span: int, offset: int
) -> np.ndarray:
    hashes = data.astype(np.int64)
    for step in _doubling_steps(1, length - span + 1):
        hashes = hashes[:-step] * pow(_HASH_BASE, step, 2**63) + hashes[step:]
    anchors = hashes
    for step in _doubling_steps(1, span):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    same_anchor = anchors[1:] == anchors[:-1]
    starts = np.append(0, np.flatnonzero(~same_anchor) + 1)
    # Find where the anchor slides out of the window and an equal q-gram replaces it. Only then can a run exceed span.
    repeats = np.flatnonzero(same_anchor & (hashes[: len(same_anchor)] == anchors[:-1]))
    if len(repeats):
        stops = [*starts[1:], len(anchors)]
        starts = np.concatenate(
            [
                np.arange(start, stop, span)
                for start, stop in zip(starts, stops, strict=True)
            ]
        )
    rows = np.ones((len(starts), 4), np.int64)
    rows[:, 0], rows[:, 1], rows[:, 2] = (
        anchors[starts],
        starts + offset,
        np.append(starts[1:], len(anchors)) + offset,
    )
    rows[np.searchsorted(starts, repeats, "right") - 1, 3] = 2
    return rows


def mark_unique_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions of windows that occur exactly once in the texts delimited by ``offsets``.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007), stopping at depth ``length``. Suffixes are
    first bucketed by their leading q-gram, and each points to its bucket's position in the suffix array.
    A bucket is refined by sorting it on the pointers of the suffixes at a given offset. Each pass reuses
    the updated pointers, so the offset can double. Suffixes in singleton buckets need no further
    refinement.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    depth = min(_INITIAL_GRAM // data.itemsize, length)
    qgrams = np.zeros(len(data) - depth + 1, np.uint64)
    for i in range(depth):
        qgrams = qgrams << (8 * data.itemsize) | data[i : i + len(qgrams)]
    pointers = np.zeros(len(data), np.int64)
    suffixes = qgrams.argsort()
    suffixes = suffixes[suffix_lengths[suffixes] >= depth]
    suffixes, positions = _update_bucket_pointers(
        pointers, suffixes, np.arange(len(suffixes)), qgrams[suffixes]
    )

    for offset in _doubling_steps(depth, length):
        depth += offset
        is_long_enough = suffix_lengths[suffixes] >= depth
        suffixes = suffixes[is_long_enough]
        positions = positions[is_long_enough]
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
        order = keys.argsort(kind="stable")
        suffixes, positions = _update_bucket_pointers(
            pointers, suffixes[order], positions, keys[order]
        )

    is_unique = suffix_lengths >= length
    is_unique[suffixes] = False
    return is_unique


def _update_bucket_pointers(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    positions: np.ndarray,
    sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket by key, update ``pointers`` in place, and return the suffixes and positions in non-singleton buckets."""
    is_boundary = np.ones(len(suffixes) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    pointers[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    return suffixes[is_shared], positions[is_shared]
