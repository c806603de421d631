"""All-pairs similarity for a small group within one task, using the product of its text-shingle matrix."""

from collections.abc import Iterator, Sequence

import numpy as np

ROUNDING_TOLERANCE = 1e-6


def find_group_links(
    ids: Sequence,
    salts: np.ndarray,
    shingles: Sequence[np.ndarray],
    threshold: float,
    block_size: int,
) -> Iterator[tuple]:
    """Yield ``(id, original_id, similarity)`` for each near-duplicate of an earlier text. ``ids`` must be ascending.

    When several originals qualify, this picks the same one as the distributed join for large groups,
    so both code paths produce the same links.
    """
    first_seen: dict[bytes, int] = {}
    for i, text_shingles in enumerate(shingles):
        first_idx = first_seen.setdefault(text_shingles.tobytes(), i)
        if ids[first_idx] != ids[i]:
            yield ids[i], ids[first_idx], 1.0
    unique_idx = list(first_seen.values())
    if len(unique_idx) < 2:
        return

    sizes = np.array([len(shingles[i]) for i in unique_idx])
    all_shingles = np.concatenate([shingles[i] for i in unique_idx])
    _, shingle_idx, doc_freq = np.unique(
        all_shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_idx] > 1
    text_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    shingle_idx = shingle_idx[is_shared]
    matrix = np.zeros((len(sizes), np.count_nonzero(doc_freq > 1)), np.float32)
    matrix[text_idx, np.cumsum(doc_freq > 1)[shingle_idx] - 1] = 1
    overlap = np.tril(matrix @ matrix.T, -1).astype(np.int64)
    similarity = overlap / (sizes[:, None] + sizes - overlap)
    similarity[similarity < threshold] = 0

    if np.count_nonzero(similarity, axis=1).max() > 1:
        likely = similarity * _mark_likely_candidates(
            text_idx,
            shingle_idx,
            doc_freq[shingle_idx],
            sizes,
            salts[unique_idx],
            threshold,
            block_size,
        )
        similarity = np.where(likely.any(axis=1, keepdims=True), likely, similarity)
    for i, match_idx in enumerate(_last_argmax(similarity)):
        if (
            similarity[i, match_idx]
            and ids[unique_idx[match_idx]] != ids[unique_idx[i]]
        ):
            yield ids[unique_idx[i]], ids[unique_idx[match_idx]], similarity[
                i, match_idx
            ]


def _last_argmax(matrix: np.ndarray) -> np.ndarray:
    return matrix.shape[1] - 1 - matrix[:, ::-1].argmax(axis=1)


def _mark_likely_candidates(
    text_idx: np.ndarray,
    shingle_idx: np.ndarray,
    doc_freq: np.ndarray,
    sizes: np.ndarray,
    salts: np.ndarray,
    threshold: float,
    block_size: int,
) -> np.ndarray:
    """Return a mask of each text's most frequent first text and predecessor in its prefix shingles' posting lists."""
    shingle_idx = shingle_idx[np.lexsort((-shingle_idx, -doc_freq, text_idx))]
    size = sizes[text_idx]
    suffix_length = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx) + 1
    max_match_size = np.floor(
        suffix_length * (1 + threshold) / threshold - size + ROUNDING_TOLERANCE
    )
    prefix = np.flatnonzero(max_match_size + ROUNDING_TOLERANCE >= threshold * size)
    text_idx = text_idx[prefix]
    shingle_idx = shingle_idx[prefix]
    size = size[prefix]
    max_match_size = max_match_size[prefix]

    _, first, shingle_idx, posting_counts = np.unique(
        shingle_idx, return_index=True, return_inverse=True, return_counts=True
    )
    block = shingle_idx * len(sizes) + salts[text_idx] % -(
        -posting_counts[shingle_idx] // block_size
    )
    order = np.argsort(block, kind="stable")
    previous = np.arange(len(text_idx))
    same_block = np.diff(block[order]) == 0
    previous[order[1:][same_block]] = order[:-1][same_block]

    mask = np.zeros((len(sizes), len(sizes)), bool)
    for other in (first[shingle_idx], previous):
        is_candidate = (
            (text_idx[other] < text_idx)
            & (size[other] <= max_match_size)
            & (size <= max_match_size[other])
        )
        pair_counts = np.zeros(mask.shape, np.int32)
        np.add.at(
            pair_counts, (text_idx[is_candidate], text_idx[other][is_candidate]), 1
        )
        mask[np.arange(len(sizes)), _last_argmax(pair_counts)] |= pair_counts.any(
            axis=1
        )
    return mask
