"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. Platt scaling converts the good
dictionary's savings per input byte into a probability. Scoring runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from scrubline.llm.rows import slices_by_size, text_or_empty, use_small_batches

_CHUNK_BYTES = 4096
_DICTIONARY_BYTES = 64 * 2**10
_DICTIONARY_SAMPLE_BYTES = 512
_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Smooth each measurement with this many bytes of typical text so short texts don't get extreme scores.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class QualityModel:
    """Good and bad compression dictionaries, the median savings per byte, and Platt scaling coefficients."""

    good: bytes
    bad: bytes
    typical_saving: float
    slope: float
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is good."""
        savings = _smoothed_savings_per_byte(
            _bytes_saved(self.good, self.bad, texts), texts, self.typical_saving
        )
        return _logistic(self.slope * savings + self.intercept)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    example_chars: int = 8192,
) -> QualityModel:
    """Fit a model on a deterministic sample of the documents labeled 0 or 1 in ``labels`` (doc_id, quality).

    Samples up to ``max_examples`` documents and takes a passage of up to ``example_chars`` characters
    from a pseudorandom offset in each. Null ids, other label values and documents with conflicting
    labels are ignored, and examples are deduplicated. If either class has no examples, the model gives
    a constant score: the smoothed fraction of good examples, or 0.5 if there are no examples at all.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    start = (
        pmod(F.hash("text"), greatest(length("text") - example_chars + 1, lit(1))) + 1
    )
    passages = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(
            F.max(substring("text", start, example_chars))
            .cast("binary")
            .alias("passage")
        )
    )
    examples = dict.fromkeys(
        (bytes(row.passage), row.quality == 1) for row in sorted(passages.collect())
    )
    return _fit(
        np.array([text for text, _ in examples], object),
        np.array([is_good for _, is_good in examples], bool),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5, else 0), based only on each row's full text.

    All rows and columns are preserved, except that existing columns with these two names are replaced.
    Null and empty texts get the score of a typical text, and duplicate rows get identical scores.
    """

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        model.scores(chunk.to_pylist())
                        for chunk in slices_by_size(texts, 2**20)
                    ]
                )
            )

    use_small_batches(documents)
    scored = documents.withColumn(
        "score", score_batches(text_or_empty().cast("binary"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit(texts: np.ndarray, is_good: np.ndarray) -> QualityModel:
    if is_good.all() or not is_good.any():
        return QualityModel(
            b"",
            b"",
            0.0,
            0.0,
            float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))),
        )
    # Dictionaries memorize their training examples, so measure savings out of fold to avoid leakage.
    saved_bytes = np.zeros(len(texts))
    for fold in range(_FOLDS):
        is_held_out = np.arange(len(texts)) % _FOLDS == fold
        good_dict = _train_dictionary(texts[is_good & ~is_held_out])
        bad_dict = _train_dictionary(texts[~is_good & ~is_held_out])
        saved_bytes[is_held_out] = _bytes_saved(good_dict, bad_dict, texts[is_held_out])
    prior = float(np.median(_smoothed_savings_per_byte(saved_bytes, texts, 0.0)))
    slope, intercept = _platt_scaling(
        _smoothed_savings_per_byte(saved_bytes, texts, prior), is_good
    )
    return QualityModel(
        _train_dictionary(texts[is_good]),
        _train_dictionary(texts[~is_good]),
        prior,
        slope,
        intercept,
    )


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a compression dictionary, falling back to the raw text if there are too few samples."""
    samples = [
        chunk
        for text in texts
        for chunk in _split_into_chunks(text, _DICTIONARY_SAMPLE_BYTES)
    ]
    size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 4)
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-_DICTIONARY_BYTES:]


def _bytes_saved(
    good_dict: bytes, bad_dict: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes saved per text by compressing with ``good_dict`` instead of ``bad_dict``.

    Chunks are compressed independently; otherwise a long text would match against itself instead of the dictionary.
    """

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        ).compress
        return np.array(
            [
                sum(
                    len(compress(chunk))
                    for chunk in _split_into_chunks(text, _CHUNK_BYTES)
                )
                for text in texts
            ],
            float,
        )

    return compressed_sizes(bad_dict) - compressed_sizes(good_dict)


def _smoothed_savings_per_byte(
    saved_bytes: np.ndarray, texts: Sequence[bytes], prior: float
) -> np.ndarray:
    return (saved_bytes + prior * _PRIOR_BYTES) / (
        np.array([len(text) for text in texts]) + _PRIOR_BYTES
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _platt_scaling(values: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Platt's smoothed targets keep them finite on separable data."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = values.mean()
    scale = max(values.std(), 1e-9)
    design = np.column_stack([(values - mean) / scale, np.ones(len(values))])
    weights, ridge = np.zeros(2), 1e-2
    for _ in range(50):
        fitted = _logistic(design @ weights)
        hessian = (design.T * fitted * (1 - fitted)) @ design + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (targets - fitted) - ridge * weights
        ).clip(-1, 1)
    return float(weights[0] / scale), float(weights[1] - weights[0] * mean / scale)
