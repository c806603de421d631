"""Detect and redact PII with regex patterns and a trained character-level tagger.

The tagger scans each full text in overlapping windows and adds spans the patterns miss, such as a card
number with a mistyped digit, a phone number without a country code or an email address obfuscated with
"[at]". Detection runs in a single pass with no shuffle.
"""

import random
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    struct,
    transform,
)

from scrubline.llm.pii_patterns import KINDS, Span, sort_spans, find_pattern_spans
from scrubline.llm.pii_spellings import generate_non_pii_number, generate_pii_variant
from scrubline.llm.rows import (
    decodable_text,
    slices_by_size,
    deterministic_uniform,
    use_small_batches,
)
from scrubline.llm.tagger import Tagger, fit_tagger, to_symbols

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_WINDOW_SCHEMA = "turn double, sort string, text string, tags binary"

_STRIDE, _OVERLAP, _TRAINING_WINDOW = 448, 64, 72
_PADDING = "\n"
_WINDOWS_PER_BATCH = 2048
_SLICE_BYTES = 2 * 2**20

# PII is rare, so oversample windows that contain a span or a hard negative.
_WINDOW_WEIGHTS = {
    "span": 30,
    "respelled": 30,
    "harmless": 15,
    "lookalike": 15,
    "plain": 1,
}
_LOOKALIKE_PATTERN = re.compile(r"[0-9@]\S*")
# The (pattern, minimum match count) a predicted span must satisfy to be accepted.
_EVIDENCE_RULES = {
    "email": (r"\w(?:@| ?[\[(]at[\])] ?)\w", 1),
    "ip": (r"\d+", 4),
    "card": (r"\d", 12),
    "phone": (r"\d", 7),
}
_DEFAULT_EVIDENCE_RULE = (r"\w", 2)
# Each tag is one byte, with 0 reserved for characters outside any span.
_MAX_KINDS = 255


class PiiTagger(NamedTuple):
    """A trained network and its PII kinds. Tag ``i + 1`` maps to ``kinds[i]``."""

    network: Tagger
    kinds: tuple[str, ...]


def train_pii_tagger(
    documents: DataFrame,
    labels: str | None = None,
    sample_documents: int = 10_000,
    max_windows: int = 4000,
    steps: int = 400,
) -> PiiTagger | None:
    """Train on up to ``max_windows`` windows from a deterministic sample of about ``sample_documents`` rows.

    ``labels`` names a column of manually annotated spans (kind, start, end), which may include kinds with
    no pattern. If omitted, pattern matches serve as labels, with the Luhn check disabled. Each match is
    then augmented with an alternative format and with a negative example such as a date or amount.
    Null texts and labels are treated as empty, and windows are deduplicated. Annotations that contain a
    null, are empty or are out of bounds are ignored. Returns None if the sample contains no spans.
    """
    fraction = sample_documents / max(documents.count(), 1)
    spans = _filter_valid_spans(labels) if labels else lit(None)
    sample = documents.filter(
        deterministic_uniform("doc_id", "text") < fraction
    ).select(decodable_text(), spans.cast(_SPANS_SCHEMA))
    sample = sample.toDF("text", "spans")
    kinds = _collect_kinds(sample) if labels else KINDS
    candidate_windows = sample.mapInArrow(
        partial(_generate_training_windows, kinds), _WINDOW_SCHEMA
    )
    windows = candidate_windows.distinct().orderBy("turn").limit(max_windows).collect()
    categories = [window.sort for window in windows]
    if "span" not in categories:
        return None
    _, category_ids, counts = np.unique(
        categories, return_inverse=True, return_counts=True
    )
    symbols = to_symbols("".join(window.text for window in windows)).reshape(
        len(windows), -1
    )
    tags = np.frombuffer(b"".join(window.tags for window in windows), np.uint8).reshape(
        len(windows), -1
    )
    return PiiTagger(
        fit_tagger(
            symbols.T,
            tags.T,
            1 / (len(counts) * counts[category_ids]),
            len(kinds),
            steps,
        ),
        kinds,
    )


def find_pii(documents: DataFrame, tagger: PiiTagger | None) -> DataFrame:
    """Add ``base_spans`` (pattern matches) and ``spans`` (pattern matches plus tagger predictions).

    Spans are (kind, start, end) in code points, sorted by start and kind. Pattern spans of different
    kinds may overlap; predictions add only ranges the patterns don't cover. Null and empty texts have no
    spans. Every row is preserved and its result depends only on its full text, so duplicate rows get the
    same spans. Existing columns with either output name are replaced; all others are preserved.
    """

    @arrow_udf(f"base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            _, *span_columns = zip(*_detect_batch_spans(texts, tagger), strict=True)
            arrays = [pa.array(spans, _ARROW_SPANS_TYPE) for spans in span_columns]
            yield pa.StructArray.from_arrays(arrays, ["base_spans", "spans"])

    use_small_batches(documents)
    with_spans = documents.withColumn("spans", detect_spans(decodable_text()))
    return with_spans.withColumns(
        {"base_spans": col("spans.base_spans"), "spans": col("spans.spans")}
    )


def redact_pii(documents: DataFrame, tagger: PiiTagger | None) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null texts, texts without spans and other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            redacted = [
                _redact_text(text, spans) if spans else None
                for text, _, spans in _detect_batch_spans(texts, tagger)
            ]
            yield pa.array(redacted, pa.string())

    use_small_batches(documents)
    return documents.withColumn(
        "text", coalesce(redact_batches(decodable_text()), "text")
    )


def format_spans(spans_col: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def predict_spans(texts: Sequence[str], tagger: PiiTagger) -> list[list[Span]]:
    """Predict spans per text, one per run of equal nonzero tags. Padding prevents windows from crossing texts."""
    padded_texts = [
        (_PADDING * _OVERLAP + text) + _PADDING * (-(len(text) + _OVERLAP) % _STRIDE)
        for text in texts
    ]
    windows = sliding_window_view(
        to_symbols("".join(padded_texts) + _PADDING * _OVERLAP), _STRIDE + _OVERLAP
    )[::_STRIDE]
    batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
    tags = merge_tag_paths(
        np.concatenate([tagger.network.decode(batch.T).T for batch in batches]),
        _OVERLAP,
    )

    predictions, offset = [], _OVERLAP
    for text, padded_text in zip(texts, padded_texts, strict=True):
        text_tags, offset = tags[offset : offset + len(text)], offset + len(padded_text)
        boundaries = (
            [
                0,
                *(np.flatnonzero(text_tags[1:] != text_tags[:-1]) + 1).tolist(),
                len(text_tags),
            ]
            if text_tags.any()
            else []
        )
        runs = zip(boundaries, boundaries[1:], strict=False)
        predictions.append(
            [
                Span(tagger.kinds[text_tags[start] - 1], start, end)
                for start, end in runs
                if text_tags[start]
            ]
        )
    return predictions


def merge_tag_paths(paths: np.ndarray, overlap: int) -> np.ndarray:
    """Merge the tag paths of consecutive overlapping windows into one sequence.

    Windows have little context at their edges, so adjacent paths are joined at the position closest to the
    middle of the overlap where their tags agree. This keeps spans that cross a window boundary intact.
    """
    tails = paths[:-1, -overlap:]
    heads = paths[1:, :overlap]
    positions = np.arange(overlap)
    splice_points = (
        np.abs(positions - overlap // 2) + overlap * (tails != heads)
    ).argmin(axis=1)
    merged = paths.copy()
    merged[1:, :overlap] = np.where(positions < splice_points[:, None], tails, heads)
    return np.append(merged[:, :-overlap], merged[-1, -overlap:])


def _detect_batch_spans(
    batch: pa.Array, tagger: PiiTagger | None
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield (text, pattern spans, all spans) for each text in the batch."""
    for chunk in slices_by_size(batch, _SLICE_BYTES):
        texts = chunk.to_pylist()
        for text, predicted_spans in zip(
            texts,
            predict_spans(texts, tagger) if tagger else [[]] * len(texts),
            strict=True,
        ):
            base_spans = find_pattern_spans(text)
            yield text, base_spans, (
                sort_spans(
                    base_spans
                    + _find_additional_spans(text, base_spans, predicted_spans)
                )
                if predicted_spans
                else base_spans
            )


def _find_additional_spans(
    text: str, base_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    """Return the segments of predicted spans that no pattern span covers and that pass their evidence rule."""
    is_uncovered = _spans_to_tags(len(text), base_spans) == 0
    additional_spans = []
    for span in predicted_spans:
        pattern, min_matches = _EVIDENCE_RULES.get(span.kind, _DEFAULT_EVIDENCE_RULE)
        boundaries = span.start + np.flatnonzero(
            np.diff(is_uncovered[span.start : span.end], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            segment = text[start:end]
            if len(re.findall(pattern, segment)) >= min_matches:
                additional_spans.append(
                    Span(
                        span.kind,
                        end - len(segment.lstrip()),
                        start + len(segment.rstrip()),
                    )
                )
    return additional_spans


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _spans_to_tags(
    length: int, spans: list[Span], kinds: Sequence[str] = KINDS
) -> np.ndarray:
    tags = np.zeros(length, np.uint8)
    for span in reversed(spans):
        tags[span.start : span.end] = kinds.index(span.kind) + 1
    return tags


def _filter_valid_spans(labels: str) -> Column:
    def is_valid(span: Column) -> Column:
        return (
            span.kind.isNotNull()
            & span.start.between(0, span.end - 1)
            & (span.end <= F.length("text"))
        )

    valid_spans = F.filter(coalesce(labels, array()), is_valid)
    return transform(valid_spans, lambda span: struct(span.kind, span.start, span.end))


def _collect_kinds(sample: DataFrame) -> tuple[str, ...]:
    """Return the built-in kinds followed by any custom kinds in the annotations."""
    annotated_kinds = (
        sample.select(explode("spans.kind")).distinct().take(_MAX_KINDS + 1)
    )
    kinds = (*KINDS, *sorted({kind for (kind,) in annotated_kinds} - set(KINDS)))
    if len(kinds) > _MAX_KINDS:
        raise ValueError(f"a tagger can learn at most {_MAX_KINDS} kinds of spans")
    return kinds


def _generate_training_windows(
    kinds: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of training windows. ``turn`` is a weighted random sampling key; lowest is selected first."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            rng = random.Random(row["text"])
            for category, text, tags in _generate_examples(
                row["text"], row["spans"], kinds, rng
            ):
                rows.append(
                    {
                        "turn": rng.random() / _WINDOW_WEIGHTS[category],
                        "sort": category,
                        "text": text,
                        "tags": tags,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _generate_examples(
    text: str, annotations: list[dict] | None, kinds: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str, bytes]]:
    """Yield (category, window, tags) around each span, each PII lookalike and one random position.

    If ``annotations`` is None, each pattern match also yields two augmented examples, one positive and one negative.
    """
    spans = (
        find_pattern_spans(text, check_luhn=False)
        if annotations is None
        else [Span(**annotation) for annotation in annotations]
    )
    tags = _spans_to_tags(len(text), spans, kinds).tobytes()
    positions = [("span", (span.start + span.end) // 2) for span in spans]
    positions += [
        ("lookalike", match.start())
        for match in _LOOKALIKE_PATTERN.finditer(text)
        if not tags[match.start()]
    ]
    for category, position in [*positions, ("plain", rng.randint(0, len(text)))]:
        yield category, *_sample_window_near(position, text, tags, rng)
    for kind, start, end in spans if annotations is None else []:
        before = slice(max(start - _TRAINING_WINDOW, 0), start)
        after = slice(end, end + _TRAINING_WINDOW)
        variant = (
            "respelled",
            generate_pii_variant(kind, text[start:end], rng),
            kinds.index(kind) + 1,
        )
        for category, replacement, tag in variant, (
            "harmless",
            generate_non_pii_number(rng),
            0,
        ):
            augmented = (
                text[before] + replacement + text[after],
                tags[before] + bytes([tag]) * len(replacement) + tags[after],
            )
            yield category, *_sample_window_near(
                len(text[before]) + len(replacement) // 2, *augmented, rng
            )


def _sample_window_near(
    position: int, text: str, tags: bytes, rng: random.Random
) -> tuple[str, bytes]:
    """Sample a window of text and tags with ``position`` in its middle half, padding past the text's ends."""
    half_width = _TRAINING_WINDOW // 2
    center = min(
        max(position + rng.randint(-half_width // 2, half_width // 2), 0), len(text)
    )
    left_padding = max(half_width - center, 0)
    window = slice(max(center - half_width, 0), center + half_width)
    padded_text = (_PADDING * left_padding + text[window]).ljust(
        _TRAINING_WINDOW, _PADDING
    )
    return padded_text, (bytes(left_padding) + tags[window]).ljust(
        _TRAINING_WINDOW, b"\0"
    )
