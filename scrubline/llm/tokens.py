"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from scrubline.llm.rows import (
    decodable_text,
    flatten_to_bytes,
    slices_by_size,
    use_small_batches,
)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)

_SLICE_BYTES = 2**20
_CACHE_BYTES = 6 * 2**20
_BYTES_PER_CALL, _WORDS_PER_TEXT = 2**15, 200


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    documents: DataFrame,
    max_length: int = 1024,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row's full text, append ``eos_id``, and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, the piece's ``start`` and ``length``, the document's total token count as
    ``doc_tokens``, and ``token_ids`` packed as little-endian uint32. Null or empty text yields only
    ``eos_id``. Every row is tokenized, including rows with null or duplicate ids; other columns
    are ignored. ``tokenizer_file`` is read on the driver and sent to the executors.
    """
    use_small_batches(documents)
    tokenizer_json = Tokenizer.from_file(
        tokenizer_file or default_tokenizer_file()
    ).to_str()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable the tokenizer's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            start = 0
            for texts in slices_by_size(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(start, len(texts)),
                    with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
                start += len(texts)

    texts = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"), decodable_text().alias("text")
    )
    return texts.mapInArrow(tokenize, PIECES_SCHEMA)


class Encoder:
    """Encodes texts to token ids, caching per word so that a byte-level tokenizer only runs on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        # Byte-level token strings have one character per byte.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not _splits_at_word_boundaries(self._tokenizer):
            return self._encode_each(texts)
        data, offsets = flatten_to_bytes(texts)
        is_boundary = _mark_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            pc.list_flatten(ids).to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids. Common words appear early, so a full cache stops growing without eviction."""
        is_hit = pc.is_in(self._words, words)
        hit_words = self._words.filter(is_hit)
        hit_ids = self._ids.filter(is_hit)
        new_words = words.filter(pc.invert(pc.is_in(words, hit_words)))
        new_ids = self._encode_words(new_words)
        if self._words.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([hit_ids, new_ids]).take(
            pc.index_in(words, pa.concat_arrays([hit_words, new_words]))
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Concatenate words where that preserves their boundaries, encode, and split the ids by token byte length."""
        data, offsets = flatten_to_bytes(words)
        needs_split = ~_mark_word_boundaries(data)[offsets]
        needs_split[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_each(_to_string_array(data, offsets[needs_split]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right"), ids
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for batch in slices_by_size(texts, _BYTES_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary found by :func:`_mark_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"(?a)<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in added
        )
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are word boundaries, considering only ASCII characters.

    A boundary falls before a space or newline that follows a visible character, before a period or
    comma that follows a letter, and before a space that precedes a letter.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // max_length)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
    ) * max_length
    length = np.minimum(doc_tokens[doc_idx] - start, max_length)
    byte_offsets = np.append(0, length.cumsum()) * ids.itemsize
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_idx), [None, *map(pa.py_buffer, (byte_offsets, ids))]
    )
    columns = [
        doc_ids.take(doc_idx),
        start,
        length,
        doc_tokens[doc_idx],
        packed_ids.cast(pa.binary()),
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
    )
