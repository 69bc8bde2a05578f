"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbtide.llm import arrays
from ebbtide.llm.arrays import ArrowColumn

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 2048
MAX_CACHE_BYTES = 32 * 2**20
_CHUNK_BYTES = 4 * 2**20
# UTF-8 lead bytes of all non-ASCII whitespace, keyed by the number of continuation bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = {1: [0xC2], 2: [0xE1, 0xE2, 0xE3]}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and little-endian 32-bit ``ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``max_tokens`` are split: the first piece holds the remainder and the rest
    are full. Each row is a separate document regardless of its id. Other columns are ignored.

    ``tokenizer_file`` is read on the machine that submits the job. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    split_by_word = _supports_word_splitting(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(tokenizer_json, split_by_word)
            for row_slice in arrays.iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, schema
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, since most words in a corpus repeat."""

    def __init__(self, tokenizer_json: str, split_by_word: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = split_by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, text_offsets = arrays.to_byte_buffer(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_split_point[_find_safe_split_points(data)] = True
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        token_ids = self._look_up(arrays.to_binary_array(data, split_points))
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, words]).dictionary_encode()
        new_words = [
            word.decode(errors="replace")
            for word in dict_array.dictionary[num_cached:].to_pylist()
        ]
        id_chunks = [self._ids]
        for start in range(0, len(new_words), 4096):
            batch = new_words[start : start + 4096]
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_chunks.append(
                pa.array([encoding.ids for encoding in encoded], self._ids.type)
            )
        self._known, self._ids = dict_array.dictionary, pa.concat_arrays(id_chunks)
        return self._ids.take(dict_array.indices[num_cached:])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level regex ends a token regardless of context.

    These occur before a space or newline that does not follow other whitespace, and between a
    lowercase letter and a period or comma.
    """
    before, after = data[:-1], data[1:]
    space_splits = np.flatnonzero(
        (before > ord(" ")) & ((after == ord(" ")) | (after == ord("\n")))
    )
    for lookback, lead_bytes in _MULTIBYTE_SPACE_LEAD_BYTES.items():
        space_splits = space_splits[
            ~np.isin(data[np.maximum(space_splits - lookback, 0)], lead_bytes)
        ]
    punctuation_splits = np.flatnonzero(
        (before - ord("a") < 26) & ((after == ord(".")) | (after == ord(",")))
    )
    return np.concatenate([space_splits, punctuation_splits]) + 1


def _supports_word_splitting(config: dict) -> bool:
    """Return whether pre-splitting texts at safe split points leaves the token ids unchanged."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    may_span_splits = any(
        set(" \n.,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
        for token in config.get("added_tokens", ())
    )
    return is_byte_level and not alters_text and not may_span_splits


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths.astype(np.int64) // max_tokens)
    offsets = arrays.lengths_to_offsets(piece_counts)
    doc_indices = arrays.get_parent_indices(offsets)
    piece_indices = np.arange(len(doc_indices)) - offsets[doc_indices]
    ends = doc_lengths[doc_indices] - max_tokens * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    starts = np.maximum(ends - max_tokens, 0)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": arrays.to_binary_array(
            token_ids, arrays.lengths_to_offsets(ends - starts)
        ),
    }
    return pa.record_batch(columns)
