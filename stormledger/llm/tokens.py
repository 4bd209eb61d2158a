"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and most words repeat. For these tokenizers,
each task encodes every distinct word once and reassembles the texts with Arrow. The ids are the
same as from encoding whole texts, which is the fallback for all other tokenizers. Following the
library's default, a special token that appears literally in a text is encoded as its own id.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from stormledger.llm.batches import slice_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PORTION_BYTES = 4 << 20
_MAX_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_STRING = 32
_CLAUSE_MARKS = b".,;:!?"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2
_ID_LIST_TYPE = pa.list_(pa.int32())


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def sanitize_text(text: Column) -> Column:
    """Prepare text for tokenization: replace invalid UTF-8 and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def token_ids(text: Column, tokenizer: Broadcast[str]) -> Column:
    """Encode the full text without adding special tokens. Null text yields an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachingEncoder(tokenizer.value)
        for texts in batches:
            yield from encoder.encode(texts)

    return encode(sanitize_text(text))


def token_count(text: Column, tokenizer: Broadcast[str]) -> Column:
    """Return the length of ``token_ids`` without transferring the ids from Python to the JVM."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachingEncoder(tokenizer.value)
        for texts in batches:
            for ids in encoder.encode(texts):
                yield ids.value_lengths().cast(pa.int64())

    return count(sanitize_text(text))


class CachingEncoder:
    """Per-task tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _build_safe_split_table(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids in input order, a few megabytes at a time. Texts must not be null."""
        encode = self._from_words if self._may_cut.any() else self._afresh
        for rows in slice_by_size(pc.binary_length(texts).to_numpy(), _PORTION_BYTES):
            yield encode(texts[rows])

    def _from_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = _to_bytes_and_offsets(texts)
        is_split = self._cuts_in(data)
        # Don't split before a text's last byte: the lookahead byte belongs to the next text.
        is_split[offsets - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = _to_string_array(data, splits).dictionary_encode()
        ids = self._remembered(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(splits, offsets)), ids.values
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._end_to_end(new_words)])
        return self._ids.take(cache_indices)

    def _end_to_end(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words for faster encoding, then split the ids per word by byte offset."""
        data, offsets = _to_bytes_and_offsets(words)
        can_concat = self._cuts_in(data)[offsets]
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_STRING] = False
        ids = self._afresh(_to_string_array(data, offsets[~can_concat])).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )

    def _afresh(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for rows in slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _cuts_in(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, of splits that change no ids."""
        split_types = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_types == _BEFORE_PAIR
        is_split[1:-1] |= split_types == _WITHIN_PAIR
        return is_split

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of whether text can be split before or within each byte pair.

    A split is safe before a space or line feed, unless the next byte could start more whitespace or
    a special token, and between a letter and clause punctuation. Missing a split point only
    produces a longer word.
    """
    split_types = np.zeros((256, 256), np.uint8)
    if _is_plain_byte_bpe(tokenizer):
        special = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        lead_bytes = set(range(ord("!"), 256)).difference(
            _MULTIBYTE_SPACE_LEAD_BYTES, (s[0] for s in special)
        )
        punctuation = set(_CLAUSE_MARKS).difference(*special)
        split_types[np.ix_(list(b" \n"), list(lead_bytes))] = _BEFORE_PAIR
        split_types[np.ix_(list(string.ascii_letters.encode()), list(punctuation))] = (
            _WITHIN_PAIR
        )
    return split_types.ravel()


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is lossless, position-independent byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or any(map(str.isspace, token.content))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())
    return byte_lengths


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
