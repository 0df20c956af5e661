"""Compute token ids and offsets using a ``tokenizers`` file."""

from __future__ import annotations

import codecs
import json
import os
import string
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fraudsieve.storage.folder import Folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Offsets are computed in slices of about this size. Each slice needs roughly 15 times its size in memory.
SLICE_BYTES = 12 * 2**20

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and all other bytes to U+0100 onwards.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_CHARACTERS = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# UTF-8 lead bytes that never start a whitespace character.
VISIBLE_LEAD_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])

# Latin or Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer does not split.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


class Encoder:
    """Batch text encoder that adds no special tokens and treats any in the input as ordinary text.

    It is created on the driver and lazily loads its vocabulary on first use in a task.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """``path`` is any Spark-readable file. Defaults to ``TOKENIZER_FILE`` in the local ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
        )
        folder, _, filename = path.rpartition("/")
        self._definition = spark.sparkContext.broadcast(
            Folder(spark, folder or ".").read_text(filename)
        )
        self._loaded = None

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return self._vocabulary().ids(texts.cast(pa.large_string()))

    def offsets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token start and end offsets, in code points. Tokens may share a character."""
        texts = texts.cast(pa.large_string())
        _, slice_starts = np.unique(
            _get_buffer_and_offsets(texts)[1][:-1] // SLICE_BYTES, return_index=True
        )
        for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
            yield from self._vocabulary().offsets(texts[start:end])

    def _vocabulary(self) -> _PerTextEncoder:
        if self._loaded is None:
            definition = self._definition.value
            encoder_cls = (
                _DistinctWordEncoder
                if _is_plain_byte_level(json.loads(definition))
                else _PerTextEncoder
            )
            self._loaded = encoder_cls(definition)
        return self._loaded


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            model.get(key)
            for key in ("end_of_word_suffix", "continuing_subword_prefix")
        )
        and all(character in model["vocab"] for character in BYTE_CHARACTERS)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


class _PerTextEncoder:
    """Generic encoder that works with any tokenizer by calling it once per text."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
            for text in texts
        ]

    def offsets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in texts:
            spans = self.tokenizer.encode(
                text.as_py(), add_special_tokens=False
            ).offsets
            yield tuple(np.array(spans, np.int64).reshape(-1, 2).T)


class _DistinctWordEncoder(_PerTextEncoder):
    """Fast path for byte-level tokenizers that encodes each distinct word once per batch, with identical output."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        data, text_offsets = _get_buffer_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = _array_from_offsets(
            data, word_offsets, pa.large_string()
        ).dictionary_encode()
        id_buffer, id_offsets = _get_buffer_and_offsets(
            self._word_ids(words.dictionary).take(words.indices)
        )
        ends = (
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:])]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(np.frombuffer(id_buffer, TOKEN_ID_DTYPE), ends)[:-1]

    def offsets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text, ids in zip(texts, self.ids(texts)):
            byte_lengths = self.token_bytes.take(ids)
            byte_ends = byte_lengths.cumsum()
            cumulative_chars = np.cumsum(
                np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 != 0x80
            )
            yield cumulative_chars.take(
                byte_ends - byte_lengths
            ) - 1, cumulative_chars.take(byte_ends - 1)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Plain words skip pre-tokenization, as they need no splitting."""
        data, offsets = _get_buffer_and_offsets(words)
        byte_chars, _ = codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)
        tokenize = self.tokenizer.model.tokenize
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        is_boundary = np.zeros(len(byte_chars) + 1, bool)
        is_boundary[offsets] = True
        for i in np.flatnonzero(
            pc.invert(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        ).tolist():
            for end in accumulate(
                (len(piece) for piece, _ in pre_tokenize(words[i].as_py())),
                initial=offsets[i],
            ):
                is_boundary[end] = True
        spans = pairwise(np.flatnonzero(is_boundary).tolist())
        ids = np.fromiter(
            (
                token.id
                for start, end in spans
                for token in tokenize(byte_chars[start:end])
            ),
            TOKEN_ID_DTYPE,
        )
        id_offsets = np.searchsorted(
            self.token_bytes.take(ids).cumsum(), offsets, side="right"
        )
        return _array_from_offsets(
            pa.py_buffer(ids), id_offsets * TOKEN_ID_DTYPE.itemsize, pa.large_binary()
        )


def _find_word_boundaries(data: pa.Buffer, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the text can be split without changing its byte-level tokenization.

    Boundaries fall before the whitespace character that precedes a word, after that character unless it
    is a space, and between a letter and punctuation.
    """
    text = data.to_pybytes()

    def is_in(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[text_offsets] = True
    before_word = (
        is_in(string.whitespace.encode())[:-1]
        & is_in(VISIBLE_LEAD_BYTES)[1:]
        & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= before_word
    is_boundary[1:-1] |= before_word & ~is_in(b" ")[:-1]
    is_boundary[1:-1] |= (
        is_in(string.ascii_letters.encode())[:-1]
        & is_in(string.punctuation.encode())[1:]
    )
    return np.flatnonzero(is_boundary)


def _get_buffer_and_offsets(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and zero-based offsets, including the end, of an Arrow array with 64-bit offsets."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (data or pa.py_buffer(b""))[offsets[0] : offsets[-1]], offsets - offsets[0]


def _array_from_offsets(
    data: pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
