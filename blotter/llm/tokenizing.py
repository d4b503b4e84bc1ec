"""Tokenize text using a vocabulary file, caching token ids per word to avoid re-encoding."""

import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blotter.llm.workers import (
    build_binary_array,
    chunk_batches,
    flatten_binary_array,
    hash_texts,
    ship_package,
)

# Token ids are serialized and returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

EncodedRows = Iterator[tuple[int | None, np.ndarray]]

# Size limit and number of hash table slots for each worker's cache of words and their token ids.
_REMEMBERED_BYTES, _SLOTS = 24 * 2**20, 2**22
_WORDS_PER_CALL = 1024

_STOPS, _SPACES = b".,;:!?", b" \t\r\n"
_IS_DELIMITER = bytes(byte in _STOPS + _SPACES for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_STRINGS = (
    "the",
    "A",
    "é",
    "7",
    "'s",
    ".",
    "?",
    "#",
    " ",
    "\n",
    "\t",
    "\u0301",
    "\u00a0",
    "\u2003",
    "\u4e2d",
)

# ASCII and Latin-1 letters. A plain word consists of these, with an optional leading space.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def pack_ids(id_lists: list[list[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    ids = pa.array(id_lists, pa.list_(pa.uint32()))
    return build_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets where punctuation follows an ASCII letter or whitespace follows a visible character."""
    offsets = (
        np.flatnonzero(np.frombuffer(data.tobytes().translate(_IS_DELIMITER), bool)[3:])
        + 3
    )
    last = data[offsets - 1]
    second_last = data[offsets - 2]
    third_last = data[offsets - 3]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_visible = (32 < last) & (last < 127) | (0xC2 < second_last) & (
        second_last < 0xE0
    )
    is_visible |= (third_last == 0xE0) | (0xE3 < third_last) & (third_last < 0xF0)
    return offsets[np.where(data[offsets] <= 32, is_visible, _IS_LETTER[last])]


class _BinaryBuffer:
    """A buffer of binary values that supports in-place appends. Index 0 holds an empty value."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_binary_array(values)
        self._offsets.frombytes(
            (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        )
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)

    def truncate(self, count: int) -> None:
        del self._data[self._offsets[count] :], self._offsets[count + 1 :]


class WordCachingEncoder(ABC):
    """Batch text encoder that caches token ids per word.

    Many vocabularies never merge across word boundaries, so a text's ids are the concatenation of its words' ids.
    This is checked against edge cases on construction. If the check fails, texts are encoded without splitting.
    """

    def __init__(self, text_prefix: str = ""):
        self._words = _BinaryBuffer()
        self._ids = _BinaryBuffer()
        self._places = np.zeros(_SLOTS, np.int32)
        probes = pa.array(
            text_prefix + "".join(parts) for parts in product(_PROBE_STRINGS, repeat=3)
        )
        self.cuts_at_words = True
        self.cuts_at_words = build_binary_array(*self.encode(probes)).equals(
            self._encode_whole(probes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if not self.cuts_at_words:
            return flatten_binary_array(self._encode_whole(texts), ID_TYPE)
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cuts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_binary_array(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses. Hash collisions are treated as misses."""
        slots = hash_texts(words) % np.uint64(len(self._places))
        cache_indices = self._places[slots].clip(max=len(self._words) - 1)
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        ).to_numpy()
        cache_indices[misses] = self._places[slots[misses]] = len(
            self._words
        ) + np.arange(len(misses))
        self._words.extend(new_words := words.take(misses))
        self._ids.extend(self._encode_words(new_words.cast(pa.string())))
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words.truncate(num_retained)
            self._ids.truncate(num_retained)
        return ids

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return _find_word_ends(data)

    @abstractmethod
    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text with the underlying tokenizer library and pack its ids into one binary value."""

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as it would be encoded within a text and pack its ids into one binary value."""


class Encoder(WordCachingEncoder):
    """Encoder backed by the ``tokenizers`` library. Special token strings are treated as ordinary text.

    Normalisation and pre-tokenization take three quarters of the time per word. If they reduce to a per-character
    mapping for plain words (checked for every letter), those words are translated here and passed directly to the model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._respelling = {
            ord(letter): self._respell(letter) for letter in _PLAIN_LETTERS
        }
        self._respelling[ord(" ")] = self._respell(" a").removesuffix("a")
        probes = pa.array(
            map(
                "".join,
                product(("", " ", " a", "A", "é"), _PLAIN_LETTERS, ("", "a", "Ab")),
            )
        )
        self.respells = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.respells &= self._encode_words(probes).equals(self._encode_whole(probes))
        super().__init__()

    def _respell(self, word: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(word))
            if pre_tokenizer
            else word
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$"), self.respells
        )
        needs_fallback = pc.invert(is_plain)
        tokenize = self._tokenizer.model.tokenize
        plain_words = words.filter(is_plain).to_numpy(zero_copy_only=False)
        plain_ids = pack_ids(
            [
                [token.id for token in tokenize(word.translate(self._respelling))]
                for word in plain_words
            ]
        )
        ids = pa.concat_arrays(
            [plain_ids, self._encode_whole(words.filter(needs_fallback))]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded_batches.append(
                build_binary_array(np.array(encoding.ids, ID_TYPE), offsets)
            )
        return pa.concat_arrays(encoded_batches)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def make_row_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], EncodedRows]:
    """Build an executor-side function that maps batches of ``doc_id`` and ``text`` to each row's id and token ids.

    ``end_id`` is appended to each row's token ids. The vocabulary is read on the driver and broadcast, so executors
    do not need access to the file.
    """
    ship_package(spark)
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_token = np.array([end_id], ID_TYPE)

    def encode_rows(batches: Iterable[pa.RecordBatch]) -> EncodedRows:
        for chunk in chunk_batches(batches):
            ids, offsets = _get_encoder(broadcast_definition.value).encode(
                chunk["text"]
            )
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, np.concatenate([ids[start:end], end_token])

    return encode_rows
