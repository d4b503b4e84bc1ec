"""Encoders that also expose the byte sequence of each token id."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from blotter.llm.tokenizing import Encoder, WordCachingEncoder, pack_ids
from blotter.llm.workers import flatten_binary_array

# Byte-level vocabularies map these bytes to themselves, and all others, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level vocabulary from the ``tokenizers`` library."""

    @cached_property
    def spellings(self) -> pa.Array:
        """The byte sequence of each token, indexed by id."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                (token or "?")
                .translate(_CODE_POINT_TO_BYTE)
                .encode("latin-1", "replace")
                for token in tokens
            ]
        )


class SentencePieceEncoder(WordCachingEncoder):
    """Encoder for a SentencePiece model. Each text must already start with the space that the model would add.

    ``spellings`` holds the bytes of each token id. Text is never split between bytes that are adjacent in any piece.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._for_words = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)
        self.spellings = pa.array(
            map(self._spelling, range(self._model.get_piece_size()))
        )
        data, offsets = flatten_binary_array(self.spellings)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._stand_together = np.zeros((256, 256), bool)
        self._stand_together[data[inner_positions - 1], data[inner_positions]] = True
        super().__init__(text_prefix=" ")

    def dividing_spaces(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of spaces where UTF-8 text can safely be split, for this or any other per-word encoder."""
        positions = self._cuts(data)
        return positions[data[positions] == ord(" ")]

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        positions = super()._cuts(data)
        return positions[~self._stand_together[data[positions - 1], data[positions]]]

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pack_ids(
            self._model.encode(
                pc.utf8_slice_codeunits(texts, 1).to_pylist(), num_threads=1
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pack_ids(
            self._for_words.encode(
                words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
            )
        )
