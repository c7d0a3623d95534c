"""Tokenize a batch of texts into flat word or byte arrays, without per-token Python objects."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shoptrail.llm.arrays import flatten_to_bytes, hash_multiplier, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercase UTF-8 that belong to letters and digits.

    Outside ASCII, only Latin-1 symbols and general and CJK punctuation are excluded.
    """
    mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    symbol_idx = np.flatnonzero(data == 0xC2)
    lead_byte_idx = np.flatnonzero(_in_char_range(data, "\xe2", "\xe3"))
    punct_idx = lead_byte_idx[data[lead_byte_idx + 1] == 0x80]
    mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return mask


@dataclass(frozen=True)
class WordTokens:
    """The word tokens of a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``. Text t has the words in ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, without normalization."""
        data, offsets = flatten_to_bytes(texts)
        return cls._marked(
            data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Lowercase valid UTF-8 strings and split them into alphanumeric tokens."""
        data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
        return cls._marked(data, offsets, _is_alphanumeric(data))

    @classmethod
    def _marked(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> Self:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, starts.searchsorted(offsets))

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash per word. The first and last eight bytes cover nearly all words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes) * hash_multiplier(1) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] = (
            mix64(hashes[long_idx]) + uint64_view[self.ends[long_idx] - 8]
        )
        fallback_idx = long_idx[lengths[long_idx] > 16]
        byte_ranges = zip(
            self.starts[fallback_idx].tolist(), self.ends[fallback_idx].tolist()
        )
        hashes[fallback_idx] = [
            xxh3_64_intdigest(self.data[start:end]) for start, end in byte_ranges
        ]
        return mix64(hashes)

    def extent(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the word ranges ``[start, stop)``."""
        return self.starts[start], self.ends[stop - 1]


@dataclass(frozen=True)
class ByteTokens:
    """The counterpart of :class:`WordTokens` in which each byte is a token."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Flatten texts into byte tokens."""
        return cls(*flatten_to_bytes(texts))

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each text, followed by the end offset of the last."""
        return self.offsets

    def codes(self) -> np.ndarray:
        """Return the value of each byte."""
        return self.data

    def extent(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the byte ranges ``[start, stop)``."""
        return start, stop
