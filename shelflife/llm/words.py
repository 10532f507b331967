"""Vectorised word splitting and 64-bit hashing for batches of text, without creating a Python object per word."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflife.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    sizes_to_row_indices,
    concat_ranges,
)

SPACE_BYTE = ord(" ")

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    u64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(1, n_extra)
    parts = mix64(
        u64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(parts + offsets.astype(np.uint64)), sizes_to_offsets(n_extra)[:-1]
    )
    return mix64(hashes)


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each byte of valid UTF-8. Each distinct character is classified once."""
    ascii_table = bytes(classify_char(chr(code)) for code in range(128)) + bytes(128)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    lookup = np.bincount(code_points)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [classify_char(chr(code)) for code in distinct_codes]
    char_classes[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def is_not_blank(character: str) -> bool:
    """Return whether the character is anything other than ASCII whitespace."""
    return character not in " \t\n\v\f\r"


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter."""
    return character.isalpha()


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    `data` holds the texts' bytes, with non-word bytes replaced by spaces and a space on either side of each text.
    `starts` and `ends` are the words' byte offsets. Text i has the word indices `bounds[i]` to `bounds[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, is_word_char: Callable[[str], bool] = is_not_blank
    ) -> "Words":
        """Split texts into maximal runs of characters that satisfy `is_word_char`. A null text has no words."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, offsets = from_binary_array(
            pc.binary_join_element_wise(empty, texts, empty, space)
        )
        word_mask = classify_bytes(data, is_word_char)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(
            (data - SPACE_BYTE) * word_mask + SPACE_BYTE,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, so that case and punctuation are ignored."""
        return cls.split(pc.utf8_lower(texts), is_alphanumeric)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every sliding window of `width` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), sizes_to_row_indices(
            n_windows
        )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` hashes starting at each position. Windows are truncated at the end of the array."""
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-offset] += hashes[offset:]
    return mix64(window_hashes)
