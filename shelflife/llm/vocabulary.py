"""Byte-level BPE vocabulary, and pre-tokenization of text into the pieces within which merges apply."""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelflife.llm.arrays import from_binary_array
from shelflife.llm.words import SPACE_BYTE, classify_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The character classes and English contractions of the ByteLevel pre-tokenizer regex.
_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_SPACE = 0
_char_class_cache: dict[str, int] = {}


def _get_char_class(character: str) -> int:
    """Classify a character using the Unicode tables of the tokenizers library, which differ from Python's."""
    if character not in _char_class_cache:
        no_match = [
            bool(Split(Regex(regex), "removed").pre_tokenize_str(character))
            for regex in _CHAR_CLASS_PATTERNS
        ]
        _char_class_cache[character] = [*no_match, False].index(False)
    return _char_class_cache[character]


def _build_byte_decoder() -> dict[int, int]:
    """Map the code points from U+0100 back to the bytes they escape. Other bytes appear in tokens as themselves."""
    escaped_bytes = [
        byte for byte in range(256) if byte == SPACE_BYTE or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class PreTokenizedBatch:
    """The concatenated bytes of a batch of pre-tokenized texts.

    `bounds` and `text_bounds` are the piece and text offsets. `specials` are the spans of special-token pieces.
    """

    data: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray
    specials: list[tuple[int, int]]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` holds token bytes by ID, and `merges` holds (left, right, merged) IDs by rank."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizers JSON file. A relative `name` is resolved against `folder` (default: $TOKENIZER_DIR)."""
        spec = json.loads(
            Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name).read_text(
                "utf-8"
            )
        )
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        decoder = _build_byte_decoder()
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        regular = {
            text.translate(decoder).encode("latin-1"): ids[text]
            for text in ids
            if text.encode() not in specials
        }
        tokens = {token_id: token for token, token_id in (regular | specials).items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs], int
        ).reshape(-1, 3)

        rank_by_id = np.full(max(tokens) + 1, -1)
        ranks = np.arange(len(merges))
        rank_by_id[merges[:, 2]] = ranks
        if (rank_by_id[merges[:, 2]] != ranks).any() or (
            rank_by_id[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "Each merge must make a new token from tokens of earlier merges"
            )
        byte_ids = np.array([regular[bytes([byte])] for byte in range(256)])
        return cls(
            [tokens.get(token_id, b"") for token_id in range(len(rank_by_id))],
            byte_ids,
            merges,
            specials,
        )

    def _special_spans(
        self, data: np.ndarray, text_bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        content = data.tobytes()
        present = sorted(
            (token for token in self.specials if token in content),
            key=len,
            reverse=True,
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        return [
            match.span()
            for text_span in pairwise(text_bounds)
            for match in pattern.finditer(content, *text_span)
        ]

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        """Split texts at special tokens, then split the rest as the ByteLevel pre-tokenizer regex does.

        A piece is a contraction; a run of letters, numbers or other symbols with an optional leading space; or
        a run of whitespace, excluding its last character if non-whitespace follows.
        """
        data, text_bounds = from_binary_array(texts)
        specials = self._special_spans(data, text_bounds)
        char_classes = classify_bytes(data, _get_char_class)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = is_boundary[np.array(specials, int)] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != SPACE_BYTE
        )
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction[1:], start=1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        for start, end in specials:
            is_start[start + 1 : end] = False
        return PreTokenizedBatch(data, np.flatnonzero(is_start), text_bounds, specials)
