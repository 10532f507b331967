"""Byte-pair encoding (BPE) using a pair occurrence index, and decoding.

Instead of merging word by word, each task deduplicates its pre-tokenized pieces and indexes all adjacent pairs
by merge rank. It then applies the merges in ascending rank order, each at all of its positions at once, and
adds the newly formed pairs to the index.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, size

from shelflife.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from shelflife.llm.documents import text, with_struct_fields
from shelflife.llm.tasks import broadcast_model, apply_vectorised
from shelflife.llm.vocabulary import Vocabulary

# Bytes of a partition's text to index per batch. Each active rank costs one iteration regardless of batch size.
INDEX_BYTES = 4 << 20

_PAIR_BATCH_SIZE = 1 << 18

# Marks a piece boundary, a symbol removed by a merge, or a pair with no merge rank.
_SENTINEL = -1


class _PairIndex:
    """A doubly linked list of symbols, with the positions of adjacent pairs indexed by merge rank.

    Uses lazy deletion: stale positions stay in the index, and `rank_at` identifies which are still valid.
    """

    def __init__(self, symbols: np.ndarray, pairs: pd.Index):
        self.symbols, self.pairs = symbols, pairs
        positions = np.arange(len(symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.rank_at = np.full(len(symbols), _SENTINEL, np.int32)
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for batch in np.array_split(
            positions[:-1], len(positions) // _PAIR_BATCH_SIZE + 1
        ):
            self._enter(batch)

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self.pairs.get_indexer(
            self.symbols[positions] << 32 | self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _SENTINEL) :]
        positions = positions[order]
        offsets = run_offsets(ranks[order])
        for rank, start, end in zip(
            ranks[order[offsets[:-1]]].tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            if rank not in self.lists:
                self.lists[rank] = []
                heapq.heappush(self.active, rank)
            self.lists[rank].append(positions[start:end])

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, within each run of a repeated symbol."""
        positions = np.sort(positions)
        run_starts = np.flatnonzero(self.after[positions[:-1]] != positions[1:]) + 1
        return positions[
            concat_ranges(0, np.diff(run_starts, prepend=0, append=len(positions))) % 2
            == 0
        ]

    def merge_all(self, merges: np.ndarray) -> np.ndarray:
        """Apply all merges and return the symbols, with each merged token at the position of its first byte."""
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged = merges[rank].tolist()
            positions = np.concatenate(self.lists.pop(rank), dtype=np.int64)
            positions = positions[self.rank_at[positions] == rank]
            if not len(positions):
                continue
            if left == right:
                positions = self._leftmost(positions)
            right_positions = self.after[positions]
            self.symbols[positions] = merged
            self.symbols[right_positions] = self.rank_at[right_positions] = _SENTINEL
            self.after[positions] = next_positions = self.after[right_positions]
            self.before[next_positions] = positions
            prev_positions = self.before[positions]
            self._enter(
                np.concatenate(
                    [positions, prev_positions[self.rank_at[prev_positions] != rank]]
                )
            )
        return self.symbols


class _BpeCodec:
    """BPE encoder and decoder with pair-to-rank and id-to-token lookups. Unknown ids map to a trailing empty token."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs = pd.Index(vocabulary.merges[:, 0] << 32 | vocabulary.merges[:, 1])
        self.tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = from_binary_array(pieces)
        symbols = np.insert(self.vocabulary.byte_ids[data], offsets, _SENTINEL)
        boundaries = offsets + np.arange(len(offsets))
        for token, token_id in self.vocabulary.specials.items():
            if (piece_idx := pieces.index(token).as_py()) >= 0:
                symbols[boundaries[piece_idx] : boundaries[piece_idx + 1]] = _SENTINEL
                symbols[boundaries[piece_idx] + 1] = token_id
        symbols = _PairIndex(symbols, self.pairs).merge_all(self.vocabulary.merges)
        token_positions = np.flatnonzero(symbols != _SENTINEL)
        return to_list_array(
            symbols[token_positions].astype(np.int32),
            np.searchsorted(token_positions, boundaries),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = self.vocabulary.split(texts)
        dict_encoded = to_binary_array(pieces.data, pieces.bounds).dictionary_encode()
        piece_tokens = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        first_piece_indices = np.searchsorted(pieces.bounds, pieces.text_bounds)
        return to_list_array(
            piece_tokens.values, np.asarray(piece_tokens.offsets)[first_piece_indices]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        (ids, sizes), empty_token_id = from_list_array(token_ids), len(self.tokens) - 1
        valid_ids = np.where(
            (ids >= 0) & (ids < empty_token_id), ids, empty_token_id
        ).astype(np.int32)
        data, offsets = from_binary_array(self.tokens.take(valid_ids))
        return to_binary_array(data, offsets[sizes_to_offsets(sizes)]).cast(pa.binary())

    def both_ways(self, texts: pa.Array) -> pa.StructArray:
        """Round-trip each text, returning its token ids and the decoded text."""
        token_ids = self.encode(texts)
        return to_struct_array(
            token_ids=token_ids, decoded=self.decode(token_ids).cast(pa.string())
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and `n_tokens` columns.

    Special tokens are not inserted, but are recognised when they appear in the text. Identical pairs merge
    left to right. Null or empty text yields no tokens. Rows are encoded independently, without a shuffle.
    Existing columns with the same names are overwritten.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, _BpeCodec(vocabulary))
    token_ids = apply_vectorised(
        lambda texts: broadcast_codec.value.encode(texts),
        text(),
        "ARRAY<INT>",
        index_bytes,
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, into a `decoded` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. An existing `decoded` column is overwritten.
    """
    broadcast_codec = broadcast_model(df.sparkSession, _BpeCodec(vocabulary))
    decoded_bytes = apply_vectorised(
        lambda ids: broadcast_codec.value.decode(ids),
        col("token_ids").cast("ARRAY<INT>"),
        "BINARY",
    )
    return df.withColumn("decoded", make_valid_utf8(decoded_bytes.cast("string")))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python worker per task instead of two."""
    broadcast_codec = broadcast_model(docs.sparkSession, _BpeCodec(vocabulary))
    schema = "STRUCT<token_ids: ARRAY<INT>, decoded: STRING>"
    round_trip_df = with_struct_fields(
        docs,
        apply_vectorised(
            lambda texts: broadcast_codec.value.both_ways(texts),
            text(),
            schema,
            index_bytes,
        ),
    )
    return round_trip_df.withColumn("n_tokens", size("token_ids").cast("long"))
