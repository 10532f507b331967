"""Exact BPE token counts from a finite-state transducer, without materialising the tokens.

The vocabulary is compiled into a deterministic transducer over bytes, whose transitions carry the number of
tokens they emit. Texts are split into fixed-size chunks regardless of token boundaries. All chunks run in
lockstep, each giving a map from entry state to exit state and count, and a prefix scan composes those maps.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from shelflife.llm.arrays import sizes_to_offsets
from shelflife.llm.documents import text
from shelflife.llm.tasks import broadcast_model, apply_vectorised
from shelflife.llm.vocabulary import Vocabulary
from shelflife.llm.words import GOLDEN_RATIO_64

CHUNK_BYTES = 256

# Each worker caches its compiled states and clears the cache once it exceeds this size.
MAX_STATES = 600_000

# Input symbols beyond the byte range: a byte that ends a piece, padding (skipped), and a whole special token.
_ENDS_PIECE, _FILLER, _SPECIAL = 256, 512, 513
_SYMBOL_BITS = 10
_TABLE_BITS = 21
_LOOKBACK = 24
_CHUNKS_PER_BATCH = 4_096

_ROOT, _NO_TOKEN = 0, -1
_START_STATE = (_ROOT, _NO_TOKEN, 0)


class _Transducer:
    """A token-counting transducer, built lazily by subset construction over the vocabulary's trie.

    BPE yields the unique token sequence in which every adjacent pair is compatible, i.e. re-encodes to itself.
    A state therefore lists the candidate partial tokens, each as a triple: its trie node, the previous token,
    and the number of preceding tokens not yet emitted. Tokens common to all candidates are emitted.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._ranks, self._origins = {}, {}
        reachable = set(vocabulary.byte_ids.tolist())
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(merged)
                self._ranks[left << 32 | right], self._origins[merged] = rank, (
                    rank,
                    left,
                    right,
                )
        self._children, self._token_at = {}, {}
        for token in reachable:
            node = _ROOT
            for byte in vocabulary.tokens[token]:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token
        self._inner = {edge >> 8 for edge in self._children}
        self.states: list[tuple[int, ...]] = []

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the two tokens takes priority, by undoing their merges in reverse order."""
        rank_limit, unmerged = math.inf, (-1, None, None)
        while self._ranks.get(left << 32 | right, math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, unmerged)
            right_rank, right_prefix, _ = self._origins.get(right, unmerged)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _step(self, state: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int]:
        if symbol >= _FILLER:
            return state, int(symbol == _SPECIAL)
        candidates, completed = [], None
        for node, prev_token, pending in zip(state[::3], state[1::3], state[2::3]):
            if node := self._children.get(node << 8 | symbol & 255):
                if node in self._inner:
                    candidates += node, prev_token, pending
                if not completed and (token := self._token_at.get(node)) is not None:
                    if prev_token == _NO_TOKEN or self._stay_apart(prev_token, token):
                        completed = _ROOT, token, pending + 1
        if symbol >= _ENDS_PIECE:
            return _START_STATE, completed[2]
        candidates += completed
        if emitted := min(candidates[2::3]):
            candidates[2::3] = [pending - emitted for pending in candidates[2::3]]
        return tuple(candidates), emitted

    def clear(self) -> None:
        """Clear all cached states and transitions."""
        self.states, self._numbers = [_START_STATE], {_START_STATE: 0}
        self._table = np.full((1 << _TABLE_BITS, 2), -1)

    def number(self, state: tuple[int, ...]) -> int:
        """Return the state's ID, assigning a new one if the state has not been seen."""
        if (state_id := self._numbers.setdefault(state, len(self.states))) == len(
            self.states
        ):
            self.states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state, emitted = self._step(
            self.states[key >> _SYMBOL_BITS], key % (1 << _SYMBOL_BITS)
        )
        return self.number(state) << 32 | emitted

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states, and return the exit states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _TABLE_BITS).view(
                np.int64
            )
            cached_keys, transitions = self._table.take(slots, axis=0).T
            if len(misses := np.flatnonzero(cached_keys != keys)):
                missing_keys = keys[misses].tolist()
                compiled = {key: self._compile(key) for key in set(missing_keys)}
                transitions[misses] = [compiled[key] for key in missing_keys]
                self._table[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts


def _build_state_maps(
    transducer: _Transducer, entry: int, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the chunks' state maps as rows of exit state, token count, and the next chunk's row for that state.

    Row 0 is the first chunk run from `entry`. A map only has to cover the possible exit states of the previous
    chunk. That chunk's last bytes almost always determine its exit state; otherwise states are added until every
    exit state has a row. The earliest missing state is tried on a growing window of chunks, since a long run
    cycles through few states.
    """
    predicted_states = transducer.run(
        np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -_LOOKBACK:]
    )[0]
    new_keys = np.arange(len(chunks)) << 32 | np.append(entry, predicted_states)
    (keys, exit_states, counts), window = np.zeros((3, 0), np.int64), 1
    while len(new_keys):
        result = transducer.run(new_keys & 0xFFFFFFFF, chunks[new_keys >> 32])
        keys, exit_states, counts = np.hstack(
            [(keys, exit_states, counts), (new_keys, *result)]
        )
        next_keys = (keys >> 32) + 1 << 32 | exit_states
        next_rows = pd.Index(keys).get_indexer(next_keys)
        missing_keys = next_keys[next_rows < 0]
        new_keys = np.setdiff1d(
            np.append(missing_keys, missing_keys.min() + (np.arange(window) << 32)),
            keys,
        )
        new_keys = new_keys[new_keys >> 32 < len(chunks)]
        window = min(2 * window, len(chunks))
    return exit_states, counts, next_rows


def _prefix_scan(
    transducer: _Transducer, entry: int, chunks: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the cumulative token count per chunk and the final state, composing the maps by pointer doubling."""
    exit_states, counts, next_rows = _build_state_maps(transducer, entry, chunks)
    path = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    totals = counts
    while len(path) < len(chunks):
        path, prefix_sums = np.append(path, next_rows[path]), np.append(
            prefix_sums, prefix_sums + totals[path]
        )
        next_rows, totals = next_rows[next_rows], totals + totals[next_rows]
    path = path[: len(chunks)]
    return prefix_sums[: len(chunks)] + counts[path], exit_states[path[-1]]


def _count_tokens(
    texts: pa.Array,
    vocabulary: Vocabulary,
    transducer: _Transducer,
    width: int,
    max_states: int,
) -> pa.Array:
    pieces = vocabulary.split(texts)
    symbols = pieces.data.astype(np.int16)
    symbols[pieces.bounds[1:] - 1] += _ENDS_PIECE
    for start, end in pieces.specials:
        symbols[start], symbols[start + 1 : end] = _SPECIAL, _FILLER
    sizes = np.diff(pieces.text_bounds)
    chunk_offsets = sizes_to_offsets(-(-sizes // width))
    chunks = np.full((chunk_offsets[-1], width), _FILLER, np.int16)
    chunks.ravel()[
        np.repeat(
            [True, False] * len(sizes), np.column_stack([sizes, -sizes % width]).ravel()
        )
    ] = symbols

    totals = [np.zeros(1, np.int64)]
    state = _START_STATE
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        if not 0 < len(transducer.states) <= max_states:
            transducer.clear()
        counts, exit_id = _prefix_scan(
            transducer,
            transducer.number(state),
            chunks[start : start + _CHUNKS_PER_BATCH],
        )
        totals.append(totals[-1][-1] + counts)
        state = transducer.states[exit_id]
    return pa.array(np.diff(np.concatenate(totals)[chunk_offsets]))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text under `bpe.encode`, and `n_bytes`, its UTF-8 size.

    Both are 0 for null or empty text, and a special token's string counts as one token. Rows are counted
    independently, without a shuffle. Existing columns with the same names are overwritten. `chunk_bytes`
    and `max_states` affect only speed and memory.
    """
    model = broadcast_model(docs.sparkSession, (vocabulary, _Transducer(vocabulary)))
    n_tokens = apply_vectorised(
        lambda texts: _count_tokens(texts, *model.value, chunk_bytes, max_states),
        text(),
        "LONG",
        4 << 20,
    )
    return docs.withColumns(
        {"n_bytes": octet_length(text()).cast("long"), "n_tokens": n_tokens}
    )
