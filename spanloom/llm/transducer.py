"""Count BPE tokens with a deterministic finite-state transducer that processes many chunks in parallel.

Each transition is annotated with its change in token count, so a count is a sum along a path and tokens are never
materialized. Text is split into chunks at arbitrary byte offsets. Each chunk yields a map from entry states to exit
states and counts, and the maps are composed with a parallel prefix scan, as in Mytkowicz, Musuvathi and Schulte,
"Data-Parallel Finite-State Machines" (ASPLOS 2014). A single very long word costs the same as ordinary text of its size.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanloom.llm.batches import (
    add_computed_columns,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from spanloom.llm.bpe import ID_TYPE, encode_distinct
from spanloom.llm.lookup import MISSING, IntegerMap
from spanloom.llm.tables import sanitize_text
from spanloom.llm.vocabulary import NO_TOKEN, Vocabulary, make_cached_loader

CHUNK_BYTES = 128
MAX_STATES = 400_000

# A symbol is a byte, plus the _OPENS flag if it starts a piece. _PAD pads a text's last chunk and adds no tokens.
_OPENS, _PAD, _SYMBOL_BITS = 256, 512, 10
# A transition packs the next state above _SYMBOL_BITS low bits, which hold the token count delta offset by _NO_CHANGE.
_LOW_BITS = (1 << _SYMBOL_BITS) - 1
_NO_CHANGE = 1 << _SYMBOL_BITS - 1
_START, _UNUSED = 0, -1
_CHUNKS_PER_BLOCK = 4096
_LOOKBACK = 24


def count_tokens(
    docs: DataFrame, tokenizer_file: str, column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the size of the text in UTF-8 and under a byte-level ``tokenizer.json``.

    No token is added, and a special token's string counts as one. A null text counts as empty, and a very long
    one is counted whole. Rows are independent of each other, so an empty table gives an empty result. Other columns
    pass through, unless they are named like a new one.
    """
    get_transducer = make_cached_loader(docs.sparkSession, tokenizer_file, Transducer)

    def count_batch(text: pa.Array) -> Sequence:
        return np.diff(unpack_binary_array(text)[0]), get_transducer().count(text)

    return add_computed_columns(
        docs, [sanitize_text(column)], count_batch, "n_bytes long, n_tokens long"
    )


def prefix_scan(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each map with all preceding maps in ``log2(n)`` vectorized steps (Hillis-Steele scan).

    Map ``i`` takes slot ``s`` to ``targets[i, s]`` and emits ``counts[i, s]``.
    """
    targets = targets.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(targets):
        intermediate = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], intermediate, axis=1)
        stride *= 2
    return targets, counts


class Transducer:
    """A state machine, built from a tokenizer's merges, that consumes a byte and emits the change in token count.

    A state lists the candidate start positions of the current token. For each, it stores the token trie node reached
    from that position, the token ending at that position, and the count there relative to the current count. Token
    length is bounded, so the states are finite, but too many to enumerate: transitions are compiled lazily on first
    use, and the cache is cleared once it exceeds ``max_states`` states.
    """

    def __init__(
        self,
        tokenizer_json: str,
        chunk_bytes: int = CHUNK_BYTES,
        max_states: int = MAX_STATES,
    ):
        self._vocabulary = vocabulary = Vocabulary(tokenizer_json)
        if vocabulary.marks_word_ends:
            raise ValueError(
                "the transducer needs a vocabulary without end-of-word marks"
            )
        self._chunk_bytes = chunk_bytes
        self._max_states = max_states
        self._ids = np.array(vocabulary.ids, ID_TYPE)
        self._lengths = np.array(
            [len(token_text) for token_text in vocabulary.spellings]
        )
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token, token_text in enumerate(vocabulary.spellings):
            node = 0
            for byte in token_text.encode("latin-1"):
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pieces = self._vocabulary.splitter.split(texts)
        chunks, chunk_bounds = self._chunked(pieces.data, pieces.opens, pieces.bounds)
        totals = [np.zeros(1, np.int64)]
        for _, _, running_counts in self._scan(chunks):
            totals.append(totals[-1][-1] + running_counts)
        return np.diff(np.concatenate(totals)[chunk_bounds] + pieces.special_bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(bounds, ids)``, where the token ids of text ``t`` are ``ids[bounds[t]:bounds[t + 1]]``."""
        return encode_distinct(
            self._vocabulary.splitter.split(texts), self._encode_pieces
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece by backtracking from its end, since each state records the token ending at that position."""
        bounds, data = unpack_binary_array(pieces)
        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[bounds[:-1]] = True
        last_tokens = [np.zeros(0, np.int32)]
        for block, entries, _ in self._scan(
            self._chunked(data, is_piece_start, bounds[[0, -1]])[0]
        ):
            states = self._run(block, entries).T.ravel() >> _SYMBOL_BITS
            last_tokens.append(np.frombuffer(self._last_tokens, np.int32)[states])
        last_tokens = np.concatenate(last_tokens)

        is_token_end = np.zeros(len(data), bool)
        positions = bounds[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
            positions = positions[~is_piece_start[positions + 1]]
        positions = np.flatnonzero(is_token_end)
        return pack_binary_array(
            np.searchsorted(positions, bounds), self._ids[last_tokens[positions]]
        )

    def _chunked(
        self, data: np.ndarray, is_piece_start: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded symbols, one row per chunk, and the index of each text's first chunk."""
        chunk_bounds = lengths_to_offsets(-(-np.diff(bounds) // self._chunk_bytes))
        symbols = data + is_piece_start * np.uint16(_OPENS)
        padded = np.full(chunk_bounds[-1] * self._chunk_bytes, _PAD, np.uint16)
        for offset, start, end in zip(
            (chunk_bounds * self._chunk_bytes).tolist(),
            bounds.tolist(),
            bounds[1:].tolist(),
        ):
            padded[offset : offset + end - start] = symbols[start:end]
        return padded.reshape(-1, self._chunk_bytes), chunk_bounds

    def _scan(
        self, chunks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's chunks, their entry states, and the block's cumulative token count after each chunk."""
        state = _START
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
            if len(self._states) > self._max_states:
                saved_state = self._states[state >> _SYMBOL_BITS]
                self._forget()
                state = self._number(array("i", saved_state))
            block = chunks[start : start + _CHUNKS_PER_BLOCK]
            entries, exits, counts = self._state_maps(block, state)
            targets = np.zeros(entries.shape, np.int64)
            targets[:-1] = (exits[:-1, :, None] == entries[1:, None, :]).argmax(axis=2)
            targets, counts = prefix_scan(targets, counts)
            slots = np.append(0, targets[:-1, 0])
            state = exits[-1, slots[-1]]
            yield block, entries[np.arange(len(block)), slots], counts[:, 0]

    def _state_maps(
        self, chunks: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's state map as a row of slots in ``entries``, ``exits`` and ``counts``.

        A map only needs the possible exit states of the previous chunk. States converge quickly, so that chunk's last
        few symbols almost always predict its exit state; slots are added until every exit has one. Only long periodic
        runs fail to converge, so a missed state is also tried speculatively on a growing number of later chunks.
        """
        candidates = np.empty(len(chunks), np.int64)
        candidates[0] = state
        candidates[1:] = (
            self._run(chunks[:-1, -_LOOKBACK:], np.full(len(chunks) - 1, _START))[-1]
            & ~_LOW_BITS
        )
        entries = exits = counts = np.empty((len(chunks), 0), np.int64)
        chunk_idx, lookahead = np.arange(len(chunks)), 1
        while len(rows := np.flatnonzero(candidates != _UNUSED)):
            trace = self._run(chunks[rows], candidates[rows])
            new_exits = np.full(len(chunks), _UNUSED)
            new_counts = np.zeros(len(chunks), np.int64)
            new_exits[rows] = trace[-1] & ~_LOW_BITS
            new_counts[rows] = (trace & _LOW_BITS).sum(axis=0) - _NO_CHANGE * len(trace)
            entries, exits, counts = map(
                np.column_stack,
                [(entries, candidates), (exits, new_exits), (counts, new_counts)],
            )

            has_slot = (exits[:-1, :, None] == entries[1:, None, :]).any(axis=2)
            missed = np.append(
                _UNUSED, np.where(has_slot, _UNUSED, exits[:-1]).max(axis=1)
            )
            last_miss_idx = np.maximum.accumulate(
                np.where(missed != _UNUSED, chunk_idx, 0)
            )
            is_new = (entries != missed[last_miss_idx, None]).all(axis=1)
            candidates = np.where(
                is_new & (chunk_idx - last_miss_idx < lookahead),
                missed[last_miss_idx],
                _UNUSED,
            )
            lookahead = min(4 * lookahead, len(chunks))
        return entries, exits, counts

    def _run(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Run the chunks from ``states`` and return the transitions taken, one row per step and one column per chunk."""
        trace = np.empty(chunks.shape[::-1], np.int64)
        for step, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            keys = states | symbols
            transitions = self._transitions.get(keys)
            if len(cache_misses := np.flatnonzero(transitions == MISSING)):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.array(
                    [
                        self._compile(key >> _SYMBOL_BITS, key & _LOW_BITS)
                        for key in new_keys.tolist()
                    ]
                )
                self._transitions.add(new_keys, compiled)
                transitions[cache_misses] = compiled[inverse]
            trace[step], states = transitions, transitions & ~_LOW_BITS
        return trace

    def _compile(self, state: int, symbol: int) -> int:
        """Compile the transition on ``symbol``. Exactly one token ending with it is compatible with its predecessor."""
        if symbol == _PAD:
            return _START + _NO_CHANGE
        fields = iter(array("i", self._states[_START if symbol & _OPENS else state]))
        next_fields, last_token, delta = [], NO_TOKEN, 0
        for node, prev_token, count in zip(fields, fields, fields):
            if child := self._children.get(node << 8 | symbol & 0xFF):
                next_fields += child, prev_token, count
                token = self._token_at.get(child) if last_token == NO_TOKEN else None
                if token is not None and (
                    prev_token == NO_TOKEN
                    or self._vocabulary.compatible(prev_token, token)
                ):
                    last_token, delta = token, count + 1
        next_fields[2::3] = [count - delta for count in next_fields[2::3]]
        return (
            self._number(array("i", [*next_fields, 0, last_token, 0]))
            + _NO_CHANGE
            + delta
        )

    def _number(self, fields: array) -> int:
        packed = fields.tobytes()
        state_id = self._numbers.setdefault(packed, len(self._states))
        if state_id == len(self._states):
            self._states.append(packed)
            self._last_tokens.append(fields[-2])
        return state_id << _SYMBOL_BITS

    def _forget(self) -> None:
        self._transitions = IntegerMap()
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._last_tokens = array("i")
        self._number(array("i", [0, NO_TOKEN, 0]))
