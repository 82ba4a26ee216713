"""Memory-efficient BPE encoding backed by the ``tokenizers`` package, for operators that only need token ids.

The package stores offsets and strings for every token of a text. To avoid that overhead, this module pre-tokenizes
texts into pieces with array operations and calls the package only on cache misses.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spanloom.llm.bpe import encode_distinct
from spanloom.llm.splitting import PreTokenizer
from spanloom.llm.vocabulary import bytes_to_unicode

CACHE_BYTES = 6 << 20


class PieceEncoder:
    """BPE encoder that caches pieces and their token ids in two Arrow arrays, cleared once over ``cache_bytes``."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._splitter = PreTokenizer(json.loads(tokenizer_json))
        self._model = Tokenizer.from_str(tokenizer_json).model
        self._spellings = bytes_to_unicode()
        self._cache_bytes = cache_bytes
        self._known = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``, where the token ids of text ``t`` are ``ids[offsets[t]:offsets[t + 1]]``."""
        return encode_distinct(self._splitter.split(texts), self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes + self._ids.nbytes > self._cache_bytes:
            self._known = self._ids = pa.array([], pa.large_binary())
        cache_idx = np.array(pc.index_in(pieces, self._known).fill_null(-1))
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(map(self._merged, misses.to_pylist()), pa.large_binary()),
            ]
        )
        return self._ids.take(cache_idx)

    def _merged(self, piece: bytes) -> bytes:
        tokens = self._model.tokenize(
            piece.decode("latin-1").translate(self._spellings)
        )
        return struct.pack(f"<{len(tokens)}I", *(token.id for token in tokens))
