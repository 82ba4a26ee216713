"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

Token IDs are stored in ``token_ids``, a binary column of little-endian unsigned 32-bit integers. Trainers can
memory-map this format, and Spark can transfer it without processing each ID.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from spanloom.llm.batches import (
    add_computed_columns,
    pack_binary_array,
    unpack_binary_array,
)
from spanloom.llm.splitting import PreTokenizedBatch
from spanloom.llm.tables import sanitize_text
from spanloom.llm.vocabulary import (
    NO_TOKEN,
    WORD_END,
    Vocabulary,
    bytes_to_unicode,
    make_cached_loader,
)

ID_TYPE = np.dtype("<u4")

_PIECE_CACHE_SIZE = 400_000
_PAIR_CACHE_SIZE = 400_000


def encode_texts(
    docs: DataFrame, tokenizer_file: str, column: str = "text", round_trip: bool = False
) -> DataFrame:
    """Tokenize the text and add ``token_ids`` and ``n_tokens``, without adding special tokens or truncating.

    Special token strings in the text are encoded as those tokens. With ``round_trip``, the same pass also adds
    ``decoded``, the text as the model would see it. Null text is treated as empty, and very long texts are encoded in
    full. Rows are processed independently, so empty input returns an empty DataFrame. Other columns pass through
    unless they have the same name as an output column.
    """
    get_encoder = make_cached_loader(
        docs.sparkSession, tokenizer_file, BacktrackingEncoder
    )
    get_decoder = (
        make_cached_loader(docs.sparkSession, tokenizer_file, Decoder)
        if round_trip
        else None
    )

    def encode(texts: pa.Array) -> Sequence:
        offsets, ids = get_encoder().encode(texts)
        columns = [pack_binary_array(offsets, ids), np.diff(offsets)]
        return [*columns, get_decoder().decode(offsets, ids)] if round_trip else columns

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    return add_computed_columns(docs, [sanitize_text(column)], encode, schema)


def decode_ids(
    df: DataFrame, tokenizer_file: str, column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into ``decoded``, keeping special tokens and skipping unknown IDs. Null yields an empty string."""
    get_decoder = make_cached_loader(df.sparkSession, tokenizer_file, Decoder)

    def decode(token_ids: pa.Array) -> Sequence:
        offsets, data = unpack_binary_array(token_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"{column} must hold whole 32-bit ids")
        return [get_decoder().decode(offsets // ID_TYPE.itemsize, data.view(ID_TYPE))]

    return add_computed_columns(
        df, [coalesce(column, lit(b""))], decode, "decoded string"
    )


def encode_distinct(
    batch: PreTokenizedBatch, encode_fn: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and token IDs, using ``encode_fn`` to encode each distinct piece to binary IDs once."""
    piece_starts = np.flatnonzero(batch.opens)
    dictionary_array = pack_binary_array(
        np.append(piece_starts, len(batch.data)), batch.data
    ).dictionary_encode()
    encoded_offsets, data = unpack_binary_array(
        encode_fn(dictionary_array.dictionary).take(dictionary_array.indices)
    )

    def count_ids_before(positions: np.ndarray) -> np.ndarray:
        return (
            encoded_offsets[np.searchsorted(piece_starts, positions)]
            // ID_TYPE.itemsize
        )

    ids = np.insert(
        data.view(ID_TYPE), count_ids_before(batch.special_places), batch.special_ids
    )
    return count_ids_before(batch.bounds) + batch.special_bounds, ids


class BacktrackingEncoder:
    """BPE encoder that picks the longest token compatible with the previous one and backtracks if there is none.

    Each text has exactly one encoding as a sequence of compatible tokens, which is the one standard BPE merging
    produces. No position is therefore reached twice, and encoding time is linear in the text length.
    """

    def __init__(self, tokenizer_json: str):
        self._vocabulary = vocabulary = Vocabulary(tokenizer_json)
        self._lengths = [len(token_str) for token_str in vocabulary.spellings]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, token_str in enumerate(vocabulary.spellings):
            self._matcher.add_word(token_str, token)
        self._matcher.make_automaton()
        self._next_shorter = [
            self._longest_proper_prefix(token_str) for token_str in vocabulary.spellings
        ]
        # A full pair compatibility table would have billions of entries, so cache only the pairs seen in the corpus.
        self._compatible: dict[int, bool] = {}
        self._encoded: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``offsets`` and ``ids``, where text ``t`` encodes to ``ids[offsets[t]:offsets[t + 1]]``."""
        for cache, max_size in (
            (self._encoded, _PIECE_CACHE_SIZE),
            (self._compatible, _PAIR_CACHE_SIZE),
        ):
            if len(cache) > max_size:
                cache.clear()
        return encode_distinct(
            self._vocabulary.splitter.split(texts), self._encode_pieces
        )

    def _longest_proper_prefix(self, token_str: str) -> int:
        prefixes = (
            self._matcher.get(token_str[:end], NO_TOKEN)
            for end in range(len(token_str) - 1, 0, -1)
        )
        return next((token for token in prefixes if token != NO_TOKEN), NO_TOKEN)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        get_cached = self._encoded.get
        encoded = [
            get_cached(piece) or self._encode_piece(piece)
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        return pa.array(encoded, pa.large_binary())

    def _encode_piece(self, piece: bytes) -> bytes:
        symbols, ids = piece.decode("latin-1"), self._vocabulary.ids
        if self._vocabulary.marks_word_ends:
            symbols = symbols[:-1] + chr(piece[-1] + WORD_END)
        encoded = array(
            "I", [ids[token] for token in self._backtrack(symbols)]
        ).tobytes()
        if len(piece) <= 32:
            self._encoded[piece] = encoded
        return encoded

    def _backtrack(self, symbols: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        n_symbols, vocab_size = len(symbols), len(lengths)
        longest_match = [NO_TOKEN] * n_symbols
        for end_index, token in self._matcher.iter(symbols):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens, position, token = [], 0, longest_match[0]
        while True:
            is_compatible = True
            if tokens:
                pair_key = tokens[-1] * vocab_size + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._vocabulary.compatible(
                        tokens[-1], token
                    )
            if is_compatible:
                tokens.append(token)
                position += lengths[token]
                if position == n_symbols:
                    return tokens
                token = longest_match[position]
            else:
                while next_shorter[token] == NO_TOKEN:
                    token = tokens.pop()
                    position -= lengths[token]
                token = next_shorter[token]


class Decoder:
    """Decoder that stores all token bytes in one buffer with offsets indexed by ID, so decoding is a single gather."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        # Without a decoder, a tokenizer outputs the raw vocabulary strings joined by spaces.
        self._restores_bytes = decoder_type is not None
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        token_to_id = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token_str, token_id in token_to_id.items():
            if not self._restores_bytes:
                token_bytes[token_id] = f" {token_str}".encode()
            else:
                token_bytes[token_id] = (
                    bytes(map(char_to_byte.get, token_str))
                    if char_to_byte.keys() >= set(token_str)
                    else token_str.encode()
                )
        self._table = pa.array(token_bytes, pa.large_binary())

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        byte_offsets, data = unpack_binary_array(
            self._table.take(np.minimum(ids, len(self._table) - 1))
        )
        texts = pack_binary_array(byte_offsets[offsets], data)
        if self._restores_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.large_string(),
            )
        return pc.binary_replace_slice(texts, 0, 1, b"").view(pa.large_string())
