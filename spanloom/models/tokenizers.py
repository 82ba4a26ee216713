"""The tokenizer interface that jobs accept, with one for a vocabulary table and one for a ``tokenizer.json``."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from spanloom.formats import NUM_BYTE_IDS, EOS_ID, PAD_ID
from spanloom.models.text_arrays import (
    LongestMatcher,
    to_code_points,
    iter_chunk_slices,
    split_lines,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Vocabulary size depends on the model, not the corpus. The largest in use are a tenth of the default limit.
MAX_VOCABULARY_BYTES_KEY = "spark.spanloom.maxVocabularyBytes"
DEFAULT_MAX_VOCABULARY_BYTES = 128 << 20
_MIN_ENTRY_BYTES = 12


class Tokenizer(ABC):
    """Base class for custom tokenizers. An instance is pickled once and then cached by each Python worker.

    Jobs call the two Arrow methods, which delegate to ``encode`` and ``decode`` unless overridden for speed.
    """

    end_id: int = EOS_ID
    pad_id: int = PAD_ID

    @abstractmethod
    def encode(self, texts: list[str]) -> Sequence[Sequence[int]]:
        """Encode each text as token ids, without adding BOS or EOS ids."""

    @abstractmethod
    def decode(
        self, sequences: list[list[int]], skip_special: bool = False
    ) -> list[str]:
        """Decode each sequence to text. Callers pass only known ids."""

    @abstractmethod
    def known_ids(self) -> Sequence[int]:
        """Return all token ids in the vocabulary."""

    def encode_arrow(self, texts: pa.StringArray) -> pa.ListArray:
        encoded = pa.array(self.encode(texts.to_pylist()), TOKEN_IDS_TYPE)
        if len(encoded) != len(texts):
            raise ValueError(
                f"the tokenizer returned {len(encoded)} sequences for {len(texts)} texts"
            )
        return encoded

    def decode_arrow(
        self, sequences: pa.ListArray, skip_special: bool = False
    ) -> pa.StringArray:
        return pa.array(self.decode(sequences.to_pylist(), skip_special), pa.string())

    def fingerprint(self) -> str:
        """Return a hash identifying the encoding behavior. Restartable jobs rerun their token stages if it changes."""
        return hashlib.sha256(
            cloudpickle.dumps((type(self).__qualname__, vars(self)))
        ).hexdigest()


class VocabularyTokenizer(Tokenizer):
    """Greedy left-to-right longest-match tokenizer. Unmatched characters fall back to UTF-8 bytes (ids 0-255)."""

    def __init__(self, entries: Iterable[tuple[str, int, bool]]):
        """Initialize the vocabulary from ``(token, code, special)`` tuples."""
        self.entries = sorted(entries)

    @classmethod
    def from_table(cls, vocabulary_df: DataFrame) -> VocabularyTokenizer:
        """Load a ``token``, ``code``, ``special`` table, which must fit in ``spark.spanloom.maxVocabularyBytes``."""
        max_bytes = int(
            vocabulary_df.sparkSession.conf.get(
                MAX_VOCABULARY_BYTES_KEY, str(DEFAULT_MAX_VOCABULARY_BYTES)
            )
        )
        row_limit = min(max_bytes // _MIN_ENTRY_BYTES + 1, 2**31 - 1)
        entries = (
            vocabulary_df.select("token", "code", "special").limit(row_limit).toArrow()
        )
        if entries.num_rows == row_limit or entries.nbytes > max_bytes:
            raise ValueError(
                f"the vocabulary is too large to broadcast; raise {MAX_VOCABULARY_BYTES_KEY}"
            )
        return cls(zip(*entries.to_pydict().values()))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.encode_arrow(pa.array(texts, pa.string())).to_pylist()

    def decode(
        self, sequences: list[list[int]], skip_special: bool = False
    ) -> list[str]:
        return self.decode_arrow(
            pa.array(sequences, TOKEN_IDS_TYPE), skip_special
        ).to_pylist()

    def known_ids(self) -> list[int]:
        return [*range(NUM_BYTE_IDS), *(code for _, code, _ in self.entries)]

    def encode_arrow(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode a batch, deduplicating lines first because templates and instructions make up much of the text."""
        lines = split_lines(texts, self._bytes_after_line_feed)
        dict_array = lines.values.dictionary_encode()
        unique_lines = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.chunked_array(
            [
                self._encode_chunk(unique_lines[chunk])
                for chunk in iter_chunk_slices(unique_lines)
            ],
            TOKEN_IDS_TYPE,
        )
        ids_per_line = encoded.combine_chunks().take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ids_per_line.offsets.take(lines.offsets), ids_per_line.values
        )

    def decode_arrow(
        self, sequences: pa.ListArray, skip_special: bool = False
    ) -> pa.StringArray:
        lookup = self._bytes_by_id
        token_bytes = lookup["plain" if skip_special else "bytes"].take(
            pc.index_in(sequences.values, lookup["id"])
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(sequences.offsets, token_bytes), b""
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in joined.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    def fingerprint(self) -> str:
        return hashlib.sha256(repr(self.entries).encode()).hexdigest()

    def _encode_chunk(self, texts: Sequence[str]) -> pa.ListArray:
        code_points, offsets = to_code_points(texts)
        starts, entry_indices = self._matcher.segment(code_points)
        is_unmatched = entry_indices < 0
        unmatched_chars = code_points[starts[is_unmatched]]
        id_counts = np.ones(starts.size, np.int64)
        id_counts[is_unmatched] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unmatched_chars, side="right"
        )
        ids = np.repeat(self._codes[entry_indices], id_counts)
        utf8 = unmatched_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_unmatched, id_counts)] = np.frombuffer(utf8, np.uint8)
        id_offsets = np.concatenate([[0], np.cumsum(id_counts)])[
            np.searchsorted(starts, offsets)
        ]
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    @cached_property
    def _matcher(self) -> LongestMatcher:
        return LongestMatcher([token for token, _, _ in self.entries])

    @cached_property
    def _codes(self) -> np.ndarray:
        """Token id of each entry, plus a trailing placeholder for unmatched characters (index -1)."""
        return np.array([*(code for _, code, _ in self.entries), 0], np.int32)

    @cached_property
    def _bytes_after_line_feed(self) -> list[int]:
        """Bytes that follow a line feed within a token. Splitting lines before them could break that token."""
        byte_pairs = {
            pair for token, _, _ in self.entries for pair in pairwise(token.encode())
        }
        return [second for first, second in byte_pairs if first == ord("\n")]

    @cached_property
    def _bytes_by_id(self) -> dict[str, pa.Array]:
        """Lookup table from token ``id`` to ``bytes``. ``plain`` is the same but empty for special tokens."""
        byte_tokens = [bytes([byte]) for byte in range(NUM_BYTE_IDS)]
        return {
            "id": pa.array(self.known_ids(), pa.int32()),
            "bytes": pa.array(
                byte_tokens + [token.encode() for token, _, _ in self.entries]
            ),
            "plain": pa.array(
                byte_tokens
                + [
                    b"" if is_special else token.encode()
                    for token, _, is_special in self.entries
                ]
            ),
        }


class JsonTokenizer(Tokenizer):
    """A model's ``tokenizer.json``, run by the optional ``tokenizers`` package. Without a pad token, the end pads."""

    def __init__(
        self,
        tokenizer_json: str,
        end_token: str = "<|im_end|>",
        pad_token: str = "<|endoftext|>",
    ):
        """``tokenizer_json`` holds the file contents, so executors don't need access to the file."""
        try:
            import tokenizers
        except ImportError as error:
            raise ImportError("JsonTokenizer needs the 'tokenizers' package") from error
        self._inner = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._inner.no_truncation()
        self._inner.no_padding()
        self.end_id = self._inner.token_to_id(end_token)
        if self.end_id is None:
            raise ValueError(f"the tokenizer has no end token {end_token!r}")
        pad_id = self._inner.token_to_id(pad_token)
        self.pad_id = self.end_id if pad_id is None else pad_id
        self._fingerprint = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._inner.encode_batch(texts, add_special_tokens=False)
        ]

    def decode(
        self, sequences: list[list[int]], skip_special: bool = False
    ) -> list[str]:
        return self._inner.decode_batch(sequences, skip_special_tokens=skip_special)

    def known_ids(self) -> list[int]:
        return sorted(self._inner.get_vocab().values())

    def fingerprint(self) -> str:
        return self._fingerprint
