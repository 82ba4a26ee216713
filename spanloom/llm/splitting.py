"""Pre-tokenization for byte-level BPE: special token extraction, normalization and splitting into pre-tokens.

The common split patterns depend on only a few neighbouring characters, so splitting is vectorized over a whole batch.
Character classification and the normalization of uncommon characters are delegated to the ``tokenizers`` package,
because its Unicode tables differ from Python's.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import normalizers, pre_tokenizers

from spanloom.llm.batches import lengths_to_offsets

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Characters below U+0300 are already in NFC, and their lowercase mapping is the same in every Unicode version.
_UNCOMMON_CHARS = re.compile(r"[^\x00-\u02ff]+")

# Config of a tokenizer that splits text into lowercase words and single digits, and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class PreTokenizedBatch:
    """Texts concatenated into one byte buffer, ``data``, with an ``opens`` mask marking where each pre-token starts.

    BPE merges never cross pre-token boundaries. Text ``t`` starts at byte offset ``bounds[t]``. Its special tokens are
    removed from ``data`` and stored in ``special_ids``, starting at index ``special_bounds[t]``. ``special_places``
    holds the offset of the byte that each special token preceded.
    """

    data: np.ndarray
    opens: np.ndarray
    bounds: np.ndarray
    special_ids: np.ndarray
    special_places: np.ndarray
    special_bounds: np.ndarray


def _is_byte_level(step: dict, use_regex: bool) -> bool:
    return (
        step.get("type") == "ByteLevel"
        and not step["add_prefix_space"]
        and step.get("use_regex", True) == use_regex
    )


class PreTokenizer:
    """Splits as a ``tokenizer.json`` says: by the byte-level pattern, or into lower-case words."""

    def __init__(self, config: dict):
        pre_tokenizer = config["pre_tokenizer"] or {}
        normalizer = config["normalizer"] or {}
        *first_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
        self._by_words = (first_steps, normalizer.get("normalizers")) == (
            [_WORD_SPLIT],
            _WORD_NORMALIZERS,
        )
        if not _is_byte_level(last_step, not self._by_words) or (
            not self._by_words and (first_steps or normalizer)
        ):
            raise ValueError(
                "the tokenizer's normalizer or pre-tokenizer is not supported"
            )
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must match the raw text as it is")
        self._specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = b"|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(b"(%b)" % (longest_first or b"(?!)"))

        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._pattern = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._kinds = np.zeros(0x110000, np.uint8)
        self._ascii_kinds = bytes(
            self._kind_of(chr(code_point)) for code_point in range(128)
        ) + bytes(128)

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        """Split texts into pre-tokens. All texts must be non-null and valid UTF-8."""
        segments, special_ids, n_specials = [], [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            parts = self._special_pattern.split(text)
            segments += (
                map(self._normalize, parts[::2]) if self._by_words else parts[::2]
            )
            special_ids += map(self._specials.get, parts[1::2])
            n_specials.append(len(parts) // 2)
        offsets = lengths_to_offsets(list(map(len, segments)))
        data = np.frombuffer(b"".join(segments), np.uint8)

        padded = np.append(data, np.zeros(4, np.uint8))
        char_classes = self._classify(padded)
        is_boundary = np.zeros(len(padded), bool)
        is_boundary[offsets] = True
        is_start = self._piece_starts(padded, char_classes, is_boundary)[: len(data)]
        if self._by_words:
            is_whitespace = char_classes[: len(data)] == _BLANK
            data = data[~is_whitespace]
            is_start = is_start[~is_whitespace]
            offsets = offsets - np.searchsorted(np.flatnonzero(is_whitespace), offsets)

        special_bounds = lengths_to_offsets(n_specials)
        first_segments = special_bounds + np.arange(len(texts) + 1)
        special_offsets = np.delete(offsets, first_segments)
        return PreTokenizedBatch(
            data,
            is_start,
            offsets[first_segments],
            np.array(special_ids, np.uint32),
            special_offsets,
            special_bounds,
        )

    def _normalize(self, segment: bytes) -> bytes:
        text, parts, pos = segment.decode(), [], 0
        for match in () if text.isascii() else _UNCOMMON_CHARS.finditer(text):
            start = max(
                match.start() - 1, 0
            )  # A combining mark may compose with the preceding character.
            parts += text[pos:start].lower(), self._normalizer.normalize_str(
                text[start : match.end()]
            )
            pos = match.end()
        return "".join([*parts, text[pos:].lower()]).encode()

    def _kind_of(self, character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._pattern.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _BLANK

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Label each byte with the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            self._kinds[code_point] = self._kind_of(chr(code_point))
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _piece_starts(
        self, data: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        is_start = is_boundary.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        is_lead_byte = data & 0xC0 != 0x80
        if self._by_words:
            is_start |= (char_classes == _NUMBER) & is_lead_byte
        else:
            # Split off the last whitespace character before other text. If it is a space, attach it to that text.
            whitespace = np.flatnonzero((char_classes == _BLANK) & is_lead_byte)
            next_char = (
                whitespace + 1 + (data[whitespace] >= 0x80) + (data[whitespace] >= 0xE0)
            )
            precedes_text = (char_classes[next_char] != _BLANK) & ~is_boundary[
                next_char
            ]
            is_start[whitespace[precedes_text]] = True
            is_start[next_char[precedes_text & (data[whitespace] == ord(" "))]] = False

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
            positions = positions[
                ((data[positions] == list(suffix)) & ~is_boundary[positions]).all(
                    axis=1
                )
            ]
            is_start[positions] = False
            is_start[positions[:, -1] + 1] = True
        return is_start
