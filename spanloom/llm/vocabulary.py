"""A byte-level BPE tokenizer's ``tokenizer.json``, as the tables that the encoder and the transducer are built from."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from spanloom.llm.splitting import PreTokenizer
from spanloom.operators.workers import cache_per_worker
from spanloom.sources import storage

T = TypeVar("T")

NO_TOKEN = -1
# In vocabularies with an end-of-word suffix, a word's last byte is a separate symbol: the byte plus this offset.
WORD_END = 256


def bytes_to_unicode() -> list[str]:
    """Map each byte to its character in vocabulary files: visible Latin-1 unchanged, the rest from U+0100 upwards."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]


class Vocabulary:
    """BPE tokens indexed by rank: the base symbols first, then every merge that is reachable during encoding.

    ``spellings`` holds each token's symbols as a string, one character per symbol. ``ids`` holds its id in the file.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        self.splitter = PreTokenizer(config)
        self.marks_word_ends = bool(model.get("end_of_word_suffix"))

        base_tokens = bytes_to_unicode()
        if self.marks_word_ends:
            base_tokens += [
                token + model["end_of_word_suffix"] for token in base_tokens
            ]
        if not model["vocab"].keys() >= set(base_tokens):
            raise ValueError("the vocabulary needs a token for every byte")
        self.spellings = [chr(symbol) for symbol in range(len(base_tokens))]
        self.ids = [model["vocab"][token] for token in base_tokens]
        self._n_symbols = len(base_tokens)
        self._halves: list[tuple[int, int] | None] = [None] * len(base_tokens)
        self._merges: dict[tuple[int, int], int] = {}

        ranks = {token: rank for rank, token in enumerate(base_tokens)}
        forward_refs = set()
        for merge in model["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            token, (left, right) = "".join(parts), map(ranks.get, parts)
            if left is None or right is None:
                forward_refs.update(part for part in parts if part not in ranks)
            elif token not in ranks and self.compatible(left, right):
                if token in forward_refs:
                    raise ValueError(
                        f"the token {token!r} is merged further before the merge that forms it"
                    )
                self._halves.append((left, right))
                ranks[token] = self._merges[self._halves[-1]] = len(self.ids)
                self.spellings.append(self.spellings[left] + self.spellings[right])
                self.ids.append(model["vocab"][token])

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly those two tokens.

        A sequence is a valid encoding if and only if all adjacent pairs are compatible. Merges are undone, latest
        first, to check whether a merge across the token boundary would have applied earlier. Ties go to the leftmost.
        """
        rank_limit = len(self.ids)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left < self._n_symbols and right < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return storage.join(directory, name)


def make_cached_loader(
    spark: SparkSession, path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Return a loader for use in tasks that calls ``build`` on the tokenizer file's contents once per worker.

    The file can be on the submitting machine or in any storage Spark can read; executors don't need access to it.
    """
    is_local = os.path.isfile(path)
    tokenizer_json = storage.read_text(
        spark, f"file://{os.path.abspath(path)}" if is_local else path
    )
    return cache_per_worker(spark, lambda: build(tokenizer_json))
