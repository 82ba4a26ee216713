"""Synthetic document generators and tokenizer loaders for the tests."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from spanloom.llm.vocabulary import tokenizer_path

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n_words)]


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return words


def near_duplicate_corpus():
    """Return near-duplicates at varying edit distances, a sliding-window chain, a shared passage and edge cases."""
    rng = random.Random(0)
    shared_passage = random_words("common", 60)
    texts = [
        apply_random_edits(random_words(group, 40 + 30 * group), copy, copy % 5)
        for group in range(6)
        for copy in range(25)
    ]
    texts += [
        random_words("chain", 300)[start : start + 100] for start in range(0, 200, 8)
    ]
    texts += [shared_passage + random_words(f"own{n}", n) for n in range(30)]
    texts += [
        random_words("exact", n) for n in (11, 12, 14, 15)
    ]  # 8/10 shingles meets the threshold; 8/11 does not.
    texts += [
        random_words("long", 30_000),
        apply_random_edits(random_words("long", 30_000), 0, 100),
    ]
    rng.shuffle(texts)
    docs = [
        (10 * n - 50, rng.choice(" \n\t").join(words)) for n, words in enumerate(texts)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a B"),
        (5, "A\x0bb "),
        (6, "a"),
        (7, "É"),
        (8, "é"),
        (9, "a\xa0b"),
    ]
    return (
        docs
        + edge_cases
        + [
            docs[0],
            docs[0],
            (None, docs[1][1]),
            (docs[2][0], docs[3][1]),
            (4, "unrelated"),
        ]
    )


def crowd(n_each):
    """Generate near-duplicates of one text, templated pages below the threshold, and templated near-duplicate pairs.

    Returns the documents and the expected component ID of each.
    """
    original = random_words("original", 200)
    template = random_words("template", 100)
    texts = [apply_random_edits(original, n, 2) + [f"copy{n}"] for n in range(n_each)]
    texts += [template + random_words(f"page{n}", 15 + n % 6) for n in range(n_each)]
    texts += [
        template + random_words(f"pair{n // 2}", 20) + [f"own{n}"]
        for n in range(n_each)
    ]
    components = (
        [0] * n_each
        + list(range(n_each, 2 * n_each))
        + [2 * n_each + n // 2 * 2 for n in range(n_each)]
    )
    return list(enumerate(map(" ".join, texts))), components


def documents(spark, docs):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, doc)) for doc in docs], DOCUMENT_SCHEMA
        )
    )


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_tokenizer_definition(name):
    return Path(tokenizer_path(name)).read_text("utf-8")


@cache
def library_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer_definition(name))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
