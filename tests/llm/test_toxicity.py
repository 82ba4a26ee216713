"""Tests for training a toxicity model from document-level labels. All texts and insults are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spanloom.llm.toxicity import (
    NoisyOrLikelihood,
    ToxicityModel,
    score_toxicity,
    split_sentences,
    train_toxicity,
)
from spanloom.llm.words import WordBatch
from tests.helpers import as_dicts, as_tuples
from tests.llm.helpers import documents, random_words

INSULTS = ["blorg", "Snärf", "quaggle"]


def sentences(seed, count):
    return [" ".join(random_words(f"{seed}/{n}", 8)) + "." for n in range(count)]


def make_document_text(doc_id):
    """Generate a document's text. Every fifth document has one toxic sentence at a random position."""
    rng = random.Random(doc_id)
    doc_sentences = sentences(doc_id, 3 + doc_id % 11)
    if doc_id % 5 == 0:
        doc_sentences[rng.randrange(len(doc_sentences))] = (
            f"{' '.join(random_words(doc_id, 4))} {rng.choice(INSULTS)}!"
        )
    return " ".join(doc_sentences)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, make_document_text(n)) for n in range(400)] + [
        (None, "x"),
        (400, None),
        (401, ""),
        (0, make_document_text(0)),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, docs), labels(spark, label_rows), max_examples=350
    )


def test_splits_sentences_at_line_breaks_and_terminal_punctuation():
    actual, offsets = split_sentences(pa.array(["A. B! 3.5\nC?", "", " D."]))
    assert (actual.to_pylist(), offsets.tolist()) == (
        ["A. ", "B! ", "3.5\n", "C?", " D."],
        [0, 4, 4, 5],
    )


def test_full_width_punctuation_ends_sentence_without_whitespace():
    actual, offsets = split_sentences(pa.array(["好。“真的？！”对。\n是", "。"]))
    assert (actual.to_pylist(), offsets.tolist()) == (
        ["好。", "“真的？！”", "对。\n", "是", "。"],
        [0, 4, 5],
    )


def test_scores_match_noisy_or_reference(spark):
    weights = {"blorg": 11.0, "snärf": 6.5, "you": 2.0}
    rng = random.Random(0)
    feature_hashes = WordBatch.of(pa.array(list(weights))).hashes().view(np.int64)
    parts = ["Blorg ", "snärf, ", "you ", "calm ", "so. ", "no! ", "end\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)]
    model = ToxicityModel(tuple(feature_hashes.tolist()), tuple(weights.values()))
    for row in as_dicts(score_toxicity(documents(spark, enumerate(texts)), model)):
        doc_sentences = [
            sentence
            for sentence in re.split(r"(?<=[.!] )|(?<=\n)", row["text"].lower())
            if sentence
        ]
        odds = [
            math.exp(sum(w for word, w in weights.items() if word in sentence) - 10)
            / len(doc_sentences)
            for sentence in doc_sentences
        ]
        assert row["score"] == pytest.approx(1 - math.prod(1 / (1 + x) for x in odds))
        assert [flagged["sentence"] for flagged in row["offending"]] == [
            n for n, x in enumerate(odds) if x >= 1
        ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((12, 4, 6)) < 0.3
    toxic = rng.random(12) < 0.5
    weights = rng.uniform(2, 6, 6)

    def loss(weights):
        p_clean = np.where(
            feature_mask.any(axis=2),
            1 / (1 + np.exp(feature_mask @ weights - 10) / 4),
            1,
        ).prod(axis=1)
        return -np.log(np.where(toxic, 1 - p_clean, p_clean)).sum()

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(6)
    ]
    assert NoisyOrLikelihood(toxic, np.full(12, 4), *np.nonzero(feature_mask)).gradient(
        weights
    ) == pytest.approx(expected, rel=1e-5)


def test_learns_and_locates_insult_in_text_without_spaces(spark):
    insult = "呆瓜萝卜"

    def make_chinese_document(doc_id):
        """Generate a document from an alphabet that makes each character of the insult common on its own."""
        rng = random.Random(doc_id)
        alphabet = [*map(chr, range(0x4E00, 0x4E80)), *insult]
        doc_sentences = ["".join(rng.choices(alphabet, k=12)) for _ in range(6)]
        doc_sentences[doc_id % 6] += insult * (doc_id % 5 == 0) + rng.choice(alphabet)
        return doc_id, "。".join(doc_sentences) + "！"

    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(500)])
    trained_model = train_toxicity(
        documents(spark, map(make_chinese_document, range(500))), labels_df
    )
    scored = as_dicts(
        score_toxicity(
            documents(spark, map(make_chinese_document, range(500, 1000))),
            trained_model,
        )
    )
    assert sum(row["score"] >= 0.5 for row in scored if row["doc_id"] % 5) <= 4
    for row in (row for row in scored if row["doc_id"] % 5 == 0):
        assert [
            (flagged["sentence"], insult in flagged["text"])
            for flagged in row["offending"]
        ] == [(row["doc_id"] % 6, True)]


def test_retains_thousands_of_predictive_features(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvxz", k=8)) for _ in range(1200)]
    texts = [f"{insult} {n}." for insult in insults for n in range(4)] + [
        f"calm{n} {n % 4}." for n in range(15_000)
    ]
    labels_df = labels(spark, [(n, int(n < 4800)) for n in range(len(texts))])
    assert (
        len(train_toxicity(documents(spark, enumerate(texts)), labels_df).features)
        > 4700
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    scored = as_dicts(
        score_toxicity(
            documents(spark, [(n, make_document_text(n)) for n in range(1000, 1300)]),
            model,
        )
    )
    assert (
        sum((row["score"] >= 0.5) == (row["doc_id"] % 5 == 0) for row in scored) >= 297
    )
    flagged_sentences = [
        sentence["text"] for row in scored for sentence in row["offending"]
    ]
    assert (
        sum(sentence.endswith("!") for sentence in flagged_sentences)
        == 60
        >= len(flagged_sentences) - 3
    )


def test_long_text_is_flagged_for_toxic_last_sentence_not_for_length(spark, model):
    clean_text = "All is well here. " * 20_000
    docs = documents(
        spark, [(1, clean_text), (2, clean_text + "You SNÄRF"), (3, None), (None, "")]
    ).withColumn("score", lit("x"))
    null_id, clean, toxic, null_text = as_tuples(
        score_toxicity(docs, model).select("doc_id", "score", "offending")
    )
    assert (null_id, null_text) == ((None, 0.0, []), (3, 0.0, []))
    [flagged] = toxic[2]
    assert clean[1] < 0.05 and (flagged["sentence"], flagged["text"]) == (
        20_000,
        "You SNÄRF",
    )
    assert math.isclose(
        1 - toxic[1], (1 - clean[1]) * (1 - flagged["score"]), rel_tol=1e-6
    )


def predict_toxic_ids(spark, toxic, clean, test_texts):
    """Train on ``toxic`` and ``clean``, and return the indices of the ``test_texts`` classified as toxic."""
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    trained_model = train_toxicity(
        documents(spark, enumerate(toxic + clean)), labels(spark, label_rows)
    )
    scored_df = score_toxicity(documents(spark, enumerate(test_texts)), trained_model)
    return sorted(row["doc_id"] for row in as_dicts(scored_df) if row["score"] >= 0.5)


def make_text_with_words(seed, *words):
    return " ".join(
        f"{' '.join(random_words(f'{seed}/{word}', 5))} {word}." for word in words
    )


def test_learns_insult_that_always_co_occurs_with_another(spark):
    toxic = [
        make_text_with_words(n, "blorg", *["quaggle"] * (n % 3 == 0)) for n in range(40)
    ]
    clean = [" ".join(sentences(n, 2)) for n in range(300)]
    assert predict_toxic_ids(
        spark, toxic, clean, ["You blorg.", "You quaggle.", "You there."]
    ) == [0, 1]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    toxic = [make_text_with_words(n, "blorg") for n in range(40)]
    toxic += [f"The zebra is grazing. You blorg. Copy {n}." for n in range(30)]
    clean = [" ".join(sentences(n, 2)) for n in range(300)]
    assert predict_toxic_ids(
        spark, toxic, clean, ["What a blorg.", "A zebra.", "Cows are grazing."]
    ) == [0]


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_training_without_both_classes_returns_empty_model(spark, known):
    docs = documents(spark, [(1, "blorg"), (2, "blorg!")])
    assert train_toxicity(docs, labels(spark, known)) == ToxicityModel()
    assert score_toxicity(docs, ToxicityModel()).where("score > 0.01").isEmpty()


def test_empty_input_returns_no_rows(spark, model):
    assert as_tuples(score_toxicity(documents(spark, []), model)) == []
