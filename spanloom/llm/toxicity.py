"""Detect toxic documents and their offending sentences, training on document-level labels only.

This is multiple-instance learning with a noisy-OR (Maron and Lozano-Pérez 1998; Viola, Platt and Zhang 2005). A
sentence's toxicity probability is a logistic function of its words and their stems, and a document is clean only if
all its sentences are. Training must attribute each toxic label to some sentence, so the model learns to locate it.
In scripts without spaces, each character is treated as a word, and the short n-grams starting at it replace stems.

One insult is enough to explain a label, so the likelihood alone would never learn insults that only occur with others.
High-confidence toxic words therefore start with a prior weight, which only clean documents can reduce.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    xxhash64,
)

from spanloom.llm.batches import (
    add_computed_columns,
    make_batch_builder,
    lengths_to_offsets,
    map_batch_slices,
    pack_binary_array,
    unpack_binary_array,
)
from spanloom.llm.lookup import MISSING, IntegerMap
from spanloom.llm.tables import settle, sanitize_text
from spanloom.llm.words import NOT_ALPHANUMERIC, WordBatch, mix64

MAX_EXAMPLES = 20_000
TOXICITY_THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6)
_SENTENCE_ENDS = bytes(code in b".!?" for code in range(256))
_WIDE_SENTENCE_ENDS = re.compile("(?:。|！|？)+(?:”|’|」|』|）)*".encode())
# Thai, Lao, Myanmar and Khmer, the Chinese and Japanese scripts with their punctuation, and full-width forms.
_UNSPACED_SCRIPT_PATTERN = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uff00-\uffef\U00020000-\U0003ffff]"
_WIDE_LEAD_BYTE = 0xE0
# Log odds of a document with no matching features. The odds are split across its sentences to avoid a length bias.
_BIAS = -10.0
# Feature selection thresholds: minimum G statistic, and minimum ratio of frequency in toxic versus clean documents.
_MIN_ASSOCIATION, _MIN_LIFT = 8.0, 3.0
# High-confidence thresholds: minimum G statistic (a p-value of about 1e-6) and minimum fraction of toxic documents.
_SURE_ASSOCIATION, _SURE_PRECISION = 22.0, 0.9
# The L1 penalty on a weight's distance from its prior, in nats.
_REGULARIZATION = 0.5
_STEPS, _STEP_SIZE = 400, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected words and stems, and the weight each adds to a sentence's log odds."""

    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Uses the full texts of at most ``max_examples`` labelled ids, sampled by hash. Only the sample bounds the model size:
    every feature that passes selection is kept. Null labels and ids are ignored, a document with both labels is toxic,
    and identical texts are deduplicated. If either class is missing, as with empty input, the model flags nothing.
    """
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_id.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    # Pre-filter by hash so that only likely candidates reach the single task that applies the limit.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    n_labelled = doc_labels.count()
    sampled = broadcast(
        doc_labels.where(sample_key * n_labelled <= 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(sampled, "doc_id")
    one_per_id = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = settle(one_per_id.groupBy("text").agg(F.max("toxic").alias("toxic")))
    selected = _select_features(examples)
    if not selected:
        return ToxicityModel()
    features, associations, precisions = map(np.array, zip(*selected))

    def match_features(text: pa.Array, bag: pa.Array, toxic: pa.Array) -> Sequence:
        sentences = _SentenceBatch(text)
        sentence, feature, word = sentences.matches(features)
        bounds = np.searchsorted(sentence, sentences.bounds)
        match_columns = (sentence, feature, sentences.contexts()[word])
        return (
            bag,
            toxic,
            np.diff(sentences.bounds),
            *(
                pa.LargeListArray.from_arrays(bounds, values)
                for values in match_columns
            ),
        )

    bags = examples.select("text", xxhash64("text"), "toxic")
    match_schema = "sentences array<int>, features array<int>, contexts array<int>"
    matches = map_batch_slices(
        bags,
        match_features,
        f"bag long, toxic boolean, n_sentences int, {match_schema}",
    )
    build_batch = make_batch_builder("weights array<double>")

    def fit_weights(table: pa.Table) -> pa.Table:
        _, toxic, n_sentences, *match_columns = (
            column.combine_chunks() for column in table.sort_by("bag").columns
        )
        bag = match_columns[0].value_parent_indices().to_numpy()
        sentence, feature, context = (
            column.flatten().to_numpy() for column in match_columns
        )
        adjusted_associations = associations * _effective_sample_ratio(
            bag, feature, context, len(features)
        )
        priors = -_BIAS * (
            (adjusted_associations >= _SURE_ASSOCIATION)
            & (precisions >= _SURE_PRECISION)
        )
        likelihood = NoisyOrLikelihood(
            np.asarray(toxic), n_sentences.to_numpy(), bag, sentence, feature
        )
        return pa.table(build_batch([[likelihood.fit(priors)]]))

    weights = (
        matches.groupBy().applyInArrow(fit_weights, "weights array<double>").first()[0]
    )
    return ToxicityModel(tuple(features.tolist()), tuple(weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that any sentence is toxic, and ``offending``, the sentences likely to be toxic.

    Each offending entry has a 0-based ``sentence`` index, a ``score`` and its ``text``. Null or empty text scores 0.
    Long texts are neither truncated nor penalized for their length. Rows are scored independently, so empty input
    gives an empty result. Other columns pass through unless their names collide with an output column.
    """

    def score_batch(text: pa.Array) -> Sequence:
        sentences = _SentenceBatch(text)
        sentence, feature, _ = sentences.matches(model.features)
        weight_sums = np.bincount(
            sentence, np.array(model.weights)[feature], len(sentences.owners)
        )
        hazards = np.logaddexp(
            0, _sentence_bias(np.diff(sentences.bounds)[sentences.owners]) + weight_sums
        )
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= TOXICITY_THRESHOLD)
        flagged_text = pc.utf8_trim_whitespace(split_sentences(text)[0].take(flagged))
        fields = [
            flagged - sentences.bounds[sentences.owners[flagged]],
            scores[flagged],
            flagged_text,
        ]
        offending = pa.StructArray.from_arrays(fields, ["sentence", "score", "text"])
        return (
            -np.expm1(-np.bincount(sentences.owners, hazards, len(text))),
            pa.LargeListArray.from_arrays(
                np.searchsorted(flagged, sentences.bounds), offending
            ),
        )

    schema = "score double, offending array<struct<sentence: long, score: double, text: string>>"
    return add_computed_columns(docs, [sanitize_text(column)], score_batch, schema)


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences and the index of each text's first sentence.

    A sentence ends at a line break, at whitespace after one of ``.!?``, or right after ``。！？`` and any closing quotes.
    """
    offsets, data = unpack_binary_array(texts)
    is_terminator = np.frombuffer(bytearray(data).translate(_SENTENCE_ENDS), bool)
    is_terminator[offsets[offsets > 0] - 1] = False
    is_start = np.zeros(len(data) + 1, bool)
    is_start[2:] = (data[1:] == ord("\n")) | (
        is_terminator[:-1] & (data[1:] <= ord(" "))
    )
    is_start[offsets] = True
    for row in np.flatnonzero(pc.match_substring_regex(texts, "[。！？]")):
        ends = np.array(
            [
                match.end()
                for match in _WIDE_SENTENCE_ENDS.finditer(data, *offsets[row : row + 2])
            ]
        )
        is_start[ends[data.take(ends, mode="clip") != ord("\n")]] = True
    sentence_offsets = np.flatnonzero(is_start)
    return pack_binary_array(sentence_offsets, data).view(
        pa.large_string()
    ), np.searchsorted(sentence_offsets, offsets)


class _SentenceBatch:
    """The lowercased words of a batch of texts, grouped by sentence. ``owners`` maps each sentence to its text index."""

    def __init__(self, texts: pa.Array):
        sentences, self.bounds = split_sentences(texts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        if pc.any(pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN)).as_py():
            sentences = pc.replace_substring_regex(
                sentences, _UNSPACED_SCRIPT_PATTERN, r" \0 "
            )
        self.words = WordBatch.of(pc.utf8_lower(sentences), NOT_ALPHANUMERIC)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature type, with a value for every word."""
        words, hashes = self.words, self.words.hashes()
        yield hashes.view(np.int64)
        wide_char_idx = np.flatnonzero(
            (words.data[words.starts] >= _WIDE_LEAD_BYTE)
            & (words.ends - words.starts <= 4)
        )
        ngram_hashes = hashes[wide_char_idx]
        last_word_idx = (
            words.bounds[np.searchsorted(words.bounds, wide_char_idx, "right")] - 1
        )
        for lookahead, length in enumerate(_STEM_BYTES, 1):
            stems = words.stems(length) | length << 56
            in_sentence = wide_char_idx + lookahead <= last_word_idx
            ngram_hashes[in_sentence] = (
                mix64(ngram_hashes[in_sentence])
                + hashes[wide_char_idx[in_sentence] + lookahead]
            )
            stems[wide_char_idx] = ngram_hashes
            yield stems.view(np.int64)

    def contexts(self) -> np.ndarray:
        """Return a 31-bit hash of each word's two neighbours in the sentence."""
        hashes = self.words.hashes()
        prev_hashes = np.pad(hashes, (1, 0))
        next_hashes = np.pad(hashes, (0, 1))
        prev_hashes[self.words.bounds] = next_hashes[self.words.bounds] = 0
        return (mix64(prev_hashes[:-1]) + next_hashes[1:]) >> 33

    def matches(
        self, feature_hashes: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (sentence, index into ``feature_hashes``) pairs and the first matching word of each."""
        feature_lookup = IntegerMap()
        feature_lookup.add(
            np.array(feature_hashes, np.int64), np.arange(len(feature_hashes))
        )
        pairs, positions = [], []
        for feature_idx in map(feature_lookup.get, self.features()):
            word_idx = np.flatnonzero(feature_idx != MISSING)
            pairs.append(
                (np.searchsorted(self.words.bounds, word_idx, "right") - 1)
                * len(feature_hashes)
                + feature_idx[word_idx]
            )
            positions.append(word_idx)
        distinct_pairs, first_idx = np.unique(np.concatenate(pairs), return_index=True)
        return (
            *np.divmod(distinct_pairs, max(len(feature_hashes), 1)),
            np.concatenate(positions)[first_idx],
        )


def _sentence_bias(n_sentences: np.ndarray) -> np.ndarray:
    return _BIAS - np.log(n_sentences)


def _effective_sample_ratio(
    bag: np.ndarray, feature: np.ndarray, context: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's effective sample size divided by its document count.

    A word has the same neighbours in near-duplicate texts, so any number of them counts as roughly one document.
    """
    feature = feature.astype(np.int64)
    _, first_idx = np.unique(bag * n_features + feature, return_index=True)
    feature_contexts, counts = np.unique(
        feature[first_idx] << 32 | context[first_idx], return_counts=True
    )
    return np.bincount(feature_contexts >> 32, counts, n_features) / np.bincount(
        feature_contexts >> 32, counts**2, n_features
    )


def _select_features(examples: DataFrame) -> list[Row]:
    """Select features that are significantly more frequent in toxic documents than in clean ones, using a G-test.

    Each row holds the feature, its G statistic and its precision (the fraction of its documents that are toxic).
    """
    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not (n_toxic and n_clean):
        return []

    def count_features(text: pa.Array, toxic: pa.Array) -> Sequence:
        sentences = _SentenceBatch(text)
        features = np.stack(list(sentences.features()))
        text_idx = np.tile(
            np.repeat(sentences.owners, np.diff(sentences.words.bounds)), len(features)
        )
        doc_features = (
            pa.table({"feature": features.ravel(), "owner": text_idx})
            .group_by(["feature", "owner"])
            .aggregate([])
        )
        doc_features = doc_features.append_column(
            "toxic", toxic.take(doc_features["owner"])
        )
        counts = doc_features.group_by("feature").aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        return [column.combine_chunks() for column in counts.columns]

    counts = map_batch_slices(
        examples.select("text", "toxic"),
        count_features,
        "feature long, in_toxic int, in_all int",
    )
    totals = counts.groupBy("feature").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all")
    )
    toxic_rate = n_toxic / (n_toxic + n_clean)
    in_toxic = col("in_toxic")
    in_all = col("in_all")
    in_clean = in_all - in_toxic

    def g_test_term(observed: Column, expected: Column) -> Column:
        return 2 * observed * log(greatest(observed, lit(1)) / expected)

    association = g_test_term(in_toxic, toxic_rate * in_all) + g_test_term(
        in_clean, (1 - toxic_rate) * in_all
    )
    has_min_lift = in_toxic / n_toxic >= _MIN_LIFT * in_clean / n_clean
    selected = totals.where(
        (in_toxic > 1) & has_min_lift & (association >= _MIN_ASSOCIATION)
    )
    feature_stats = selected.select(
        "feature",
        association.alias("association"),
        (in_toxic / in_all).alias("precision"),
    )
    return sorted(feature_stats.collect())


class NoisyOrLikelihood:
    """The noisy-OR likelihood of the document labels, omitting terms that do not depend on the weights.

    ``toxic`` and ``n_sentences`` have one entry per document; ``bag``, ``sentence`` and ``feature`` have one entry per
    feature match, sorted by document and sentence.
    """

    def __init__(
        self,
        toxic: np.ndarray,
        n_sentences: np.ndarray,
        bag: np.ndarray,
        sentence: np.ndarray,
        feature: np.ndarray,
    ):
        is_new_bag = bag[1:] != bag[:-1]
        is_new_instance = is_new_bag | (sentence[1:] != sentence[:-1])
        self._feature = feature
        self._instance = lengths_to_offsets(is_new_instance)
        instance_starts = np.append(True, is_new_instance)
        self._bag = lengths_to_offsets(is_new_bag)[instance_starts]
        self._is_toxic = toxic[bag[np.append(True, is_new_bag)]]
        self._biases = _sentence_bias(n_sentences[bag[instance_starts]])

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log likelihood."""
        hazards = np.logaddexp(
            0, self._biases + np.bincount(self._instance, weights[self._feature])
        )
        # A document is clean with probability exp(-h), where h is the sum of its sentences' hazards.
        bag_gradients = np.where(
            self._is_toxic,
            -1 / np.expm1(np.minimum(np.bincount(self._bag, hazards), 50)),
            1,
        )
        return np.bincount(
            self._feature,
            (bag_gradients[self._bag] * -np.expm1(-hazards))[self._instance],
            len(weights),
        )

    def fit(self, priors: np.ndarray) -> np.ndarray:
        """Return the non-negative weights that maximize the penalized likelihood.

        The L1 penalty favours a few words that explain many documents over words that merely co-occur with them. The
        optimizer is projected RMSProp with a linearly decaying step size.
        """
        weights = priors
        mean_square = np.zeros(len(priors))
        for step in range(_STEPS):
            gradient = self.gradient(weights) + np.where(
                weights < priors, -_REGULARIZATION, _REGULARIZATION
            )
            mean_square += (gradient**2 - mean_square) / min(step + 1, 10)
            step_size = _STEP_SIZE * (1 - step / _STEPS)
            weights = np.maximum(
                weights - step_size * gradient / np.sqrt(mean_square + 1e-12), 0
            )
        return weights
