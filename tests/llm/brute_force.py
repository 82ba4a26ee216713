"""Brute-force Python reference implementations of the corpus operators, used as test oracles."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def jaccard_join(docs, threshold=0.8, width=5):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)``."""
    doc_words = [words((text or "").translate(_LOWER)) for _, text in docs]
    shingles = [
        set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in doc_words
    ]
    min_similarity = Fraction(str(threshold))
    neighbours = defaultdict(set)
    valid_rows = [
        row
        for row, (doc_id, _) in enumerate(docs)
        if doc_id is not None and shingles[row]
    ]
    for left, right in combinations(valid_rows, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component = {}
    for root in sorted(valid_rows, key=lambda row: docs[row][0]):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in component:
                component[row] = docs[root][0]
                stack += neighbours[row]
    return [
        (doc[0], len(shingles[row]), component.get(row, doc[0]), len(neighbours[row]))
        for row, doc in enumerate(docs)
    ]


def remove_repeats(docs, window=50):
    """Remove word windows that also occur in a document with a lower ID.

    Returns ``(doc_id, n_words, n_removed, remaining words joined by spaces)`` for each ``(doc_id, text)``.
    """
    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in ngrams(words(text), window):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in docs:
        all_words, removed = words(text), set()
        for start, ngram in enumerate(ngrams(all_words, window)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + window))
        deduplicated_text = " ".join(
            word for position, word in enumerate(all_words) if position not in removed
        )
        results.append((doc_id, len(all_words), len(removed), deduplicated_text))
    return results


def text_counts(text):
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(all_words, 8))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams(all_words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(all_words),
        "word_chars": sum(map(len, all_words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_echo_words": sum(left == right for left, right in ngrams(all_words, 2)),
        "base_failed": len(all_words) < 20 or 100 * len(repeated) > 30 * len(all_words),
    }


def top_k(queries, candidates, k):
    """Return the top k ``(query_id, rank, vec_id, score)`` per query by dot product.

    Both inputs are lists of ``(id, integer vector)``.
    """
    results = []
    for query_id, query in queries:
        eligible = [candidate for candidate in candidates if candidate[0] != query_id]
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def find_phrase_positions(text, phrases):
    """Return the word count and ``(start word index, phrase)`` for each phrase match."""
    all_words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    matches = [
        (start, phrase)
        for phrase in phrases
        for start, ngram in enumerate(ngrams(all_words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    return len(all_words), sorted(matches)


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by one-dimensional best-fit decreasing."""
    bins_by_residual = Counter()
    for length in sorted(lengths, reverse=True):
        residual = next(
            (
                residual
                for residual in range(length, capacity)
                if bins_by_residual[residual]
            ),
            capacity,
        )
        bins_by_residual[residual] -= residual < capacity
        bins_by_residual[residual - length] += 1
    return bins_by_residual.total()


def vector_best_fit(lengths, max_tokens, max_documents, attention_ratio, weights):
    """Return the bin index of each piece under vector best-fit packing.

    Among the bins that satisfy all three limits, pick the smallest weighted residual. Ties go to the oldest bin.
    """
    limits = (max_tokens, max_documents, Fraction(attention_ratio) * max_tokens**2)
    bins = []
    assignments = []
    for length in lengths:
        candidates = []
        for bin_index, contents in enumerate(bins):
            usage = (
                sum(contents) + length,
                len(contents) + 1,
                sum(size**2 for size in [*contents, length]),
            )
            if all(used <= limit for used, limit in zip(usage, limits)):
                residuals = [
                    Fraction(weight) * (limit - used) / limit
                    for weight, used, limit in zip(weights, usage, limits)
                ]
                candidates.append(
                    (sum(residual**2 for residual in residuals), bin_index)
                )
        if not candidates:
            bins.append([])
        assignments.append(min(candidates)[1] if candidates else len(bins) - 1)
        bins[assignments[-1]].append(length)
    return assignments


def hard_negatives(
    anchors, rows, n_positives=5, n_negatives=10, percent_range=(30, 90)
):
    """Return ``(anchor, positive, rank, negative, positive score, negative score)`` for each hard negative.

    Both inputs are lists of ``(id, label, vector)``.
    """
    results = []
    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive, _ in [
            row for row in scored if row[2] == anchor_label
        ][:n_positives]:
            low, high = (
                percent_range[0] * positive_score,
                percent_range[1] * positive_score,
            )
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            ranked = enumerate(candidates[:n_negatives], 1)
            results += [
                (anchor_id, positive, rank, negative, positive_score, score)
                for rank, (score, negative, _) in ranked
            ]
    return results


def lexical_search(queries, docs, k):
    """Return the top k ``(item_id, rank, doc_id, score)`` per query by fixed-point BM25.

    Both inputs are lists of ``(id, text)``.
    """

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    results = []
    for item_id, text in queries:
        scored, query_terms = [], tokenize(text)
        for doc_id, counts in term_freqs:
            length_norm = 12 * (75 + 25 * counts.total() * n_docs // n_terms)
            term_scores = [
                idf[t] * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
                for t in query_terms
                if t in counts
            ]
            scored += [(-sum(term_scores), doc_id)] * any(term_scores)
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results
