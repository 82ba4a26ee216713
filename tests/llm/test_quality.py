"""Tests for text quality metrics and adaptive outlier fences on synthetic texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spanloom.llm.quality import (
    COUNT_COLUMNS,
    QUALITY_SIGNALS,
    compute_outlier_fences,
    add_quality_flags,
    add_text_metrics,
)
from tests.helpers import as_dicts, as_tuples, get_physical_plan
from tests.llm import brute_force
from tests.llm.helpers import documents, random_words

SCHEMA = "doc_id long, text string, lang string, source string"


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \r\n",
        "#|😀",
        "\x0b",
        "\xa0",
        "\x1c",
        " ",
        "\0",
    ]
    texts = [
        "".join(rng.choices(parts[: rng.randint(4, 14)], k=rng.randrange(70)))
        for _ in range(500)
    ]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        *(" ".join(random_words(0, n) + random_words(0, 9)) for n in (50, 51, 60_000)),
    ]
    metrics_df = add_text_metrics(
        documents(spark, enumerate(texts)).withColumn("n_words", lit("clash"))
    )
    for row in as_dicts(metrics_df.drop("text")):
        expected = brute_force.text_counts(texts[row.pop("doc_id")])
        assert row == expected
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(
            add_text_metrics(spark.range(9).selectExpr("string(id) AS text"))
        ),
    )


def test_fences_adapt_per_group_and_small_groups_shrink_toward_parent(unfriendly_spark):
    def make_text(seed, symbols=0, word_repeats=1):
        return " ".join(
            word * word_repeats + "#" * (n < symbols)
            for n, word in enumerate(random_words(seed, 100))
        )

    baseline_rows = [(0, make_text(n), "en", "news") for n in range(200)]
    baseline_rows += [
        (0, make_text(n, symbols=45 + n % 10), "en", "code") for n in range(60)
    ]
    baseline_rows += [(0, make_text(n, word_repeats=3), None, None) for n in range(60)]
    test_rows = [
        (1, make_text(1, symbols=50), "en", "news"),
        (2, make_text(1, symbols=50), "en", "code"),
        (3, make_text(1, symbols=50), "en", "tiny"),
        (4, make_text(1, word_repeats=3), "en", "news"),
        (5, make_text(1), None, None),
        (6, make_text(1), "new", "tiny"),
        (7, "too short", "only", "junk"),
        (None, None, "en", "news"),
    ]
    conflicting_columns = {"group": lit(1), "kept": lit("clash")}
    docs = unfriendly_spark.createDataFrame(
        baseline_rows + test_rows, SCHEMA
    ).withColumns(conflicting_columns)
    flagged_df = add_quality_flags(add_text_metrics(docs))
    assert as_tuples(flagged_df.select("doc_id", "kept", "outliers")) == [
        (None, False, ["word_length"]),
        *[(0, True, [])] * len(baseline_rows),
        (1, False, ["symbols"]),
        (2, True, []),
        (3, False, ["symbols"]),
        (4, False, ["word_length"]),
        (5, False, ["word_length"]),
        (6, True, []),
        (7, False, []),
    ]
    assert not re.search("Python|Arrow", get_physical_plan(flagged_df))


def make_text_stats(spark, groups):
    """Build metrics for 100-word texts from a mapping of ``(lang, source)`` to per-text symbol counts."""
    rows = [
        (*group, 400 + 7 * int(n) % 90, int(n))
        for group, symbol_counts in groups.items()
        for n in symbol_counts
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, source string, word_chars long, n_symbols long"
    )
    default_columns = {
        name: lit(100 * (name == "n_words"))
        for name in COUNT_COLUMNS
        if name not in counts_df.columns
    }
    return counts_df.withColumns({**default_columns, "base_failed": lit(False)})


def test_fences_match_exact_quartile_reference(spark):
    rng = np.random.default_rng(0)
    sizes = {
        ("en", "huge"): 20_000,
        ("en", "small"): 13,
        ("fr", "one"): 1,
        ("fr", None): 301,
    }
    groups = {
        group: rng.poisson(3 + 20 * n, size)
        for n, (group, size) in enumerate(sizes.items())
    }
    rows = as_dicts(metrics_df := make_text_stats(spark, groups))
    for actual in as_dicts(compute_outlier_fences(metrics_df)):
        for signal in QUALITY_SIGNALS[:2]:
            quartile = iqr = 0
            for depth in range(3):
                group_rows = [
                    row
                    for row in rows
                    if [row["lang"], row["source"]][:depth] == actual["group"][:depth]
                ]
                lower, upper = np.quantile(
                    [row[signal.part] / 100 for row in group_rows],
                    [0.25, 0.75],
                    method="inverted_cdf",
                )
                weight = 1 - 0.5 ** (len(group_rows) / 10) if depth else 1
                quartile += weight * (upper - quartile)
                iqr += weight**3 * (max(upper - lower, signal.least_range) - iqr)
            assert actual["fences"][signal.name]["high"] == pytest.approx(
                quartile + 6 * iqr, rel=0.02
            )


def test_fences_change_gradually_with_group_size(spark):
    groups = {
        ("en", "news"): [0] * 5000,
        **{("en", str(size)): [50] * size for size in range(1, 51)},
    }
    metrics_df = make_text_stats(spark, groups)
    upper_fences = {
        row["group"][1]: row["fences"]["symbols"]["high"]
        for row in as_dicts(compute_outlier_fences(metrics_df))
    }
    deltas = np.diff(
        [upper_fences["news"], *(upper_fences[str(size)] for size in range(1, 51))]
    )
    assert (
        (deltas > 0).all()
        and (np.diff(deltas) < 0).all()
        and deltas[0] < 0.1 * deltas.sum()
    )
    flags_df = (
        add_quality_flags(metrics_df)
        .where("source IN ('1', '49', '50')")
        .select("source", "kept")
        .distinct()
    )
    assert as_tuples(flags_df) == [("1", False), ("49", True), ("50", True)]


def test_two_outliers_in_small_group_do_not_mask_each_other(spark):
    metrics_df = make_text_stats(
        spark, {("en", "news"): [0] * 500, ("en", "tiny"): [0, 0, 0, 0, 50, 50]}
    )
    assert (
        as_tuples(
            add_quality_flags(metrics_df)
            .where("NOT kept")
            .select("source", "n_symbols")
        )
        == [("tiny", 50)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        as_tuples(
            add_quality_flags(add_text_metrics(spark.createDataFrame([], SCHEMA)))
        )
        == []
    )
