"""Text quality filters with thresholds adapted to each language and source, using only built-in Spark functions.

Each signal has outlier fences set a multiple of the interquartile range (IQR) beyond its group's quartiles. Unlike a
percentile cutoff, this removes nothing from a clean source. Quartiles are estimated with Greenwald-Khanna sketches,
built per task and merged in the shuffle, so even a very large source costs no more than its scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spanloom.functions.basics import bind_once, ratio
from spanloom.llm.tables import (
    cpu_bound_partition_count,
    broadcast_join_if_small,
    row_key,
    settle,
    unique_column_name,
    sanitize_text,
)
from spanloom.operators.distribution import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
FENCE_IQR_MULTIPLIER = 6.0
GROUP_COLUMNS = ("lang", "source")
SHRINKAGE_ROWS = 10
SKETCH_ACCURACY = 1000

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns. Its IQR is floored at ``least_range``, since most signals are often 0."""

    name: str
    part: str
    whole: str
    least_range: float
    two_sided: bool = False

    def value(self) -> Column:
        return ratio(self.part, self.whole)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.3, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.02),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.08),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.05),
    QualitySignal("echoed_words", "n_echo_words", "n_words", 0.04),
)


def add_text_metrics(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and ``base_failed``, which flags texts with under 20 words or over 30% repeated words.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` the non-blank lines, ``n_dup_lines`` those that duplicate an earlier line,
    ``n_repeat_words`` the words covered by an 8-gram that occurs more than once, and ``n_echo_words`` the words equal
    to the previous word. A null text is treated as empty and therefore fails. Long texts are not truncated, and empty
    input returns an empty result. Other columns are preserved unless their names collide with the new ones.
    """

    def compute_counts(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
        return bind_once(
            lines,
            lambda lines: bind_once(words, lambda words: _counts(text, lines, words)),
        )

    # Emit the counts from a generator so that they are evaluated once, regardless of later filters and projections.
    counts_col = unique_column_name(docs, "counts")
    metrics = docs.withColumn(
        counts_col,
        explode_outer(transform(array(sanitize_text(column)), compute_counts)),
    )
    metrics = metrics.withColumns(
        {name: col(counts_col)[name].cast("long") for name in COUNT_COLUMNS}
    ).drop(counts_col)
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _counts(text: Column, lines: Column, words: Column) -> Column:
    consecutive_repeats = F.filter(
        words, lambda word, index: word == get(words, index - 1)
    )
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        when(size(words) > REPEAT_WINDOW, _count_repeated_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
        size(consecutive_repeats).alias("n_echo_words"),
    )


def _sliding_windows(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each 8-gram into one value by repeated doubling.

    Slicing inside a lambda instead would copy the whole text for every element.
    """

    def double_ngrams(ngrams: Column, width: int) -> Column:
        return bind_once(
            ngrams,
            lambda ngrams: zip_with(
                ngrams, F.slice(ngrams, width + 1, size(ngrams)), combine
            ),
        )

    return F.slice(
        reduce(double_ngrams, (1, 2, 4), words), 1, size(words) - REPEAT_WINDOW + 1
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate 8-grams. Most texts have none, which a hash check shows without sorting."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    ngram_hashes = _sliding_windows(words, lambda left, right: xxhash64(left, right))
    ngrams = _sliding_windows(words, lambda left, right: concat_ws(" ", left, right))
    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    exact_count = bind_once(
        bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
        count_covered_words,
    )
    return when(
        size(array_distinct(ngram_hashes)) > size(words) - REPEAT_WINDOW, 0
    ).otherwise(exact_count)


def _group_key(by: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in by))


def compute_outlier_fences(
    metrics: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    ranges: float = FENCE_IQR_MULTIPLIER,
    shrinkage_rows: float = SHRINKAGE_ROWS,
) -> DataFrame:
    """Return one row per ``group`` (an array of the ``by`` values) with ``low`` and ``high`` ``fences`` per signal.

    Quartiles are computed over all rows that pass the base rules. Estimates from small groups are unreliable, so each
    group's fences are shrunk toward those of its parent: by default the language, then the whole corpus. The parent's
    weight halves with every ``shrinkage_rows`` rows in the group. The group's own spread gets only the cube of the
    group's weight; otherwise two bad rows out of six would widen the fences enough to pass. Null is treated as an
    ordinary group value.
    """
    passing = metrics.where(~col("base_failed")).select(
        _group_key(by).alias("group"),
        *(signal.value().alias(signal.name) for signal in QUALITY_SIGNALS),
    )
    scopes = explode(
        array(*(F.slice("group", 1, depth) for depth in range(len(by) + 1)))
    ).alias("scope")

    def quartile_stats(signal: QualitySignal) -> Column:
        quartiles = percentile_approx(signal.name, [0.25, 0.75], SKETCH_ACCURACY)
        margin = (
            ranges * greatest(quartiles[1] - quartiles[0], lit(signal.least_range))
        ).alias("margin")
        return struct(
            quartiles[0].alias("lower"), quartiles[1].alias("upper"), margin
        ).alias(signal.name)

    def shrink_to_parent(parent: Column, child: Column) -> Column:
        child_weight = 1 - F.pow(0.5, child["n_rows"] / shrinkage_rows)

        def interpolate(signal: QualitySignal) -> Column:
            start = parent[signal.name]
            end = child["extents"][signal.name]
            weights = {
                "lower": child_weight,
                "upper": child_weight,
                "margin": child_weight**3,
            }
            return struct(
                *(
                    (start[key] + weight * (end[key] - start[key])).alias(key)
                    for key, weight in weights.items()
                )
            )

        return struct(
            *(interpolate(signal).alias(signal.name) for signal in QUALITY_SIGNALS)
        )

    def build_fence(signal: QualitySignal) -> Column:
        stats = col("extents")[signal.name]
        low = stats["lower"] - stats["margin"] if signal.two_sided else lit(0.0)
        return struct(
            low.alias("low"), (stats["upper"] + stats["margin"]).alias("high")
        ).alias(signal.name)

    # Coalesce to one sketch per shuffle partition rather than per file, to bound the merge work for the global scope.
    by_scope = (
        passing.coalesce(cpu_bound_partition_count(passing))
        .select("*", scopes)
        .groupBy("scope")
    )
    scope_stats = settle(
        by_scope.agg(
            count("*").alias("n_rows"),
            struct(*map(quartile_stats, QUALITY_SIGNALS)).alias("extents"),
        )
    )
    groups = scope_stats.where(size("scope") == len(by)).select(
        col("scope").alias("group")
    )
    levels = sort_array(
        collect_list(struct(size("scope").alias("depth"), "n_rows", "extents"))
    ).alias("levels")
    group_levels = (
        join_lookup(groups.select("group", scopes), scope_stats, "scope", "group")
        .groupBy("group")
        .agg(levels)
    )
    smoothed = group_levels.withColumn(
        "extents", aggregate("levels", col("levels")[0]["extents"], shrink_to_parent)
    )
    return settle(
        smoothed.select(
            "group", struct(*map(build_fence, QUALITY_SIGNALS)).alias("fences")
        )
    )


def add_quality_flags(
    metrics: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    ranges: float = FENCE_IQR_MULTIPLIER,
    shrinkage_rows: float = SHRINKAGE_ROWS,
) -> DataFrame:
    """Add ``outliers`` (the signals outside the group's fences) and ``kept`` to the output of ``add_text_metrics``.

    A row is kept if it passes the base rules and has no outliers; fences are inclusive. Duplicate rows all count
    toward the statistics. Empty input returns an empty result. The input is materialized once, so drop any columns
    you don't need first.
    """
    metrics, group_col, fences_col = (
        settle(metrics),
        unique_column_name(metrics, "group"),
        unique_column_name(metrics, "fences"),
    )
    fences = compute_outlier_fences(metrics, by, ranges, shrinkage_rows).toDF(
        group_col, fences_col
    )
    joined = join_lookup(
        metrics.withColumn(group_col, _group_key(by)),
        fences,
        group_col,
        "word_chars",
        "left",
    )

    def name_if_outlier(signal: QualitySignal) -> Column:
        fence = col(fences_col)[signal.name]
        return when(~signal.value().between(fence["low"], fence["high"]), signal.name)

    flagged = joined.withColumn(
        "outliers", array_compact(array(*map(name_if_outlier, QUALITY_SIGNALS)))
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    ).drop(group_col, fences_col)


def drop_low_quality(
    docs: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    ranges: float = FENCE_IQR_MULTIPLIER,
    shrinkage_rows: float = SHRINKAGE_ROWS,
) -> DataFrame:
    """Return the documents that ``add_quality_flags`` marks as kept, with all their columns.

    Requires ``doc_id`` and ``text`` columns. The text is never materialized.
    """
    key_col = unique_column_name(docs, "row")
    keyed = docs.withColumn(
        key_col, struct(row_key().alias("row"), _group_key(by).alias("group"))
    )
    flagged = add_quality_flags(
        add_text_metrics(keyed.select(key_col, "text", *by)).drop("text"),
        by,
        ranges,
        shrinkage_rows,
    )
    return broadcast_join_if_small(
        keyed,
        settle(flagged.where(~col("kept")).select(key_col).distinct()),
        key_col,
        "anti",
    ).drop(key_col)
