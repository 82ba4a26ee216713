"""Tests for entity markup parsing and statistics. The texts are synthetic, and many are deliberately malformed."""

import sys

import pytest
from pyspark.sql.functions import col, floor, lit, when

from spanloom.formats import WHITE_SPACE
from spanloom.functions.markup import (
    classify_answer_format,
    mentions,
    extract_type_labels,
)
from spanloom.operators import entities
from tests.helpers import as_dicts, as_tuples, evaluate

# Each case is (text, expected type labels, expected mentions).
CASES = [
    ("{{time:12:30}}", ["time"], [("time", "12:30")]),
    ("{{foo}} x {{time:1}}", ["foo}} x {{time"], [("time", "1")]),
    ("{{{a:b}}", ["{a"], [("a", "b")]),
    ("{{a:x {{b:y}} z}}", ["a", "b"], [("b", "y")]),
    ("{{a:cut", ["a"], []),
    ("{{a:}}", ["a"], [("a", "")]),
    ("{{ a\n:\x1cb c\xa0}}", [" a\n"], [("a", "b c")]),
    ("{{时间：今天}}", [], []),
    ("{time:1}", [], []),
    (None, [], []),
]


def test_label_parsing_is_lenient_and_mention_parsing_is_strict(spark):
    texts, expected_labels, expected_mentions = zip(*CASES)
    assert evaluate(spark, extract_type_labels("text"), "text string", *texts) == list(
        expected_labels
    )
    parsed = evaluate(spark, mentions("text"), "text string", *texts)
    assert [
        [(m["type"], m["entity"]) for m in row_mentions] for row_mentions in parsed
    ] == list(expected_mentions)


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_answer_is_classified_by_first_matching_format(spark):
    expected_formats = {
        None: "failed",
        " \x1f": "blank",
        "{a:b} {{c:d}}": "marks",
        "{a: b}": "single_braces",
        "{{a：b}}": "broken",
        "a:b": "plain",
    }
    assert evaluate(
        spark, classify_answer_format("text"), "text string", *expected_formats
    ) == list(expected_formats.values())


def test_locates_entities_in_passage_when_answer_is_paraphrased(spark):
    passage = "😀 In 2031, Ada Voss met Ada Voss."
    answer = "{{person_name:Ada Voss}} met {{person_name:Ada Voss}} in {{location:Tarn}}, {{time:2031}}"
    mentions_df = entities.explode_mentions(
        spark.createDataFrame([(passage, answer)], "text string, output string")
    )
    located_df = entities.locate_entities(mentions_df).select(
        "pos", "start", "rel_start"
    )
    assert as_tuples(located_df) == [(0, 11, 11 / 33), (1, 11, 11 / 33), (3, 5, 5 / 33)]


def test_top_entity_types_breaks_ties_by_first_occurrence_and_samples_by_row(spark):
    df = spark.createDataFrame(
        [(3, "{{m:{{m:{{m:"), (1, "{{z:{{y:"), (2, "{{a:")], "id long, output string"
    )
    assert as_tuples(entities.top_entity_types(df, ["id"], sample=2)) == [
        (1, "z", 1),
        (2, "y", 1),
        (3, "a", 1),
    ]
    assert as_tuples(entities.top_entity_types(df, ["id"], sample=None, k=2)) == [
        (1, "m", 3),
        (2, "z", 1),
    ]


def test_sketches_stay_within_error_bounds_when_capacity_is_exceeded(spark):
    # Per 2,000 mentions, one entity occurs 600 times, three occur twice, one occurs once, and the rest never repeat.
    slot = col("id") % 2000
    entity = (
        when(slot < 600, -1).when(slot < 607, -floor(slot / 2)).otherwise(col("id"))
    )
    mentions_df = spark.range(0, 600_000, 1, 5).select(
        lit("time").alias("type"), entity.cast("string").alias("entity")
    )

    estimates = {
        row["entity"]: row["n_estimate"]
        for row in as_dicts(entities.approx_frequent_entities(mentions_df))
    }
    estimates.pop("-303", None)
    assert estimates == pytest.approx(
        {"-1": 180_000, "-300": 600, "-301": 600, "-302": 600}, abs=300
    )
    assert entities.approx_distinct_entities(
        mentions_df, ["type"]
    ).first().n_distinct == pytest.approx(417_905, rel=0.05)
