"""Tests for the trained models, using small synthetic passages."""

import tracemalloc
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from spanloom.models.lexicon import tag_with_lexicon
from spanloom.models.tagger import load_tagger, slot_occupancy, train_tagger
from spanloom.models.text_arrays import LongestMatcher, SortedMatcher, to_code_points
from spanloom.plans import steps, training
from tests.helpers import as_tuples, corpus_row, write_tables


@pytest.mark.parametrize(
    "session", ["spark", "unfriendly_spark"], ids=["broadcast", "joined"]
)
def test_lexicon_scan_resumes_after_longest_match(request, session):
    spark = request.getfixturevalue(session)
    words = ("ab", "abc", "abcde", "cd", "😀d")
    lexicon_df = spark.createDataFrame(
        [(word, "t") for word in words], "entity string, type string"
    )
    passages_df = spark.createDataFrame(
        [(1, "😀dabcdab"), (2, None), (3, "a")], "sample_id long, text string"
    )
    assert as_tuples(tag_with_lexicon(passages_df, lexicon_df)) == [
        (1, 0, "t", "😀d"),
        (1, 2, "t", "abc"),
        (1, 6, "t", "ab"),
    ]


def test_join_based_lexicon_scan_handles_very_long_passage(unfriendly_spark):
    lexicon_df = unfriendly_spark.createDataFrame(
        [("aa", "t"), ("aaa", "t")], "entity string, type string"
    )
    passages_df = unfriendly_spark.createDataFrame(
        [(1, "a" * 150_002)], "sample_id long, text string"
    )
    matches = as_tuples(
        tag_with_lexicon(passages_df, lexicon_df).select("start", "entity")
    )
    assert matches == [
        *((start, "aaa") for start in range(0, 150_000, 3)),
        (150_000, "aa"),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("ab\0\uffff\U0010ffff", max_size=4)),
    st.lists(st.text("ab\0\U0010ffff"), min_size=1),
)
def test_sorted_matcher_segments_text_like_trie_matcher(suffixes, texts):
    words = sorted({prefix + suffix for prefix in ("", "aba") for suffix in suffixes})
    code_points, _ = to_code_points([*texts, *words, "".join(words)])
    actual = SortedMatcher(pa.array(words, pa.string()).sort()).segment(code_points)
    assert [part.tolist() for part in actual] == [
        part.tolist() for part in LongestMatcher(words).segment(code_points)
    ]


@pytest.mark.parametrize("job", [training.lexicon_baseline, steps.score_samples])
def test_lexicon_load_uses_bounded_memory_per_character(
    spark, tmp_path, monkeypatch, job
):
    captured_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or arrow_udf(func, return_type),
    )
    rows = [corpus_row(n, output="{{t:%d Long Street}}" % n) for n in range(50_000)]
    job(
        spark,
        write_tables(
            tmp_path, {"corpus_rows": rows, "eval_samples": [{"sample_id": 1}]}
        ),
    )
    tracemalloc.start()
    try:
        matches, (_, peak_bytes) = (
            captured_funcs[0](pa.array(["at 49999 Long Street"])),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert matches.to_pylist() == [
        [{"start": 3, "type": "t", "entity": "49999 Long Street"}]
    ]
    # Unpickling briefly holds two copies of the arrays in memory.
    assert peak_bytes < 12 * 50_000 * len("49999 Long Street")


@pytest.fixture(scope="module")
def labelled(spark):
    names = ["".join(chars) for chars in product("甲乙丙丁", repeat=2)]
    annotated_outputs = [
        "请问{{person_name:%s}}先生住在{{location:%s}}附近吗" % pair
        for pair in product(names, repeat=2)
    ]
    invalid_outputs = [None, "", "{{time:}}", "{{odd:x}}"]
    return spark.createDataFrame(
        [(output,) for output in annotated_outputs + invalid_outputs], "output string"
    )


def test_tagger_detects_unseen_entities_from_context_in_long_text(spark, labelled):
    sentence = "请问戊己先生住在庚辛附近吗"
    passages_df = spark.createDataFrame(
        [(sentence * 2000,), (None,), ("",)], "text string"
    )
    tag = load_tagger(train_tagger(labelled))
    assert as_tuples(passages_df.select(inline(tag("text")))) == [
        (n * len(sentence) + start, entity_type, entity)
        for n in range(2000)
        for start, entity_type, entity in [
            (2, "person_name", "戊己"),
            (8, "location", "庚辛"),
        ]
    ]


def test_tagger_does_not_depend_on_partitioning(labelled):
    assert as_tuples(train_tagger(labelled.coalesce(1))) == as_tuples(
        train_tagger(labelled.repartition(5))
    )


def test_tagger_stores_slot_count_with_model(spark, labelled):
    small_model, large_model = (
        train_tagger(labelled, slot_bits=bits) for bits in (2, 14)
    )
    assert slot_occupancy(small_model) == 1 and slot_occupancy(large_model) < 0.1
    passage_df = spark.createDataFrame([("请问甲乙先生住在丙丁附近吗",)], "text string")
    assert [
        row[2]
        for row in as_tuples(
            passage_df.select(inline(load_tagger(large_model)("text")))
        )
    ] == ["甲乙", "丙丁"]


def test_tagger_reports_validation_scores(spark, folders, tmp_path):
    training.train_entity_tagger(spark, folders["small"], tmp_path)
    [scores] = pq.read_table(tmp_path / "validation_scores").to_pylist()
    assert (
        scores["n_samples"] > 0
        and scores["micro_f1"] > 0.65
        and 0 < scores["slot_occupancy"] < 0.5
    )


def test_classifier_saves_best_epoch_instead_of_last(spark, tmp_path):
    rows = [
        corpus_row(1, output="{{time:a}}"),
        corpus_row(2, output="{{location:a}}", split="validation"),
    ]
    losses_df = training.type_classifier_epochs(
        spark, write_tables(tmp_path, {"corpus_rows": rows}), tmp_path, epochs=2
    )
    eval_losses = [loss for _, _, loss in as_tuples(losses_df)]
    assert eval_losses == sorted(set(eval_losses))
    assert as_tuples(pq.read_table(tmp_path / "model")) == [("a", [0.0] * 6)]
