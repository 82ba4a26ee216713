"""Tests for the HTML reports. Passages and answers are synthetic, and some contain XSS payloads."""

from datetime import datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when

from spanloom.functions.html import highlight_entities
from spanloom.functions.markup import mentions
from spanloom.operators.pages import CHART_WIDTH, PAGE_HEAD, render_loss_charts
from spanloom.plans.evaluation import recognition_pages
from spanloom.plans.runs import training_charts
from tests.helpers import evaluate, write_tables


def test_highlights_leftmost_longest_of_overlapping_entities(spark):
    answer = "{{time:乙丙}}{{location:甲}}{{person_name:甲乙}}{{odd:丁}}{{time:absent}}{{time:}}"
    rows = [("😀甲乙丙丁 & 甲乙", answer), (None, answer), ("甲", None)]
    assert evaluate(
        spark,
        highlight_entities("text", mentions("answer")),
        "text string, answer string",
        *rows,
    ) == [
        "😀<mark class='type2' title='person_name'>甲乙</mark>丙<mark class='type0' title='odd'>丁</mark> &amp; 甲乙",
        "",
        "甲",
    ]


def test_loss_chart_downsamples_long_run_and_preserves_spike(spark):
    loss = when(col("id") == 123_457, 9.0).otherwise(1.0)
    points_df = spark.range(200_000).select(
        lit(1).alias("run_id"), lit("train").alias("curve"), "id", loss
    )
    chart = ElementTree.fromstring(
        render_loss_charts(points_df.toDF("run_id", "curve", "step", "loss"))
        .first()
        .chart
    )
    line_points = chart.find("svg/g/polyline").get("points").split()
    assert len(line_points) == 2 * (CHART_WIDTH + 1)
    assert [point for point in line_points if point.endswith(",0")] == [
        f"{round(CHART_WIDTH * 123_457 / 199_999)},0"
    ]


def test_training_charts_mark_min_loss_and_label_every_checkpoint(spark, tmp_path):
    base_row = {"run_id": 7, "eval_loss": 2.0, "logged_at": datetime(2026, 1, 1)}
    log_rows = [
        {
            **base_row,
            "step": n,
            "epoch": n / 4 if n else None,
            "train_loss": 1 + abs(n - 9) / 3,
        }
        for n in range(20)
    ]
    training_charts(
        spark, write_tables(tmp_path, {"loss_logs": log_rows}), tmp_path / "out"
    )
    chart_rows = pq.read_table(tmp_path / "out/pictures").to_pylist()
    charts = {
        (row["chart"], row["part"]): ElementTree.fromstring(row["svg"])
        for row in chart_rows
    }

    def get_texts(tag, *keys):
        return [
            element.text
            for key in keys
            for element in charts[key].findall(f".//{{*}}{tag}")
        ]

    bar_chart_keys = [("checkpoints", 0), ("checkpoints", 1)]
    assert charts.keys() == {("training", 0), ("validation", 0), *bar_chart_keys}
    assert "lowest: 1.0000" in get_texts("text", ("training", 0))
    assert (
        len(get_texts("title", ("validation", 0))) == 19
        and len(get_texts("title", *bar_chart_keys)) == 40
    )
    assert {f"{n / 4:.2f}" for n in range(1, 20)} < set(
        get_texts("text", *bar_chart_keys)
    )
    assert (
        sum(
            page.read_text().count("<svg")
            for page in (tmp_path / "out/pages").glob("*.htm")
        )
        == 4
    )


def test_recognition_pages_writes_html_files_with_escaped_text(spark, tmp_path):
    xss_payload = '<script>alert("1")</script>\t\'\\\r\n'
    prediction = {
        "model": xss_payload,
        "predicted": "{{' onclick='x:<script>}}",
        "predicted_at": datetime(2026, 1, 1),
    }
    tables = {
        "eval_samples": [{"sample_id": n, "text": xss_payload} for n in range(5)],
        "predictions": [
            {"prediction_id": n, "sample_id": n, **prediction} for n in range(5)
        ],
    }
    sections_df = recognition_pages(
        spark, write_tables(tmp_path, tables), tmp_path, per_page=2
    )
    pages = [
        page.read_text("utf-8").splitlines()
        for page in (tmp_path / "pages").glob("*.htm")
    ]
    assert all(page[0] == PAGE_HEAD and len(page) <= 3 for page in pages)
    written_sections = sorted(line for page in pages for line in page[1:])
    assert (
        written_sections == sorted(row.html for row in sections_df.collect())
        and len(written_sections) == 5
    )
    elements = [
        element
        for line in written_sections
        for element in ElementTree.fromstring(line).iter()
    ]
    assert {element.tag for element in elements} == {
        "section",
        "h3",
        "p",
        "mark",
        "small",
        "ul",
        "li",
    }
    assert {name for element in elements for name in element.attrib} == {
        "class",
        "title",
    }
