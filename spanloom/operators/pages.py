"""Render HTML report sections on the executors, one per training run and one per answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    least,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from spanloom.functions.basics import (
    ColumnOrName,
    as_column,
    fill,
    formatted,
    fill_null_text,
)
from spanloom.functions.html import render_entity_mark, escape, highlight_entities
from spanloom.operators.answers import ANSWER_KEY
from spanloom.operators.distribution import shuffle_join, join_lookup
from spanloom.operators.entities import parse_entities
from spanloom.sources.workspace import materialize

# Shared page header. Uses the colour-blind-safe Okabe-Ito palette.
PAGE_HEAD = (
    "<!DOCTYPE html><meta charset='utf-8'><title>spanloom report</title><style>"
    "body{font:15px/1.7 sans-serif;max-width:680px;margin:auto;color:#111;background:#fff}"
    "section{border-bottom:1px solid #ddd}figure{margin:1em 0}p{white-space:pre-wrap}"
    "th{text-align:left;padding-right:2em}th,small,text{color:#555;fill:#555;font-weight:normal}text{font-size:12px}"
    "path{fill:none;stroke:#ccc}polyline{fill:none;stroke:var(--hue);stroke-width:2}circle{fill:var(--hue)}"
    "mark{background:#f2f2f0;border-bottom:3px solid var(--hue)}.type0{--hue:#999}"
    ".train,.type1{--hue:#0072B2}.validation,.type2{--hue:#D55E00}.type3{--hue:#009E73}"
    ".type4{--hue:#E69F00}.type5{--hue:#CC79A7}.type6{--hue:#56B4E9}</style>"
)

# Plot area size in pixels. The chart template adds the axes, labels and legend around it.
CHART_WIDTH, CHART_HEIGHT = 560, 220
_CHART_TEMPLATE = (
    "<figure><svg viewBox='-70 -10 650 255' role='img' aria-label='Loss by step'><path d='M0 0V220H560'/>"
    "<text x='-8' y='4' text-anchor='end'>${high}</text><text x='-8' y='224' text-anchor='end'>${low}</text>"
    "<text y='238'>step ${first}</text><text x='560' y='238' text-anchor='end'>step ${last}</text>${curves}</svg>"
    "<figcaption><mark class='train'>training loss</mark> <mark class='validation'>validation loss</mark>"
    "</figcaption></figure>"
)
_CURVE_TEMPLATE = "<g class='${curve}'><polyline points='${line}'/>${dots}</g>"
_POINT_TEMPLATE = "<circle cx='%d' cy='%d' r='4'><title>step %d: %.4f</title></circle>"
_RUN_TEMPLATE = (
    "<section><h2>Run ${run}</h2><table>${figures}</table>${chart}</section>"
)
_METRIC_ROW_TEMPLATE = "<tr><th>${name}</th><td>${value}</td></tr>"
_ANSWER_TEMPLATE = (
    "<section><h3>${model}, sample ${sample}</h3><p class='passage'>${passage}</p>"
    "<p class='answer'><small>${answer}</small></p><ul>${entities}</ul></section>"
)
_ENTITY_ITEM_TEMPLATE = "<li><small>${type}</small> ${mark}</li>"


def scale_to_pixels(
    value: ColumnOrName, min_col: str, max_col: str, size: int
) -> Column:
    """Scale a value to an axis of ``size`` pixels, using the midpoint if the axis range is zero."""
    fraction = try_divide(
        as_column(value).cast("double") - col(min_col),
        col(max_col).cast("double") - col(min_col),
    )
    return coalesce(F.round(fraction * size).try_cast("int"), lit(size // 2))


def joined(order_by: str, text: Column, separator: str = "") -> Column:
    """Return an aggregate expression that concatenates a group's strings, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("text"))))["text"],
        separator,
    )


def render_loss_charts(points: DataFrame) -> DataFrame:
    """Render each run's ``curve_points`` as an SVG ``chart``.

    Points are downsampled to the minimum and maximum loss per pixel column. This draws the same line, and each curve
    collects at most one row per pixel column regardless of run length.
    """
    axis_bounds = materialize(
        points.groupBy("run_id").agg(
            F.min("step").alias("first"),
            F.max("step").alias("last"),
            least(F.min("loss"), lit(0.0)).alias("low"),
            F.max("loss").alias("high"),
        )
    )
    y = CHART_HEIGHT - scale_to_pixels("loss", "low", "high", CHART_HEIGHT)
    downsampled = (
        join_lookup(points, axis_bounds, "run_id", salt_by="step")
        .groupBy(
            "run_id",
            "curve",
            scale_to_pixels("step", "first", "last", CHART_WIDTH).alias("x"),
        )
        .agg(
            F.min(y).alias("top"),
            F.max(y).alias("bottom"),
            F.min(struct("loss", "step")).alias("lowest"),
        )
    )
    line = joined("x", format_string("%d,%d %d,%d", "x", "top", "x", "bottom"), " ")
    dots = joined(
        "x", format_string(_POINT_TEMPLATE, "x", "bottom", "lowest.step", "lowest.loss")
    )
    curves = (
        downsampled.groupBy("run_id", "curve")
        .agg(fill(_CURVE_TEMPLATE, curve="curve", line=line, dots=dots).alias("svg"))
        .groupBy("run_id")
        .agg(joined("curve", col("svg")).alias("curves"))
    )
    labels = {bound: format_string("%d", bound) for bound in ("first", "last")}
    labels |= {bound: format_string("%.4g", bound) for bound in ("low", "high")}
    return shuffle_join(curves, axis_bounds, "run_id").select(
        "run_id", fill(_CHART_TEMPLATE, curves="curves", **labels).alias("chart")
    )


def render_run_sections(summaries: DataFrame, charts: DataFrame) -> DataFrame:
    """Render one ``html`` section per run from the results of ``run_summaries`` and ``render_loss_charts``."""
    metrics = {
        "Steps": formatted("%,d", "total_steps"),
        "Training time": formatted("%.1f minutes", col("training_seconds") / 60),
        "Initial loss": formatted("%.4f", "initial_loss"),
        "Final loss": formatted("%.4f", "final_loss"),
        "Loss reduction": formatted("%.1f%%", "reduction_pct"),
        "Lowest loss": formatted("%.4f at step %,d", "min_loss", "min_loss_step"),
        "Evaluations": formatted("%,d", "n_evals"),
    }
    metric_rows = concat(
        *(
            fill(_METRIC_ROW_TEMPLATE, name=lit(name), value=value)
            for name, value in metrics.items()
        )
    )
    section = fill(
        _RUN_TEMPLATE,
        run=col("run_id").cast("string"),
        figures=metric_rows,
        chart=fill_null_text("chart", ""),
    )
    return shuffle_join(summaries, charts, "run_id", "left").select(
        "run_id", section.alias("html")
    )


def render_answer_sections(
    answers: DataFrame, text_col: str = "text", answer_col: str = "predicted"
) -> DataFrame:
    """Render one ``html`` section per answer: the passage with entities highlighted, the answer, and an entity list."""
    list_items = transform(
        "entities",
        lambda x: fill(
            _ENTITY_ITEM_TEMPLATE, type=escape(x["type"]), mark=render_entity_mark(x)
        ),
    )
    section = fill(
        _ANSWER_TEMPLATE,
        model=escape("model"),
        sample=col("sample_id").cast("string"),
        passage=highlight_entities(text_col, "entities"),
        answer=escape(answer_col),
        entities=array_join(list_items, ""),
    )
    return parse_entities(answers, answer_col).select(
        *ANSWER_KEY, section.alias("html")
    )
