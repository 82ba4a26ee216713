"""Render each run's three loss charts as SVG on the executors, from the output of ``build_chart_marks``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
)

from spanloom.functions.basics import fill, formatted
from spanloom.operators.distribution import shuffle_join, join_lookup
from spanloom.operators.pages import CHART_HEIGHT, CHART_WIDTH, joined, scale_to_pixels
from spanloom.operators.runs import EVAL_BAR, EVAL_CURVE, LOWEST, TRAIN_BAR, TRAIN_CURVE
from spanloom.sources.workspace import materialize

CHECKPOINTS_PER_CHART = 14

_TITLES = {
    "training": "training loss by epoch",
    "validation": "validation loss by epoch",
    "checkpoints": "losses at each checkpoint's epoch",
}
_CHART_BY_SERIES = {
    TRAIN_CURVE: "training",
    LOWEST: "training",
    EVAL_CURVE: "validation",
    TRAIN_BAR: "checkpoints",
    EVAL_BAR: "checkpoints",
}
_TRAIN_COLOUR, _EVAL_COLOUR = "#0072B2", "#D55E00"
_BAR_WIDTH, _BAR_GAP = 14, 2

_SVG_TEMPLATE = (
    "<svg xmlns='http://www.w3.org/2000/svg' viewBox='-70 -50 660 300' font-family='sans-serif' font-size='12'"
    " fill='#555' role='img'><rect x='-70' y='-50' width='660' height='300' fill='#fff'/>"
    "<text y='-30' font-weight='bold'>Run ${run}: ${title}</text><path d='M0 0V220H560' fill='none' stroke='#ccc'/>"
    "<text x='-8' y='4' text-anchor='end'>${high}</text><text x='-8' y='224' text-anchor='end'>${low}</text>"
    "${marks}</svg>"
)
_CURVE_TEMPLATE = (
    "<text y='238'>${first}</text><text x='560' y='238' text-anchor='end'>${last}</text>"
    "<polyline points='${line}' style='fill:none;stroke-width:2;stroke:${colour}'/>${dots}"
)
_POINT_TEMPLATE = "<circle cx='%d' cy='%d' r='4' style='fill:%s'><title>step %d: %.4f</title></circle>"
_MIN_MARKER_TEMPLATE = (
    "<circle cx='%1$d' cy='%2$d' r='7' style='fill:none;stroke:#111;stroke-width:2'/>"
    "<text x='%1$d' y='%2$d' dy='-14' text-anchor='%3$s'>lowest: %4$.4f</text>"
)
_BAR_TEMPLATE = "<rect x='%d' y='%d' width='%d' height='%d' fill='%s'><title>step %d: %.4f</title></rect>"
_BAR_LABEL_TEMPLATE = "<text x='%2$d' y='238' text-anchor='middle'>%1$.2f</text>"
_LEGEND = (
    f"<rect x='390' y='-39' width='10' height='10' fill='{_TRAIN_COLOUR}'/><text x='405' y='-30'>training</text>"
    f"<rect x='475' y='-39' width='10' height='10' fill='{_EVAL_COLOUR}'/><text x='490' y='-30'>validation</text>"
)


def _looked_up(mapping: dict[str, str], key_col: str) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col(key_col)
    ]


def render_charts(marks_df: DataFrame) -> DataFrame:
    """Return one row per ``run_id``, ``chart`` and ``part``, with an ``svg`` that can be used standalone or inline.

    Each image collects a bounded number of rows. Curve points in the same pixel column are merged into one vertical
    line, and bar charts with many checkpoints are split into several parts that share a y-axis scale.
    """
    chart_key = struct("run_id", _looked_up(_CHART_BY_SERIES, "series").alias("chart"))
    marks_df = marks_df.withColumn("picture", chart_key)
    axes_df = marks_df.groupBy("picture").agg(
        F.min("x").alias("first"),
        F.max("x").alias("last"),
        least(F.min("loss"), lit(0.0)).alias("low"),
        greatest(F.max("loss"), lit(0.0)).alias("high"),
    )
    axes_df = materialize(axes_df)
    colour = when(col("series").isin(EVAL_CURVE, EVAL_BAR), _EVAL_COLOUR).otherwise(
        _TRAIN_COLOUR
    )
    scaled_df = join_lookup(marks_df, axes_df, "picture", salt_by="step").withColumns(
        {
            "across": scale_to_pixels("x", "first", "last", CHART_WIDTH),
            "down": _loss_to_y(col("loss")),
            "colour": colour,
        }
    )
    layers_df = (
        _render_curves(scaled_df)
        .union(_render_min_markers(scaled_df))
        .union(_render_bars(scaled_df))
        .toDF("picture", "part", "layer", "svg")
    )
    rendered_df = layers_df.groupBy("picture", "part").agg(
        joined("layer", col("svg")).alias("marks")
    )
    y_labels = {bound: format_string("%.4g", bound) for bound in ("low", "high")}
    title = _looked_up(_TITLES, "picture.chart")
    run_id = col("picture.run_id").cast("string")
    svg = fill(_SVG_TEMPLATE, run=run_id, title=title, marks="marks", **y_labels)
    return shuffle_join(rendered_df, axes_df, "picture").select(
        "picture.*", "part", svg.alias("svg")
    )


def _loss_to_y(loss: Column) -> Column:
    return CHART_HEIGHT - scale_to_pixels(loss, "low", "high", CHART_HEIGHT)


def _render_curves(scaled_df: DataFrame) -> DataFrame:
    group_cols = ["picture", "colour", "first", "last"]
    downsampled_df = (
        scaled_df.where(col("series").isin(TRAIN_CURVE, EVAL_CURVE))
        .groupBy(*group_cols, "across")
        .agg(
            F.min("down").alias("top"),
            F.max("down").alias("bottom"),
            F.min(struct("loss", "step")).alias("least"),
        )
    )
    line = joined(
        "across", format_string("%1$d,%2$d %1$d,%3$d", "across", "top", "bottom"), " "
    )
    dots = joined(
        "across",
        format_string(
            _POINT_TEMPLATE, "across", "bottom", "colour", "least.step", "least.loss"
        ),
    )
    x_labels = {bound: format_string("%.2f", bound) for bound in ("first", "last")}
    curves_df = downsampled_df.groupBy(*group_cols).agg(
        fill(_CURVE_TEMPLATE, line=line, dots=dots, colour="colour", **x_labels).alias(
            "svg"
        )
    )
    return curves_df.select("picture", lit(0), lit(0), "svg")


def _render_min_markers(scaled_df: DataFrame) -> DataFrame:
    anchor = when(col("across") > CHART_WIDTH // 2, "end").otherwise("start")
    marker = format_string(_MIN_MARKER_TEMPLATE, "across", "down", anchor, "loss")
    return scaled_df.where(col("series") == LOWEST).select(
        "picture", lit(0), lit(1), marker
    )


def _render_bars(scaled_df: DataFrame) -> DataFrame:
    is_eval = col("series") == EVAL_BAR
    baseline_y = _loss_to_y(lit(0.0))
    center_x = (
        (col("x") % CHECKPOINTS_PER_CHART + 0.5) * CHART_WIDTH / CHECKPOINTS_PER_CHART
    ).cast("int")
    left_x = center_x + when(is_eval, _BAR_GAP // 2).otherwise(
        -_BAR_WIDTH - _BAR_GAP // 2
    )
    size = lit(_BAR_WIDTH), F.abs(baseline_y - col("down"))
    bar = format_string(
        _BAR_TEMPLATE,
        left_x,
        least("down", baseline_y),
        *size,
        "colour",
        "step",
        "loss",
    )
    label = formatted(
        _BAR_LABEL_TEMPLATE, when(is_eval, col("epoch")), center_x, missing=""
    )
    parts_df = (
        scaled_df.where(col("series").isin(TRAIN_BAR, EVAL_BAR))
        .groupBy("picture", floor(col("x") / CHECKPOINTS_PER_CHART).alias("part"))
        .agg(concat(lit(_LEGEND), joined("x", concat(bar, label))).alias("svg"))
    )
    return parts_df.select("picture", "part", lit(0), "svg")
