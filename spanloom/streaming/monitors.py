"""Streaming metrics. Each monitor updates an output table after every micro-batch; ``published`` reads it.

History is held in disk-backed ``keyed`` state, so late rows are never dropped. A batch looks up only its own keys,
however sparse they are, and writes only the rows that it changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    shiftright,
    struct,
    timestamp_add,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from spanloom.formats import EOS_ID, ENTITY_TASK
from spanloom.functions.basics import finite_or_null
from spanloom.functions.completions import CUT, FAILED, new_ids, outcome
from spanloom.functions.markup import has_annotations, marks, mentions
from spanloom.functions.records import is_task
from spanloom.functions.scores import f1
from spanloom.operators.distribution import salted_join
from spanloom.operators.scoring import MATCH_COUNTS, with_matches
from spanloom.sources import storage
from spanloom.sources.files import write_corpus
from spanloom.sources.versioned import Resolver, VersionedTable
from spanloom.streaming.folders import start, read_parquet_stream
from spanloom.streaming.keyed import (
    Page,
    deduplicate_stream,
    state_on_disk,
    track_latest,
)

# Column order of a published row: key columns, the ID of the batch that wrote it, then metric columns.
_BATCH, _STRETCH = "_batch", "_stretch"
# A state page holds 8 consecutive run IDs over 4,096 steps, or 32 consecutive sample IDs.
_RUN_BITS, _STEP_BITS, _SAMPLE_BITS = 3, 12, 5
_RUN_STATE_SCHEMA = "last_step long, last_train_loss double, best_step long, best_eval_loss double, evals_since_best long"


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return a monitor's metrics as of its last completed batch. Safe to call while the monitor is running."""
    df = VersionedTable(
        spark, storage.join(out_dir, "published"), _latest_per_key
    ).read()
    return _aggregate_run_segments(df) if _STRETCH in df.columns else df.drop(_BATCH)


def _key_columns(columns: Sequence[str]) -> Sequence[str]:
    return columns[: columns.index(_BATCH)]


def _latest_per_key(versions: DataFrame) -> DataFrame:
    key_cols = _key_columns(versions.columns)
    latest = max_by(struct(*versions.columns[len(key_cols) :]), _BATCH)
    return (
        versions.groupBy(*key_cols)
        .agg(latest.alias("newest"))
        .select(*key_cols, "newest.*")
    )


def _table(
    template_df: DataFrame,
    out_dir: str,
    name: str,
    resolver: Resolver | None,
    sort_by: str | None,
) -> VersionedTable:
    path = storage.join(out_dir, name)
    return VersionedTable.create_if_absent(
        template_df.sparkSession, path, template_df.schema, resolver, sort_by
    )


def _summary_table(
    template_df: DataFrame, out_dir: str, key_cols: Sequence[str]
) -> VersionedTable:
    """Open or create the published table, sorted by its last key column."""
    metric_cols = [name for name in template_df.columns if name not in key_cols]
    return _table(
        _with_batch_id(template_df, 0).select(*key_cols, _BATCH, *metric_cols),
        out_dir,
        "published",
        _latest_per_key,
        key_cols[-1],
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH, lit(batch_id).cast("long"))


def _epoch_seconds(time_col: str) -> Column:
    """Return exact seconds since the epoch. Subtracting the epoch avoids depending on the session time zone."""
    return (col(time_col) - _epoch()).cast("decimal(24,6)")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _epoch_microseconds(time_col: str) -> Column:
    return (_epoch_seconds(time_col) * 10**6).cast("long").alias(time_col)


def _apply_increments(stored: DataFrame, deltas: DataFrame, batch_id: int) -> DataFrame:
    """Return updated totals for the keys in ``deltas``, skipping rows that this batch wrote before a restart."""
    key_cols = _key_columns(stored.columns)
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in key_cols]
    needs_update = bool_or(col(_BATCH).isNull()) & ~F.max(_BATCH).eqNullSafe(batch_id)
    totals = (
        stored.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(needs_update.alias("is_due"), *sums)
    )
    return _with_batch_id(totals.where("is_due"), batch_id)


def _start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, as a batch may be replayed after a failure."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    with state_on_disk(df.sparkSession):
        return start(writer, storage.join(out_dir, "checkpoint"), every)


def _start_upsert_stream(
    df: DataFrame,
    output_mode: str,
    key_cols: Sequence[str],
    out_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that upserts each row into the published table by key."""
    table = _summary_table(df, out_dir, key_cols)
    return _start_foreach_batch(
        df,
        output_mode,
        lambda batch_df, batch_id: table.update(_with_batch_id(batch_df, batch_id)),
        out_dir,
        every,
    )


def profile_sources(
    shards: DataFrame, out_dir: str, task: str = ENTITY_TASK, every: str | None = None
) -> StreamingQuery:
    """Count rows, task rows, annotated task rows and their mentions per source. The state is one row per source."""
    is_task_row = is_task(task)
    counts = shards.groupBy(col("other").alias("source")).agg(
        count("*").alias("n_rows"),
        count_if(is_task_row).alias("n_task_rows"),
        count_if(is_task_row & has_annotations("output")).alias("n_marked"),
        F.sum(when(is_task_row, array_size(marks("output"))).otherwise(0)).alias(
            "n_mentions"
        ),
    )
    table = _table(counts, out_dir, "published", None, None)
    return _start_foreach_batch(
        counts,
        "complete",
        lambda batch_df, _: table.overwrite(batch_df),
        out_dir,
        every,
    )


def _merge_run_summaries(earlier: dict, later: dict) -> dict:
    """Merge the summaries of two consecutive parts of a run."""
    merged = later | {"n_evals": earlier["n_evals"] + later["n_evals"]}
    if earlier["n_evals"] and not (
        later["n_evals"] and later["best_eval_loss"] < earlier["best_eval_loss"]
    ):
        merged |= {name: earlier[name] for name in ("best_step", "best_eval_loss")}
        merged["evals_since_best"] = earlier["evals_since_best"] + later["n_evals"]
    return merged


def _summarize_changed_runs(before: Page, after: Page) -> Iterator[dict]:
    """For each run with a new or changed log entry, summarize all of its entries in the state page."""
    changed_runs = {
        run for (run, step), row in after.items() if before.get((run, step)) != row
    }
    entries_by_run = defaultdict(list)
    for run, step in sorted(key for key in after if key[0] in changed_runs):
        entries_by_run[run].append(after[run, step])
    return (
        reduce(_merge_run_summaries, entries) for entries in entries_by_run.values()
    )


def _aggregate_run_segments(segments: DataFrame) -> DataFrame:
    """Aggregate per-segment summaries into one row per run."""
    eval_summary = when(
        col("n_evals") > 0, struct("best_eval_loss", "best_step", "evals_since_best")
    )
    last = F.max(struct("last_step", "last_train_loss")).alias("last")
    best = F.min(eval_summary).alias("best")
    joined = salted_join(
        segments, segments.groupBy("run_id").agg(last, best), "run_id", _STRETCH
    )
    later_segment_evals = F.sum(
        when(col("best_step") > col("best.best_step"), col("n_evals"))
    ).alias("in_later")
    evals_since_best = (
        zeroifnull("best.evals_since_best") + zeroifnull("in_later")
    ).alias("evals_since_best")
    runs = joined.groupBy("run_id", "last", "best").agg(later_segment_evals)
    return runs.select(
        "run_id", "last.*", "best.best_step", "best.best_eval_loss", evals_since_best
    )


def monitor_losses(
    logs: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track each run's latest loss, best evaluation and number of evaluations since the best.

    A re-logged step may overwrite a run's best loss, so log entries are kept in state, in segments of steps. The
    stored table has one summary per run and segment (most runs have a single segment), and ``published`` aggregates
    them. A batch therefore reads only the segments that it touches, however long the run is.
    """
    step = col("step")
    eval_loss = finite_or_null("eval_loss")
    entries = logs.select(
        "run_id",
        shiftright(step, _STEP_BITS).alias(_STRETCH),
        _epoch_microseconds("logged_at"),
        step.alias("last_step"),
        finite_or_null("train_loss").alias("last_train_loss"),
        when(eval_loss.isNotNull(), step).alias("best_step"),
        eval_loss.alias("best_eval_loss"),
        lit(0).alias("evals_since_best"),
        eval_loss.isNotNull().cast("int").alias("n_evals"),
    )
    page_key = [shiftright("run_id", _RUN_BITS), col(_STRETCH)]
    schema = f"run_id long, {_STRETCH} long, n_evals long, {_RUN_STATE_SCHEMA}"
    summaries = track_latest(
        entries,
        page_key,
        ["run_id", "last_step"],
        ["logged_at"],
        _summarize_changed_runs,
        schema,
    )
    return _start_upsert_stream(
        summaries, "append", [_STRETCH, "run_id"], out_dir, every
    )


def _emit_answer_deltas(before: Page, after: Page) -> Iterator[dict]:
    """Yield retracted answers (``sign`` -1) and newly scorable answers (``sign`` 1), each with its gold entities."""

    def get_scorable_answer(page: Page, sample_id: int, model: str) -> dict | None:
        gold = page.get((sample_id, None))
        answer = page.get((sample_id, model))
        return (
            gold
            and answer
            and {
                "model": model,
                "entities": gold["entities"],
                "predicted": answer["predicted"],
            }
        )

    for sample_id, model in after:
        if model is not None and (
            old := get_scorable_answer(before, sample_id, model)
        ) != (new := get_scorable_answer(after, sample_id, model)):
            yield from (
                answer | {"sign": sign}
                for sign, answer in ((-1, old), (1, new))
                if answer
            )


def _aggregate_score_deltas(answers: DataFrame) -> DataFrame:
    matches = with_matches(
        answers.withColumn("predicted", mentions("predicted")), "entities", "predicted"
    )
    count_deltas = [F.sum(col("sign") * col(name)).alias(name) for name in MATCH_COUNTS]
    return matches.groupBy("model").agg(F.sum("sign").alias("n_samples"), *count_deltas)


def score_answers(
    predictions: DataFrame, samples: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track each model's strict F1 over the samples that it has predictions for.

    The state holds each sample's gold entities and each model's latest answer, so a later prediction can retract the
    previous one's counts. If ``samples`` is also a stream, an answer that arrives before its sample is scored once the
    sample arrives. A static ``samples`` table is snapshotted when the query first starts.
    """
    spark = predictions.sparkSession
    gold = samples.select("sample_id", "entities")
    if not gold.isStreaming:
        if not storage.exists(spark, storage.join(out_dir, "gold", "_SUCCESS")):
            write_corpus(gold, storage.join(out_dir, "gold"))
        gold = read_parquet_stream(spark, storage.join(out_dir, "gold"), gold.schema)
    order_cols = ["predicted_at", "prediction_id"]
    answers = predictions.select(
        "sample_id",
        "model",
        "predicted",
        _epoch_microseconds("predicted_at"),
        "prediction_id",
    )
    events = answers.unionByName(
        gold.withColumns(dict.fromkeys(order_cols, lit(0))), allowMissingColumns=True
    )
    schema = "model string, sign long, predicted string, entities array<struct<type: string, entity: string>>"
    page_key = [shiftright("sample_id", _SAMPLE_BITS)]
    deltas = track_latest(
        events,
        page_key,
        ["sample_id", "model"],
        order_cols,
        _emit_answer_deltas,
        schema,
    )
    totals = _summary_table(
        _aggregate_score_deltas(deltas).withColumn("micro_f1", f1()), out_dir, ["model"]
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.update(
            _apply_increments(
                totals.read(), _aggregate_score_deltas(batch_df), batch_id
            ).withColumn("micro_f1", f1())
        )

    return _start_foreach_batch(deltas, "append", upsert_totals, out_dir, every)


def monitor_completions(
    completions: DataFrame, out_dir: str, eos_id: int = EOS_ID, every: str | None = None
) -> StreamingQuery:
    """Count requests, failures, truncated answers and new tokens per model and hour, deduplicated by completion ID."""
    requests = completions.withColumn("new_ids", new_ids()).select(
        "completion_id",
        "model",
        floor(_epoch_seconds("completed_at") / 3600).cast("long").alias("hour"),
        outcome("new_ids", eos_id).alias("outcome"),
        zeroifnull(array_size("new_ids")).alias("n_new"),
    )
    hour_start = timestamp_add("HOUR", col("hour"), _epoch()).alias("hour_start")
    by_hour = deduplicate_stream(requests, "completion_id").groupBy("model", hour_start)
    hourly_counts = by_hour.agg(
        count("*").alias("n_requests"),
        *(
            count_if(col("outcome") == name).alias(f"n_{name}")
            for name in (FAILED, CUT)
        ),
        F.sum("n_new").alias("n_new_tokens"),
    )
    return _start_upsert_stream(
        hourly_counts, "update", ["model", "hour_start"], out_dir, every
    )
