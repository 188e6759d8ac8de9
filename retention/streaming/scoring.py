"""Score members from the play stream with a persisted listening churn model.

The stream is the daily play rollup: each micro-batch carries the (member, day) listening
rows the watermark has just finalised. A batch is appended to the job's daily table, and
every member it touches is rescored from all of that member's days so far; the scores are
appended with the batch number, the model's run id and what the score means. Each
batch's output is its own partition written with dynamic overwrite, so a batch replayed
after a failure replaces its first attempt instead of doubling it, and the checkpoint
lets a stopped job resume where it left off.

A finite input ends with its newest days still inside the lateness allowance; those are
completed in batch from the same source (as the rollup job does), and members with such
days are rescored once more, so the latest score of every member covers the whole input.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from retention.operators.drift import score_moves
from retention.operators.live_scores import churn_alerts
from retention.plans.model_jobs import fitted_listening_model, listening_model_rows, score_batch
from retention.streaming.plays import (_played_since, daily_rollup_batch, daily_rollup_stream, read_play_batch,
                                       read_play_stream, read_stream, run_to_table, stream_folder)
from retention.sources.tables import SCORE_UPDATES, ddl

# Reference day of the play stream (exclusive): listening windows end the day before.
STREAM_CUTOFF = "2017-04-01"
DAILY_COLUMNS = ["msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when no batch has written to it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def score_members(model, daily: DataFrame, members: DataFrame, cutoff: str) -> DataFrame:
    """Churn scores of ``members`` from their daily listening rows, stamped with the cutoff."""
    rows = listening_model_rows(daily.select(*DAILY_COLUMNS), members, cutoff)
    return score_batch(rows, model, "risk", "msno").withColumn("as_of", F.lit(cutoff).cast("date"))


def score_stream(events: DataFrame, model, folder: str, cutoff: str = STREAM_CUTOFF) -> None:
    """Run the scoring stream over all available input, then stop (progress kept in ``folder``)."""
    daily_path, score_path = os.path.join(folder, "daily"), os.path.join(folder, "scores")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*DAILY_COLUMNS).persist()
        try:
            if batch.isEmpty():
                return
            _write_batch(batch, daily_path, batch_id)
        finally:
            batch.unpersist()
        written = spark.read.parquet(daily_path)
        touched = written.where(F.col("batch_id") == batch_id).select("msno").distinct()
        history = written.join(touched, "msno", "left_semi")
        _write_batch(score_members(model, history, touched, cutoff), score_path, batch_id)

    q = (daily_rollup_stream(events).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def complete_open_days(spark: SparkSession, batch_events: DataFrame, model, folder: str,
                       cutoff: str = STREAM_CUTOFF) -> DataFrame:
    """Rescore the members with days the stream has not released yet (written, then re-read)."""
    daily_path = os.path.join(folder, "daily")
    emitted = _read_if_written(spark, daily_path)
    emitted = None if emitted is None else emitted.select(*DAILY_COLUMNS)
    last = emitted.agg(F.max("date")).collect()[0][0] if emitted is not None else None
    first_open = None if last is None else dt.datetime.strptime(str(last), "%Y%m%d").date() + dt.timedelta(days=1)
    tail = daily_rollup_batch(_played_since(batch_events, first_open)).select(*DAILY_COLUMNS)
    tail_path = os.path.join(folder, "open_days")
    tail.write.mode("overwrite").parquet(os.path.join(tail_path, "daily"))
    tail = spark.read.parquet(os.path.join(tail_path, "daily"))
    touched = tail.select("msno").distinct()
    history = tail if emitted is None else emitted.join(touched, "msno", "left_semi").unionByName(tail)
    score_members(model, history, touched, cutoff).write.mode("overwrite").parquet(
        os.path.join(tail_path, "scores"))
    return spark.read.parquet(os.path.join(tail_path, "scores"))


def latest_scores(stream_scores: DataFrame | None, open_day_scores: DataFrame | None) -> DataFrame:
    """Each member's newest score: open-day rescoring beats any stream batch, later batches earlier ones."""
    parts = []
    if stream_scores is not None:
        parts.append(stream_scores)
    if open_day_scores is not None:
        parts.append(open_day_scores.withColumn("batch_id", F.lit(None).cast("bigint")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    order = F.struct(F.col("batch_id").isNull().alias("_open"), F.coalesce("batch_id", F.lit(-1)).alias("_b"))
    cols = [c for c in allrows.columns if c != "customer_id"]
    best = F.max_by(F.struct(*cols), order)
    return allrows.groupBy("customer_id").agg(best.alias("_s")).select("customer_id", "_s.*")


def streaming_batch_scoring(spark: SparkSession, base: str, cutoff: str = STREAM_CUTOFF,
                            out_dir: str | None = None) -> DataFrame:
    """Stream play events into churn scores; returns every member's latest score.

    Columns: customer_id, score, track, run_id, score_meaning, as_of, batch_id (NULL when the
    score came from completing the days still open at the end of the input).
    """
    model = fitted_listening_model(spark, base)
    folder = out_dir or stream_folder(spark, "streaming_batch_scoring", base, "play_events")
    score_stream(read_play_stream(spark, base), model, folder, cutoff)
    open_scores = complete_open_days(spark, read_play_batch(spark, base), model, folder, cutoff)
    score_path = os.path.join(folder, "scores")
    stream_scores = _read_if_written(spark, score_path)
    return latest_scores(stream_scores, open_scores)


def _streamed_scores(spark: SparkSession, base: str, job: str, out_dir: str | None) -> DataFrame:
    """All scores that have arrived, appended by a stream to the job's own table.

    The stream keeps its progress, so a stopped job goes on where it was. Late scores change what follows
    from earlier ones, hence results are made over the table.
    """
    folder = out_dir or stream_folder(spark, job, base, "score_updates")
    table = os.path.join(folder, "scores")
    run_to_table(read_stream(spark, base, "score_updates", SCORE_UPDATES), table, os.path.join(folder, "checkpoint"))
    return spark.read.schema(ddl(SCORE_UPDATES)).parquet(table)


def member_churn_score_drift(spark: SparkSession, base: str, threshold: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Share of members whose streamed churn score moved by more than the threshold, per run and day."""
    return score_moves(_streamed_scores(spark, base, "score_drift", out_dir), threshold)


def member_churn_alerts(spark: SparkSession, base: str, threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """One row per time that a member's streamed churn score became high, with when it fell again."""
    return churn_alerts(_streamed_scores(spark, base, "churn_alerts", out_dir), threshold)
