"""Structured Streaming over the raw play-event stream.

The stream is read with its declared schema; redelivered events (same event_id) are
dropped inside a 3-day event-time watermark, plays are rolled up per (member, day) by two
chained event-time aggregations (per song, then per day), and a day is appended to the
output table only after the watermark has passed its end. Progress and state live in the
checkpoint folder, so a stopped job resumes without losing or double counting events.

A finite input (a backfill) ends with the newest days still inside their lateness
allowance; ``finalise`` completes those from the same source in batch, so the job's
result always covers the whole input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.session import is_folder, path_exists, scratch_path
from retention.sources.tables import PLAY_EVENTS, ddl

LATENESS = "3 days"
BUCKETS = (25, 50, 75, 985, 100)


def read_stream(spark: SparkSession, base: str, name: str, columns: list[tuple[str, str]],
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(base, f"{name}.parquet")
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_play_stream(spark: SparkSession, base: str, name: str = "play_events",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    return read_stream(spark, base, name, PLAY_EVENTS, max_files_per_trigger)


def read_play_batch(spark: SparkSession, base: str, name: str = "play_events") -> DataFrame:
    return spark.read.schema(ddl(PLAY_EVENTS)).parquet(os.path.join(base, f"{name}.parquet"))


def _song_level() -> list:
    return [F.count_if(F.col("pct_bucket") == b).alias(f"num_{b}") for b in BUCKETS] + [
        F.sum("secs_played").alias("secs")]


def daily_rollup_stream(events: DataFrame) -> DataFrame:
    """Streaming (msno, day) listening summary; rows are final when emitted."""
    dedup = events.withWatermark("played_at", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
    per_song = dedup.groupBy(F.window("played_at", "1 day").alias("w"), "msno", "song_id").agg(
        *_song_level())
    per_day = per_song.groupBy(F.window(F.window_time("w"), "1 day").alias("d"), "msno").agg(
        *[F.sum(f"num_{b}").alias(f"num_{b}") for b in BUCKETS],
        F.count(F.lit(1)).alias("num_unq"), F.sum("secs").alias("secs"))
    return per_day.select(
        "msno", F.date_format(F.col("d.start"), "yyyyMMdd").cast("bigint").alias("date"),
        *[F.col(f"num_{b}").cast("bigint").alias(f"num_{b}") for b in BUCKETS],
        F.col("num_unq").cast("bigint"), F.coalesce(F.col("secs"), F.lit(0.0)).alias("total_secs"))


def daily_rollup_batch(events: DataFrame) -> DataFrame:
    """The same summary computed in batch (redeliveries dropped by event_id)."""
    dedup = events.dropDuplicates(["event_id"])
    day = F.date_format(F.col("played_at"), "yyyyMMdd").cast("bigint")
    return dedup.groupBy("msno", day.alias("date")).agg(
        *[F.count_if(F.col("pct_bucket") == b).alias(f"num_{b}") for b in BUCKETS],
        F.count_distinct("song_id").alias("num_unq"),
        F.coalesce(F.sum("secs_played"), F.lit(0.0)).alias("total_secs"))


def late_audit(events: DataFrame) -> DataFrame:
    """Per play day: events, redeliveries, events more than an hour late, and the longest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("played_at"))
    per_event = events.groupBy(F.to_date("played_at").alias("day"), "event_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(delay).alias("_delay"))
    return per_event.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum(F.col("_copies") - 1).cast("bigint").alias("n_redelivered"),
        F.count_if(F.col("_delay") > 3_600_000_000).alias("n_late"),
        F.floor(F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"))


def run_to_table(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append finished rows to a Parquet table; processes all available input, then stops."""
    q = (stream.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _has_rows(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_spark_metadata"))


def finalise(spark: SparkSession, out_path: str, day_col: str, tail_from) -> DataFrame:
    """Emitted rows plus the still-open days after the last emitted one, computed in batch.

    ``tail_from(first_open_date)`` builds the batch result for events played on or after
    that date (``None`` = everything); the filter reaches the Parquet scan, so only the
    open tail of the source is read again.
    """
    if not _has_rows(spark, out_path):
        return tail_from(None)
    emitted = spark.read.parquet(out_path)
    last = emitted.agg(F.max(day_col)).collect()[0][0]
    if last is None:
        return tail_from(None)
    if not isinstance(last, dt.date):
        last = dt.datetime.strptime(str(last), "%Y%m%d").date()
    tail = tail_from(last + dt.timedelta(days=1))
    return emitted.select(*tail.columns).unionByName(tail)


def _played_since(events: DataFrame, first_day) -> DataFrame:
    if first_day is None:
        return events
    return events.where(F.col("played_at") >= F.lit(dt.datetime.combine(first_day, dt.time())))


def stream_folder(spark: SparkSession, job: str, base: str, name: str) -> str:
    """Folder under the shared checkpoint folder for a job's output and progress over one table.

    New files continue what is there. A stream never reads a file again, so once a file that it has read
    was replaced by another of the same name, the job starts afresh in a new folder.
    """
    path = os.path.join(base, f"{name}.parquet")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    for start in itertools.count():
        folder = scratch_path(spark, f"{job}/{tag}/{start}")
        known = os.path.join(folder, "files")
        if path_exists(spark, known):
            before = spark.read.parquet(known)
            files_now = files.withColumnsRenamed({"length": "length_now", "modificationTime": "time_now"})
            changed = before.join(files_now, "path").where("length != length_now OR modificationTime != time_now")
            if not changed.isEmpty():
                continue
            files = files.join(before, "path", "left_anti")
        files.write.mode("append").parquet(known)
        return folder


def play_stream_daily_rollup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    folder = out_dir or stream_folder(spark, "play_daily_rollup", base, "play_events")
    out, ck = os.path.join(folder, "table"), os.path.join(folder, "checkpoint")
    run_to_table(daily_rollup_stream(read_play_stream(spark, base)), out, ck)
    return finalise(spark, out, "date", lambda first: daily_rollup_batch(
        _played_since(read_play_batch(spark, base), first)))


def late_event_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Delivery audit of the whole play stream.

    A watermark would drop the latest arrivals, which are what the audit is for. So the stream appends every
    event's id and times to the job's own table, and the audit is made over that.
    """
    folder = out_dir or stream_folder(spark, "late_event_audit", base, "play_events")
    out, columns = os.path.join(folder, "deliveries"), ["event_id", "played_at", "received_at"]
    run_to_table(read_play_stream(spark, base).select(*columns), out, os.path.join(folder, "checkpoint"))
    return late_audit(spark.read.schema(ddl([c for c in PLAY_EVENTS if c[0] in columns])).parquet(out))


def stream_listening_refresh(spark: SparkSession, base: str, cutoff: str = "2017-04-01",
                             out_dir: str | None = None) -> DataFrame:
    """7- and 30-day plays and active days per member as of the cutoff, from the rollup state."""
    daily = play_stream_daily_rollup(spark, base, out_dir)
    cut = F.lit(cutoff).cast("date")
    d = F.to_date(F.col("date").cast("string"), "yyyyMMdd")
    before = daily.withColumn("_d", d).where(F.col("_d") < cut)
    aggs = []
    for w in (7, 30):
        inw = F.col("_d") >= F.date_sub(cut, w)
        aggs += [F.sum(F.when(inw, F.col("num_100")).otherwise(0)).cast("bigint").alias(f"p{w}"),
                 F.count_if(inw).alias(f"a{w}")]
    g = before.groupBy("msno").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"p{w}").alias("plays"),
                              F.col(f"a{w}").alias("active_days")) for w in (7, 30)])
    return g.select("msno", F.inline(rows))


_DEDUP = "(SELECT DISTINCT * FROM play_events)"

PLAY_STREAM_DAILY_ROLLUP_SQL = f"""
SELECT msno, CAST(strftime(played_at, '%Y%m%d') AS BIGINT) AS date,
  CAST(count(*) FILTER (WHERE pct_bucket = 25) AS BIGINT) AS num_25, CAST(count(*) FILTER (WHERE pct_bucket = 50) AS BIGINT) AS num_50,
  CAST(count(*) FILTER (WHERE pct_bucket = 75) AS BIGINT) AS num_75, CAST(count(*) FILTER (WHERE pct_bucket = 985) AS BIGINT) AS num_985,
  CAST(count(*) FILTER (WHERE pct_bucket = 100) AS BIGINT) AS num_100, CAST(count(DISTINCT song_id) AS BIGINT) AS num_unq,
  coalesce(sum(secs_played), 0.0) AS total_secs
FROM {_DEDUP} GROUP BY ALL
"""

LATE_EVENT_AUDIT_SQL = """
WITH e AS (SELECT CAST(played_at AS DATE) AS day, event_id, count(*) AS copies,
             max(epoch_us(received_at) - epoch_us(played_at)) AS delay FROM play_events GROUP BY ALL)
SELECT day, CAST(count(*) AS BIGINT) AS n_events, CAST(sum(copies - 1) AS BIGINT) AS n_redelivered,
  CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS n_late, CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY day
"""

STREAM_LISTENING_REFRESH_SQL = f"""
WITH e AS (SELECT msno, CAST(played_at AS DATE) AS d, pct_bucket FROM {_DEDUP} WHERE CAST(played_at AS DATE) < DATE '2017-04-01'),
m AS (SELECT DISTINCT msno FROM e), w AS (SELECT * FROM (VALUES (7), (30)) v(window_days))
SELECT m.msno, CAST(w.window_days AS INTEGER) AS window_days,
  CAST(count(e.pct_bucket) FILTER (WHERE e.pct_bucket = 100) AS BIGINT) AS plays, CAST(count(DISTINCT e.d) AS BIGINT) AS active_days
FROM m CROSS JOIN w LEFT JOIN e ON e.msno = m.msno AND e.d >= DATE '2017-04-01' - w.window_days * INTERVAL 1 DAY
GROUP BY m.msno, w.window_days
"""
