import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from comparing import assert_same_rows
from retention.plans import model_jobs
from retention.streaming import plays, scoring


def test_daily_rollup_matches_sql(spark, base, duck):
    out = tempfile.mkdtemp(prefix="rollup-", dir="/tmp")
    assert_same_rows(plays.play_stream_daily_rollup(spark, base, out_dir=out), duck,
                     plays.PLAY_STREAM_DAILY_ROLLUP_SQL)


def test_late_audit_matches_sql(spark, base, duck):
    out = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    assert_same_rows(plays.late_event_audit(spark, base, out_dir=out), duck, plays.LATE_EVENT_AUDIT_SQL)


def test_listening_refresh_matches_sql(spark, base, duck):
    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    assert_same_rows(plays.stream_listening_refresh(spark, base, out_dir=out), duck,
                     plays.STREAM_LISTENING_REFRESH_SQL)


def test_restart_does_not_lose_or_double_count(spark, base, duck):
    src = tempfile.mkdtemp(prefix="plays-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="plays-out-", dir="/tmp")
    table = pq.read_table(os.path.join(base, "play_events.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "play_events_1.parquet"))
    folder = os.path.join(out, "job")
    stream = plays.daily_rollup_stream(plays.read_play_stream(spark, src, "play_events_*"))
    plays.run_to_table(stream, os.path.join(folder, "table"), os.path.join(folder, "checkpoint"))
    pq.write_table(table.slice(half), os.path.join(src, "play_events_2.parquet"))
    stream = plays.daily_rollup_stream(plays.read_play_stream(spark, src, "play_events_*"))
    plays.run_to_table(stream, os.path.join(folder, "table"), os.path.join(folder, "checkpoint"))
    got = plays.finalise(spark, os.path.join(folder, "table"), "date", lambda first: plays.daily_rollup_batch(
        plays._played_since(plays.read_play_batch(spark, src, "play_events_*"), first)))
    assert_same_rows(got, duck, plays.PLAY_STREAM_DAILY_ROLLUP_SQL)


def _brute_force_scores(spark, src, pattern, model):
    events = plays.read_play_batch(spark, src, pattern)
    daily = plays.daily_rollup_batch(events)
    return scoring.score_members(model, daily, daily.select("msno"), scoring.STREAM_CUTOFF)


def _same_scores(got, want):
    g = {r.customer_id: (r.score, r.run_id, r.track) for r in got.collect()}
    w = {r.customer_id: (r.score, r.run_id, r.track) for r in want.collect()}
    assert set(g) == set(w)
    bad = [k for k in w if abs(g[k][0] - w[k][0]) > 1e-12 or g[k][1:] != w[k][1:]]
    assert not bad, bad[:5]


def test_streaming_scores_equal_batch_scores(spark, base):
    out = tempfile.mkdtemp(prefix="stream-score-", dir="/tmp")
    got = scoring.streaming_batch_scoring(spark, base, out_dir=out)
    assert got.columns == ["customer_id", "score", "track", "run_id", "score_meaning", "as_of", "batch_id"]
    assert got.count() == got.select("customer_id").distinct().count()
    model = model_jobs.fitted_listening_model(spark, base)
    _same_scores(got, _brute_force_scores(spark, base, "play_events", model))
    lo, hi = got.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0 <= lo <= hi <= 1


def test_streaming_scores_survive_restart(spark, base):
    src = tempfile.mkdtemp(prefix="score-src-", dir="/tmp")
    folder = os.path.join(tempfile.mkdtemp(prefix="score-out-", dir="/tmp"), "job")
    table = pq.read_table(os.path.join(base, "play_events.parquet"))
    half = table.num_rows // 2
    model = model_jobs.fitted_listening_model(spark, base)
    pq.write_table(table.slice(0, half), os.path.join(src, "play_events_1.parquet"))
    scoring.score_stream(plays.read_play_stream(spark, src, "play_events_*"), model, folder)
    pq.write_table(table.slice(half), os.path.join(src, "play_events_2.parquet"))
    scoring.score_stream(plays.read_play_stream(spark, src, "play_events_*"), model, folder)
    open_days = scoring.complete_open_days(spark, plays.read_play_batch(spark, src, "play_events_*"), model, folder)
    got = scoring.latest_scores(spark.read.parquet(os.path.join(folder, "scores")), open_days)
    _same_scores(got, _brute_force_scores(spark, src, "play_events_*", model))
