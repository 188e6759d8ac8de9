"""Cohorts, alerts and live score quality against SQL, and streams over tables whose files change."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comparing import assert_same_rows, data_root, open_duck
from retention.operators import cohorts, live_scores
from retention.plans import feature_jobs, metric_jobs
from retention.streaming import plays, scoring


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (feature_jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    (metric_jobs.live_score_quality, live_scores.LIVE_SCORE_QUALITY_SQL),
    (scoring.member_churn_alerts, live_scores.CHURN_ALERTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_equals_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    with open_duck(path) as con:
        assert_same_rows(job(spark, path), con, sql)


# Made-up scores for the tests below.
START = dt.datetime(2017, 3, 1)


def _write(path, rows):
    columns = list(zip(*rows))
    pq.write_table(pa.table({"run_id": columns[0], "msno": columns[1], "batch_at": pa.array(columns[2], pa.timestamp("us")),
                             "p_churn": pa.array(columns[3], pa.float64())}), path)


def _alerts(scores, threshold):
    """The alerts of one member's scores in order of time, by a plain loop."""
    out, is_open = [], False
    for at, p in scores:
        if p >= threshold and not is_open:
            out.append([at, None, 0, 0.0])
        if p >= threshold:
            out[-1][2:] = [out[-1][2] + 1, max(out[-1][3], p)]
        elif is_open:
            out[-1][1] = at
        is_open = p >= threshold
    return [tuple(a) for a in out]


def test_alerts_do_not_depend_on_arrival(spark):
    rng = random.Random(3)
    members = {m: [(START + dt.timedelta(hours=4 * h), round(rng.random(), 2)) for h in range(12)] for m in "abcd"}
    rows = [("r", m, at, p) for m, scores in members.items() for at, p in scores]
    rows += rows[:9] + [("r", "a", START + dt.timedelta(hours=1), float("nan"))]
    rng.shuffle(rows)
    base, out = tempfile.mkdtemp(prefix="alerts-", dir="/tmp"), tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    os.mkdir(f"{base}/score_updates.parquet")
    for i, part in enumerate((rows[:20], rows[20:])):
        _write(f"{base}/score_updates.parquet/{i}.parquet", part)
        got = scoring.member_churn_alerts(spark, base, 0.6, out).collect()
    want = {(m, *a) for m, scores in members.items() for a in _alerts(scores, 0.6)}
    assert {(r.msno, r.opened_at, r.closed_at, r.n_scores, r.peak) for r in got} == want and len(got) == len(want)


def test_a_replaced_file_starts_afresh_and_a_new_one_continues(spark):
    base = tempfile.mkdtemp(prefix="replaced-", dir="/tmp")
    os.mkdir(f"{base}/score_updates.parquet")
    first, second = f"{base}/score_updates.parquet/1.parquet", f"{base}/score_updates.parquet/2.parquet"
    _write(first, [("r", "a", START, 0.9)])
    assert [r.msno for r in scoring.member_churn_alerts(spark, base).collect()] == ["a"]
    folder = plays.stream_folder(spark, "churn_alerts", base, "score_updates")
    _write(second, [("r", "b", START, 0.9)])
    assert sorted(r.msno for r in scoring.member_churn_alerts(spark, base).collect()) == ["a", "b"]
    assert plays.stream_folder(spark, "churn_alerts", base, "score_updates") == folder
    _write(first, [("r", "c", START, 0.9), ("r", "d", START, 0.8)])
    assert sorted(r.msno for r in scoring.member_churn_alerts(spark, base).collect()) == ["b", "c", "d"]
