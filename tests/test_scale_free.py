"""Behaviour that must not depend on the size or the storage form of the input."""

import random

from retention.models.boosting import best_round
from retention.operators import features
from retention.session import input_tag
from retention.sources.tables import read_table
from retention.streaming import plays


def brute_force(rows):
    comparable = concordant = tied = 0
    for di, ei, si in rows:
        for dj, ej, sj in rows:
            if ei == 1 and (di < dj or (di == dj and ej == 0)):
                comparable += 1
                concordant += si > sj
                tied += si == sj
    return comparable, concordant, tied


def test_patience_outlasts_a_bad_round():
    assert best_round([5.0, 4.0, 4.5, 3.0, 3.1, 3.2], 2) == (4, True)
    assert best_round([5.0, 4.0, 4.5, 3.0, 3.1], 2) == (4, False)


def test_date_filters_reach_the_scan(spark, base, capsys):
    for df in (features.last_login_recency(read_table(spark, base, "user_logs")),
               features.transaction_features(read_table(spark, base, "transactions"))):
        df.explain("formatted")
        assert "LessThan(" in capsys.readouterr().out


def test_stream_reads_a_folder_of_part_files(spark, base, tmp_path):
    events = plays.read_play_batch(spark, base).limit(500)
    events.repartition(3).write.parquet(f"{tmp_path}/play_events.parquet")
    before = input_tag(spark, f"{tmp_path}/play_events.parquet")
    streamed = plays.read_play_stream(spark, str(tmp_path))
    plays.run_to_table(streamed, f"{tmp_path}/out", f"{tmp_path}/progress")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 500
    events.limit(1).write.mode("append").parquet(f"{tmp_path}/play_events.parquet")
    assert input_tag(spark, f"{tmp_path}/play_events.parquet") != before


def test_experiment_rows_without_ids_get_stable_ones(spark, tmp_path):
    from retention.sources.tables import read_trial
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
    (tmp_path / "a/trial_customers.csv").write_text("f0,treatment,outcome\n1,0,1\n2,1,0\n2,1,0\n")
    (tmp_path / "b/trial_customers.csv").write_text("f0,treatment,outcome\n2,1,0\n1,0,1\n2,1,0\n")
    a, b = (sorted(read_trial(spark, f"{tmp_path}/{n}").collect()) for n in "ab")
    assert a == b and len({r.trial_id for r in a}) == 3
