"""Leakage-safe point-in-time churn features at a cutoff date.

Every input row dated on or after the cutoff is filtered before aggregation, so a feature
row never sees the future. The three windowed listening aggregates are one conditional
aggregation over a (msno, date) roll-up, not three joins: the roll-up's first shuffle is
keyed by (msno, date), so even a member holding a large share of all log rows is spread
over many tasks, and the per-member step sees at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.functions.dates import dated_before, DEFAULT_CUTOFF, as_date, yyyymmdd_to_date
from retention.functions.exprs import clip, flag, log1p_pos, safe_div

WINDOWS = (7, 30, 90)
PLAY_COLS = ("num_25", "num_50", "num_75", "num_985", "num_100")

# DuckDB expression turning an integer YYYYMMDD column into a date (NULL if not a real date).
_D = "(CASE WHEN length(CAST({c} AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END)"


def _cut(cutoff) -> Column:
    return F.lit(as_date(cutoff))


def member_features(members: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Tenure and registration features, one row per members row (no cutoff filter)."""
    return members.select(*member_columns(_cut(cutoff)))


def member_columns(cut: Column) -> list:
    reg = yyyymmdd_to_date("registration_init_time")
    return [
        "msno",
        F.datediff(cut, reg).cast("double").alias("tenure_days"),
        F.year(reg).cast("bigint").alias("registration_year"),
        clip(F.col("bd"), 10, 80).cast("bigint").alias("age_capped"),
        F.col("registered_via").cast("bigint").alias("registered_via"),
        F.col("city").cast("bigint").alias("city"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
    ]


MEMBER_FEATURES_SQL = f"""
SELECT msno,
       CAST(date_diff('day', {_D.format(c='registration_init_time')}, DATE '2017-02-28') AS DOUBLE) AS tenure_days,
       CAST(year({_D.format(c='registration_init_time')}) AS BIGINT) AS registration_year,
       CAST(CASE WHEN bd IS NULL THEN NULL ELSE least(greatest(bd, 10), 80) END AS BIGINT) AS age_capped,
       CAST(registered_via AS BIGINT) AS registered_via, CAST(city AS BIGINT) AS city,
       coalesce(gender, 'unknown') AS gender
FROM members
"""


def transaction_features(transactions: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                         include_payment_dynamics: bool = True) -> DataFrame:
    """Payment history per member from transactions strictly before the cutoff."""
    cut = _cut(cutoff)
    t = (transactions
         .withColumn("_txn", yyyymmdd_to_date("transaction_date"))
         .withColumn("_exp", yyyymmdd_to_date("membership_expire_date"))
         .where(dated_before("transaction_date", cutoff))
         .withColumn("_delta", F.col("plan_list_price") - F.col("actual_amount_paid")))
    latest = F.max_by(F.struct("plan_list_price", "actual_amount_paid"),
                      F.struct("_txn", "membership_expire_date", "actual_amount_paid",
                               "plan_list_price"))
    aggs = [
        F.count(F.lit(1)).alias("n_transactions"),
        latest.alias("_last"),
        F.avg("is_auto_renew").alias("auto_renew_share"),
        F.avg("is_cancel").alias("cancel_share"),
        F.count_distinct("payment_method_id").alias("n_payment_methods"),
        F.max("_txn").alias("_max_txn"),
        F.max("_exp").alias("_max_exp"),
    ]
    if include_payment_dynamics:
        aggs += [F.avg("_delta").alias("charge_delta_mean"),
                 F.max("_delta").cast("double").alias("charge_delta_max"),
                 F.count_if(F.col("_delta") > 0).alias("refund_count")]
    return t.groupBy("msno").agg(*aggs).select(*transaction_columns(cut, include_payment_dynamics))


def transaction_columns(cut: Column, include_payment_dynamics: bool) -> list:
    """Payment features from a member's totals and latest transaction."""
    cols = [
        "msno", "n_transactions",
        F.col("_last.plan_list_price").cast("double").alias("last_plan_list_price"),
        F.col("_last.actual_amount_paid").cast("double").alias("last_actual_amount_paid"),
        "auto_renew_share", "cancel_share", "n_payment_methods",
        F.datediff(cut, F.col("_max_txn")).cast("double").alias("days_since_last_txn"),
        F.datediff(F.col("_max_exp"), cut).cast("double").alias("days_until_expire"),
    ]
    if include_payment_dynamics:
        cols += ["charge_delta_mean", "charge_delta_max", "refund_count"]
    return cols


TRANSACTION_FEATURES_SQL = f"""
WITH t AS (
  SELECT *, {_D.format(c='transaction_date')} AS txn, {_D.format(c='membership_expire_date')} AS exp,
         plan_list_price - actual_amount_paid AS delta
  FROM transactions WHERE {_D.format(c='transaction_date')} < DATE '2017-02-28'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY txn DESC, membership_expire_date DESC,
                               actual_amount_paid DESC, plan_list_price DESC) AS rn FROM t
)
SELECT msno, CAST(count(*) AS BIGINT) AS n_transactions,
       CAST(max(CASE WHEN rn = 1 THEN plan_list_price END) AS DOUBLE) AS last_plan_list_price,
       CAST(max(CASE WHEN rn = 1 THEN actual_amount_paid END) AS DOUBLE) AS last_actual_amount_paid,
       avg(is_auto_renew) AS auto_renew_share, avg(is_cancel) AS cancel_share,
       CAST(count(DISTINCT payment_method_id) AS BIGINT) AS n_payment_methods,
       CAST(date_diff('day', max(txn), DATE '2017-02-28') AS DOUBLE) AS days_since_last_txn,
       CAST(date_diff('day', DATE '2017-02-28', max(exp)) AS DOUBLE) AS days_until_expire,
       avg(delta) AS charge_delta_mean, CAST(max(delta) AS DOUBLE) AS charge_delta_max,
       CAST(count(*) FILTER (WHERE delta > 0) AS BIGINT) AS refund_count
FROM ranked GROUP BY msno
"""


def daily_listening(user_logs: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Roll raw log rows up to one row per (msno, date) before the cutoff (duplicates add up)."""
    d = yyyymmdd_to_date("date")
    return (user_logs.withColumn("_d", d)
            .where(dated_before("date", cutoff))
            .groupBy("msno", "_d")
            .agg(F.sum("num_100").alias("plays"), F.sum("num_unq").alias("unq"),
                 F.sum(sum(F.col(c) for c in PLAY_COLS)).alias("all_plays"),
                 F.sum("total_secs").alias("secs")))


def listening_wide(user_logs: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                   windows=WINDOWS) -> DataFrame:
    """One row per member with any log row before the cutoff; per-window columns.

    Columns per window w: plays_{w}d, unique_songs_{w}d, active_days_{w}d, total_secs_{w}d,
    all_plays_{w}d (sum of every play bucket), plus last_login_date over all history.
    """
    cut = _cut(cutoff)
    daily = daily_listening(user_logs, cutoff)
    aggs = [F.max("_d").alias("last_login_date")]
    for w in windows:
        inw = F.col("_d") >= F.date_sub(cut, w)
        aggs += [
            F.sum(F.when(inw, F.col("plays")).otherwise(0)).cast("double").alias(f"plays_{w}d"),
            F.sum(F.when(inw, F.col("unq")).otherwise(0)).cast("double").alias(f"unique_songs_{w}d"),
            F.count_if(inw).alias(f"active_days_{w}d"),
            F.sum(F.when(inw, F.col("secs")).otherwise(0.0)).alias(f"total_secs_{w}d"),
            F.sum(F.when(inw, F.col("all_plays")).otherwise(0)).cast("double").alias(f"all_plays_{w}d"),
        ]
    return daily.groupBy("msno").agg(*aggs)


def listening_features(user_logs: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                       windows=WINDOWS) -> DataFrame:
    """Long form: one row per (member, window_days) with totals, activity and completion."""
    wide = listening_wide(user_logs, cutoff, windows)
    rows = F.array(*[F.struct(
        F.lit(w).alias("window_days"),
        F.col(f"plays_{w}d").alias("plays"),
        F.col(f"unique_songs_{w}d").alias("unique_songs"),
        F.col(f"active_days_{w}d").alias("active_days"),
        F.col(f"all_plays_{w}d").alias("all_plays"),
        F.col(f"total_secs_{w}d").alias("total_secs")) for w in windows])
    long = wide.select("msno", F.inline(rows))
    return long.select(
        "msno", "window_days", "plays", "unique_songs", "active_days",
        F.when(F.col("all_plays") > 0, F.col("plays") / F.col("all_plays")).alias("completion_ratio"),
        "total_secs",
        F.when(F.col("active_days") > 0, F.col("total_secs") / F.col("active_days"))
        .alias("avg_secs_per_active_day"))


LISTENING_FEATURES_SQL = f"""
WITH l AS (
  SELECT msno, {_D.format(c='date')} AS d, num_100, num_unq, total_secs,
         num_25 + num_50 + num_75 + num_985 + num_100 AS all_plays
  FROM user_logs WHERE {_D.format(c='date')} < DATE '2017-02-28'
), base AS (SELECT DISTINCT msno FROM l),
w AS (SELECT * FROM (VALUES (7), (30), (90)) v(window_days)),
agg AS (
  SELECT b.msno, w.window_days,
         CAST(coalesce(sum(l.num_100), 0) AS DOUBLE) AS plays,
         CAST(coalesce(sum(l.num_unq), 0) AS DOUBLE) AS unique_songs,
         CAST(count(DISTINCT l.d) AS BIGINT) AS active_days,
         CAST(coalesce(sum(l.all_plays), 0) AS DOUBLE) AS all_plays,
         CAST(coalesce(sum(l.total_secs), 0) AS DOUBLE) AS total_secs
  FROM base b CROSS JOIN w
  LEFT JOIN l ON l.msno = b.msno AND l.d >= DATE '2017-02-28' - w.window_days * INTERVAL 1 DAY
  GROUP BY b.msno, w.window_days
)
SELECT msno, CAST(window_days AS INTEGER) AS window_days, plays, unique_songs, active_days,
       CASE WHEN all_plays > 0 THEN plays / all_plays END AS completion_ratio, total_secs,
       CASE WHEN active_days > 0 THEN total_secs / active_days END AS avg_secs_per_active_day
FROM agg
"""


def last_login_recency(user_logs: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Days since the last listening day before the cutoff, with 7/30-day inactivity flags."""
    cut = _cut(cutoff)
    last = (user_logs.withColumn("_d", yyyymmdd_to_date("date"))
            .where(dated_before("date", cutoff)).groupBy("msno").agg(F.max("_d").alias("_last")))
    days = F.datediff(cut, F.col("_last")).cast("double")
    return last.select("msno", days.alias("days_since_last_login"),
                       flag(days >= 7).alias("inactive_7d"), flag(days >= 30).alias("inactive_30d"))


LAST_LOGIN_RECENCY_SQL = f"""
SELECT msno, CAST(date_diff('day', max({_D.format(c='date')}), DATE '2017-02-28') AS DOUBLE) AS days_since_last_login,
       CAST(CASE WHEN date_diff('day', max({_D.format(c='date')}), DATE '2017-02-28') >= 7 THEN 1 ELSE 0 END AS BIGINT) AS inactive_7d,
       CAST(CASE WHEN date_diff('day', max({_D.format(c='date')}), DATE '2017-02-28') >= 30 THEN 1 ELSE 0 END AS BIGINT) AS inactive_30d
FROM user_logs WHERE {_D.format(c='date')} < DATE '2017-02-28' GROUP BY msno
"""


def listening_columns(user_logs: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                      include_session_stats: bool = True) -> DataFrame:
    """Per-member listening model inputs (one row per member with history before the cutoff)."""
    return listening_wide(user_logs, cutoff).select(*listening_ratios(_cut(cutoff), include_session_stats))


def listening_ratios(cut: Column, include_session_stats: bool) -> list[Column]:
    """Listening model inputs from a member's totals per window and last day."""
    cols = [F.col("msno")]
    for w in WINDOWS:
        cols += [F.col(f"plays_{w}d"), F.col(f"unique_songs_{w}d"), F.col(f"active_days_{w}d")]
        cols.append(F.when(F.col(f"all_plays_{w}d") > 0, F.col(f"plays_{w}d") /
                           F.col(f"all_plays_{w}d")).alias(f"completion_ratio_{w}d"))
        if include_session_stats:
            cols += [F.col(f"total_secs_{w}d"), F.when(
                F.col(f"active_days_{w}d") > 0,
                F.col(f"total_secs_{w}d") / F.col(f"active_days_{w}d")).alias(f"avg_secs_per_active_day_{w}d")]
    cols.append(F.datediff(cut, F.col("last_login_date")).cast("double").alias("days_since_last_login"))
    return cols


def listening_fills(include_session_stats: bool = True) -> dict:
    """Zero values for members without listening history (counts and totals, not ratios)."""
    fills = {}
    for w in WINDOWS:
        fills.update({f"plays_{w}d": 0.0, f"unique_songs_{w}d": 0.0, f"active_days_{w}d": 0})
        if include_session_stats:
            fills[f"total_secs_{w}d"] = 0.0
    return fills


def feature_matrix(members: DataFrame, transactions: DataFrame, user_logs: DataFrame,
                   cutoff: str | dt.date = DEFAULT_CUTOFF, include_payment_dynamics: bool = True,
                   include_session_stats: bool = True) -> DataFrame:
    """Full feature matrix: member rows, left-joined payment and listening features, derived.

    Both right sides are aggregates keyed by msno (one row per member), so the joins never
    multiply rows beyond the member table's own repeats.
    """
    mf = member_features(members, cutoff)
    tf = transaction_features(transactions, cutoff, include_payment_dynamics)
    lf = listening_columns(user_logs, cutoff, include_session_stats)
    df = mf.join(tf, "msno", "left").join(lf, "msno", "left")
    df = df.fillna(listening_fills(include_session_stats))
    return derived_features(df)


def derived_features(df: DataFrame) -> DataFrame:
    """Ratios, logs and proxies; each one only when its inputs are present."""
    have = set(df.columns)
    c = F.col
    out = []
    if "tenure_days" in have:
        out.append(log1p_pos(c("tenure_days")).alias("tenure_days_log"))
    for w in WINDOWS:
        if f"plays_{w}d" in have:
            out.append(log1p_pos(c(f"plays_{w}d")).alias(f"plays_{w}d_log"))
        if {f"plays_{w}d", f"active_days_{w}d"} <= have:
            out.append(safe_div(c(f"plays_{w}d"), c(f"active_days_{w}d")).alias(f"plays_per_active_day_{w}d"))
        if {f"plays_{w}d", f"unique_songs_{w}d"} <= have:
            out.append(safe_div(c(f"unique_songs_{w}d"), c(f"plays_{w}d")).alias(f"diversity_ratio_{w}d"))
    if {"plays_7d", "plays_30d"} <= have:
        out.append(safe_div(c("plays_7d") * 30.0 / 7.0, c("plays_30d")).alias("recent_engagement_ratio_7_30"))
    if {"plays_30d", "plays_90d"} <= have:
        out.append(safe_div(c("plays_30d") * 3.0, c("plays_90d")).alias("recent_engagement_ratio_30_90"))
    if {"last_actual_amount_paid", "last_plan_list_price"} <= have:
        se = safe_div(c("last_actual_amount_paid"), c("last_plan_list_price"))
        out += [se.alias("spend_efficiency"), flag(se < 0.5).alias("charge_drop_flag")]
    if {"auto_renew_share", "tenure_days"} <= have:
        out.append((F.coalesce(c("auto_renew_share"), F.lit(0.0)) * log1p_pos(c("tenure_days")))
                   .alias("loyalty_proxy"))
    if {"cancel_share", "auto_renew_share"} <= have:
        out.append((F.coalesce(c("cancel_share"), F.lit(0.0)) *
                    (1.0 - F.coalesce(c("auto_renew_share"), F.lit(0.0)))).alias("churn_intent_proxy"))
    if "days_since_last_login" in have:
        rec = F.coalesce(c("days_since_last_login"), F.lit(9999.0))
        out += [c("days_since_last_login").isNull().cast("bigint").alias("never_logged_in"),
                flag(rec >= 7).alias("inactive_7d"), flag(rec >= 30).alias("inactive_30d")]
    return df.select("*", *out)


DERIVED_COLUMNS = ["msno", "tenure_days_log", "plays_90d_log", "plays_per_active_day_30d",
                   "diversity_ratio_30d", "recent_engagement_ratio_7_30",
                   "recent_engagement_ratio_30_90", "spend_efficiency", "charge_drop_flag",
                   "loyalty_proxy", "churn_intent_proxy", "never_logged_in"]


def derived_engagement_features(members, transactions, user_logs, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The derived engagement columns of the feature matrix, one row per member row."""
    return feature_matrix(members, transactions, user_logs, cutoff).select(*DERIVED_COLUMNS)


DERIVED_ENGAGEMENT_FEATURES_SQL = f"""
WITH m AS ({MEMBER_FEATURES_SQL}),
t AS ({TRANSACTION_FEATURES_SQL}),
l AS (
  SELECT msno,
    CAST(sum(CASE WHEN d >= DATE '2017-02-28' - INTERVAL 30 DAY THEN num_100 ELSE 0 END) AS DOUBLE) AS p30,
    CAST(sum(CASE WHEN d >= DATE '2017-02-28' - INTERVAL 7 DAY THEN num_100 ELSE 0 END) AS DOUBLE) AS p7,
    CAST(sum(CASE WHEN d >= DATE '2017-02-28' - INTERVAL 90 DAY THEN num_100 ELSE 0 END) AS DOUBLE) AS p90,
    CAST(sum(CASE WHEN d >= DATE '2017-02-28' - INTERVAL 30 DAY THEN num_unq ELSE 0 END) AS DOUBLE) AS u30,
    CAST(count(DISTINCT CASE WHEN d >= DATE '2017-02-28' - INTERVAL 30 DAY THEN d END) AS DOUBLE) AS a30,
    max(d) AS last_d
  FROM (SELECT msno, {_D.format(c='date')} AS d, num_100, num_unq FROM user_logs) x
  WHERE d < DATE '2017-02-28' GROUP BY msno
), j AS (
  SELECT m.msno, m.tenure_days, t.last_actual_amount_paid, t.last_plan_list_price, t.auto_renew_share,
         t.cancel_share, coalesce(l.p7, 0) AS p7, coalesce(l.p30, 0) AS p30, coalesce(l.p90, 0) AS p90,
         coalesce(l.u30, 0) AS u30, coalesce(l.a30, 0) AS a30, l.last_d
  FROM m LEFT JOIN t ON m.msno = t.msno LEFT JOIN l ON m.msno = l.msno
)
SELECT msno,
  CASE WHEN tenure_days IS NOT NULL THEN ln(1 + greatest(tenure_days, 0)) END AS tenure_days_log,
  ln(1 + greatest(p90, 0)) AS plays_90d_log,
  p30 / greatest(a30, 1.0) AS plays_per_active_day_30d,
  u30 / greatest(p30, 1.0) AS diversity_ratio_30d,
  (p7 * 30.0 / 7.0) / greatest(p30, 1.0) AS recent_engagement_ratio_7_30,
  (p30 * 3.0) / greatest(p90, 1.0) AS recent_engagement_ratio_30_90,
  last_actual_amount_paid / greatest(last_plan_list_price, 1.0) AS spend_efficiency,
  CAST(coalesce(last_actual_amount_paid / greatest(last_plan_list_price, 1.0) < 0.5, false) AS BIGINT) AS charge_drop_flag,
  coalesce(auto_renew_share, 0) * CASE WHEN tenure_days IS NOT NULL THEN ln(1 + greatest(tenure_days, 0)) END AS loyalty_proxy,
  coalesce(cancel_share, 0) * (1 - coalesce(auto_renew_share, 0)) AS churn_intent_proxy,
  CAST(CASE WHEN last_d IS NULL THEN 1 ELSE 0 END AS BIGINT) AS never_logged_in
FROM j
"""


def labelled_feature_rows(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Member rows paired with every label row of the same msno (inner join)."""
    return members.select("msno", "registration_init_time").join(
        labels.select("msno", "is_churn"), "msno", "inner")


LABELLED_FEATURE_ROWS_SQL = """
SELECT m.msno, m.registration_init_time, l.is_churn FROM members m JOIN churn_labels l ON m.msno = l.msno
"""


def survival_labels(transactions: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                    horizon_days: int = 90) -> DataFrame:
    """Right-censored days from the cutoff to the first cancel within the horizon."""
    if horizon_days <= 0:
        raise ValueError("horizon_days must be positive")
    cut = _cut(cutoff)
    d = yyyymmdd_to_date("transaction_date")
    days = F.datediff(d, cut)
    is_event = (F.col("is_cancel") == 1) & (d > cut) & (days <= horizon_days)
    g = transactions.groupBy("msno").agg(F.min(F.when(is_event, days)).alias("_ev"))
    return g.select("msno",
                    F.coalesce(F.col("_ev"), F.lit(horizon_days)).cast("double").alias("duration_days"),
                    F.col("_ev").isNotNull().cast("bigint").alias("event_observed"))


SURVIVAL_LABELS_SQL = f"""
SELECT msno,
  CAST(coalesce(min(CASE WHEN is_cancel = 1 AND {_D.format(c='transaction_date')} > DATE '2017-02-28'
       AND date_diff('day', DATE '2017-02-28', {_D.format(c='transaction_date')}) <= 90
       THEN date_diff('day', DATE '2017-02-28', {_D.format(c='transaction_date')}) END), 90) AS DOUBLE) AS duration_days,
  CAST(CASE WHEN min(CASE WHEN is_cancel = 1 AND {_D.format(c='transaction_date')} > DATE '2017-02-28'
       AND date_diff('day', DATE '2017-02-28', {_D.format(c='transaction_date')}) <= 90 THEN 1 END) IS NULL THEN 0 ELSE 1 END AS BIGINT) AS event_observed
FROM transactions GROUP BY msno
"""


def renewal_churn_labels(transactions: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                         horizon_days: int = 30) -> DataFrame:
    """Churn labels from payments alone, for months without a label file.

    Labelled are members whose membership, by their latest transaction up to the cutoff, expires within
    the horizon after it. They churned unless they paid again no later than a horizon after the expiry.
    """
    if horizon_days <= 0:
        raise ValueError("horizon_days must be positive")
    cut = _cut(cutoff)
    paid, expires = yyyymmdd_to_date("transaction_date"), yyyymmdd_to_date("membership_expire_date")
    latest = F.max(F.when((paid <= cut) & expires.isNotNull(), F.struct(paid.alias("paid"), expires.alias("expires"))))
    g = (transactions.where(dated_before("transaction_date", as_date(cutoff) + dt.timedelta(days=2 * horizon_days + 1)))
         .groupBy("msno").agg(latest.alias("_last"), F.min(F.when((paid > cut) & (F.col("is_cancel") == 0), paid)).alias("_next")))
    rows = g.select("msno", F.col("_last.expires").alias("expires_on"), "_next") \
        .where((F.col("expires_on") > cut) & (F.col("expires_on") <= F.date_add(cut, horizon_days)))
    renewed = F.when(F.col("_next") <= F.date_add("expires_on", horizon_days), F.col("_next"))
    return rows.select("msno", "expires_on", renewed.alias("renewed_on"), renewed.isNull().cast("bigint").alias("is_churn"))


RENEWAL_CHURN_LABELS_SQL = f"""
WITH t AS (SELECT msno, {_D.format(c='transaction_date')} AS paid, {_D.format(c='membership_expire_date')} AS expires, is_cancel
           FROM transactions),
x AS (SELECT msno, expires AS expires_on FROM t WHERE paid <= DATE '2017-02-28' AND expires IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY msno ORDER BY paid DESC, expires DESC) = 1)
SELECT x.msno, x.expires_on, min(t.paid) AS renewed_on, CAST(min(t.paid) IS NULL AS BIGINT) AS is_churn
FROM x LEFT JOIN t ON t.msno = x.msno AND t.is_cancel = 0 AND t.paid > DATE '2017-02-28' AND t.paid <= x.expires_on + 30
WHERE x.expires_on > DATE '2017-02-28' AND x.expires_on <= DATE '2017-02-28' + 30 GROUP BY 1, 2
"""
