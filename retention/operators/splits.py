"""Deterministic splits: by date, seeded exact-size random, and stratified k-fold."""

from __future__ import annotations

from fractions import Fraction

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.dates import as_date, yyyymmdd_to_date
from retention.functions.hashing import hash_uniform
from retention.operators.ranking import rank_rows


def temporal_split(members: DataFrame, train_cutoff: str | dt.date = "2016-06-30",
                   val_cutoff: str | dt.date = "2016-12-31") -> DataFrame:
    """train <= c1 < val <= c2 < test by registration date; undated rows are left out."""
    c1, c2 = as_date(train_cutoff), as_date(val_cutoff)
    if c2 <= c1:
        raise ValueError("val_cutoff must be after train_cutoff")
    d = yyyymmdd_to_date("registration_init_time")
    split = (F.when(d <= F.lit(c1), "train").when(d <= F.lit(c2), "val").otherwise("test"))
    return (members.where(d.isNotNull())
            .select("msno", "registration_init_time", split.alias("split")))


TEMPORAL_SPLIT_SQL = """
SELECT msno, registration_init_time,
  CASE WHEN d <= DATE '2016-06-30' THEN 'train' WHEN d <= DATE '2016-12-31' THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, CASE WHEN length(CAST(registration_init_time AS VARCHAR)) = 8
      THEN CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM members)
WHERE d IS NOT NULL
"""


def random_split(ids: DataFrame, id_col: str, fractions=(0.7, 0.15), seed: int = 1337,
                 **rank_opts) -> DataFrame:
    """Exact-size seeded split of distinct ids: floor(f1 n) train, floor((f1+f2) n) - that val.

    Ids are ordered by a hash of (id, seed) -- a seeded permutation independent of row
    order -- and cut at the integer points, so slice sizes are exact.
    """
    f_train, f_val = fractions
    if not (0 < f_train < 1 and 0 <= f_val < 1 and f_train + f_val <= 1):
        raise ValueError("fractions must be positive and sum to at most 1")
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct() \
        .withColumn("_u", hash_uniform(F.col(id_col), seed))
    n = distinct.count()
    ranked = rank_rows(distinct, [], [("_u", False), (id_col, False)], **rank_opts)
    cut1, cut2 = int(Fraction(str(f_train)) * n), int((Fraction(str(f_train)) + Fraction(str(f_val))) * n)
    split = F.when(F.col("rank") <= cut1, "train").when(F.col("rank") <= cut2, "val").otherwise("test")
    return ranked.select(id_col, split.alias("split"))


def stratified_folds(df: DataFrame, id_col: str = "trial_id", n_splits: int = 5,
                     seed: int = 1337, **rank_opts) -> DataFrame:
    """Fold per row, round-robin down a seeded order within each treatment x outcome cell."""
    if n_splits < 2:
        raise ValueError("n_splits must be at least 2")
    valid = df.where(F.col("treatment").isin(0, 1) & F.col("outcome").isin(0, 1)) \
        .withColumn("cell", (F.col("treatment") * 2 + F.col("outcome")).cast("int")) \
        .withColumn("_u", hash_uniform(F.col(id_col), seed))
    ranked = rank_rows(valid, ["cell"], [("_u", False), (id_col, False)], rank_col="_r", **rank_opts)
    return ranked.withColumn("fold", ((F.col("_r") - 1) % n_splits).cast("int")).drop("_u", "_r")
