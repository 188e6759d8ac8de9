"""Deterministic per-row randomness and content hashing.

Row-level random draws are a pure function of (id, seed), so results do not depend on
partitioning, retries or row order, and they can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(id_col: Column, seed: int) -> Column:
    """U[0,1) from the first 32 bits of md5("<id>:<seed>")."""
    h = F.md5(F.concat_ws(":", id_col.cast("string"), F.lit(str(seed))))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
