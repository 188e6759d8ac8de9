"""Learners compared on the whole experiment, each customer scored by models that never saw it."""

from __future__ import annotations

import os

import pytest
from retention.plans import model_jobs as mj


def test_unknown_learner(spark, base):
    with pytest.raises(ValueError):
        mj.uplift_learner_comparison(spark, base, ["t_learner", "bogus"])
