"""Forests against splits tried by hand, on other layouts and read back."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
from adlens.plans import models

NAMES, LABELS = ("campaign", "age"), {"age": 4}


def made_up_rows(spark, count: int):
    draw = random.Random(3)
    rows = []
    for k in range(count):
        campaign, age = draw.randrange(6), draw.randrange(4)
        rows.append((k, campaign, float(age), float(10 * campaign + (0, 40, 5, 30)[age] + draw.randrange(5))))
    return spark.createDataFrame(rows, "ad_id long, campaign int, age double, label double")


def gained(times, totals, left) -> float:
    a, b = times[left].sum(), times[~left].sum()
    return a * b / (a + b) * (totals[left].sum() / a - totals[~left].sum() / b) ** 2


def test_all_targets_are_predicted_in_the_same_steps(spark, odd_dir):
    plan = models.rf_predict(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("FlatMapCoGroupsInArrow") == 1
