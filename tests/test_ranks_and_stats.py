import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardlake.operators.ranks import exact_quantiles, percent_rank_nulls_last, value_positions
from wardlake.operators.tiers import attach_tier


def test_percent_rank_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, "g", 10.0), (2, "g", 20.0), (3, "g", 20.0), (4, "g", None), (5, "g", None)], "id int, g string, v double")
    got = {r.id: r.p for r in percent_rank_nulls_last(df, "v", ["g"], "p").collect()}
    assert got == {1: 0.0, 2: 0.25, 3: 0.25, 4: 0.75, 5: 0.75}


def brute_percent_rank(rows):
    out = {}
    groups = {}
    for i, g, v in rows:
        groups.setdefault(g, []).append((i, v))
    for g, members in groups.items():
        n = len(members)
        for i, v in members:
            if n == 1:
                out[i] = 0.0
                continue
            if v is None:
                below = sum(1 for _, w in members if w is not None)
            else:
                below = sum(1 for _, w in members if w is not None and w < v)
            out[i] = below / (n - 1)
    return out


def test_percent_rank_matches_brute_force_with_null_groups_and_ties(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        g = rng.choice(["a", "b", None, "c"]) if i % 50 else "solo%d" % i
        v = rng.choice([None, float(rng.randint(0, 40)), rng.random() * 100])
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: r.p for r in percent_rank_nulls_last(df, "v", ["g"], "p").collect()}
    want = brute_percent_rank(rows)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-12) for k in want)


def test_value_positions_over_many_partitions_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.integers(0, 30, 2000), rng.normal(0, 1, 3000)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    pos = {r.v: (r.n_below, r.n_eq) for r in value_positions(df, "v").collect()}
    s = np.sort(values)
    for v, (below, eq) in list(pos.items())[:300]:
        assert below == int(np.searchsorted(s, v, "left"))
        assert eq == int(np.searchsorted(s, v, "right") - np.searchsorted(s, v, "left"))


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", None]), float(rng.randint(0, 500))) for _ in range(900)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        want = np.quantile(part["v"].to_numpy(), [0.25, 0.5, 0.75])
        assert np.allclose(got[key], want)


def test_tier_lookup_bands(spark):
    # tier thresholds made up for the test
    tiers = spark.createDataFrame(
        [(37.75, "Good", 0.01), (46.5, "Excellent", 0.02), (0.0, "High Risk", -0.01), (22.33, "Average", 0.0)],
        "min_score double, tier_label string, adjustment_rate double",
    )
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([46.5, 46.49, 22.33, 0.0, -1.0, None])], "id int, s double")
    got = {r.id: r.tier_label for r in attach_tier(scores, "s", tiers).collect()}
    assert got == {0: "Excellent", 1: "Good", 2: "Average", 3: "High Risk", 4: None, 5: None}
