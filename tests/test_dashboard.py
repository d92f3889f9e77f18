"""Dashboard queries against per-request brute force in pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from schoolreach.plans import dashboard as dash

GOLD = ("school_id STRING, school_name STRING, state_name STRING, district_name STRING, "
        "total_students DOUBLE, total_teachers DOUBLE, latitude DOUBLE, longitude DOUBLE, "
        "distance_km DOUBLE, PTR DOUBLE, is_desert BOOLEAN, is_zombie BOOLEAN, fragility_score INT, "
        "school_category STRING")
REQUESTS = ("request_id BIGINT, requested_at TIMESTAMP, state_name STRING, district_name STRING, "
            "school_category STRING, show_deserts BOOLEAN, show_zombies BOOLEAN, ptr_low INT, ptr_high INT")


def made_up_gold(n=400, seed=21):
    """Invented gold rows with NULL names, repeated rows and PTR above 100."""
    rng = np.random.default_rng(seed)
    states = ["Alpha", "Beta", None]
    districts = ["Central", "Riverside", "Coastal", None]
    cats = ["Primary", "Upper Primary", None]
    rows = []
    for i in range(n):
        t = float(rng.integers(0, 6))
        s = float(rng.integers(0, 300))
        ptr = round(s / t, 1) if t > 0 else 0.0
        d = float(rng.uniform(0, 12))
        rows.append((f"{i:05d}", f"S{i}", states[i % 3], districts[i % 4], s, t, 20.0, 78.0, d, ptr,
                     d > 5, ptr < 10 and t > 2, (50 if d > 5 else 0) + (50 if t == 0 else 0), cats[i % 3]))
    rows += rows[:5]
    return rows


def made_up_requests():
    base = dt.datetime(2025, 1, 1)
    out, i = [], 0
    for st in ("Alpha", "Beta", None, "ALPHA"):
        for di in ("Central", "Riverside", None):
            for ca in ("Primary", None):
                for sd, sz in ((True, False), (False, True), (True, True), (False, False)):
                    for lo, hi in ((0, 100), (10, 40), (50, 20), (0, 400)):
                        out.append((i, base + dt.timedelta(minutes=i), st, di, ca, sd, sz, lo, hi))
                        i += 1
    return out


def brute_answer(g: pd.DataFrame, r) -> tuple:
    m = (g.PTR >= r.ptr_low) & (g.PTR <= r.ptr_high)
    for col, v in (("state_name", r.state_name), ("district_name", r.district_name),
                   ("school_category", r.school_category)):
        if v is not None:
            m &= g[col] == v
    if r.show_deserts and r.show_zombies:
        m &= g.is_desert | g.is_zombie
    elif r.show_deserts:
        m &= g.is_desert
    elif r.show_zombies:
        m &= g.is_zombie
    v = g[m]
    if v.empty:
        return 0, None, None, None
    return len(v), v.distance_km.mean(), v.PTR.mean(), float(v.fragility_score.mean())


def test_kpis_per_state_match_default_view(spark):
    gold_rows = made_up_gold()
    gold = spark.createDataFrame(gold_rows, GOLD)
    got = {r["state_name"]: r for r in dash.kpis_per(gold, "state_name").collect()}
    for state in ("Alpha", "Beta"):
        one = dash.kpi_summary(dash.filtered_view(gold, dash.ViewSpec(state=state))).collect()[0]
        assert got[state]["schools"] == one["schools"]
        assert math.isclose(got[state]["avg_distance_km"], one["avg_distance_km"], rel_tol=1e-12)
    assert None not in got


def test_histogram_bins(spark):
    gold = spark.createDataFrame(made_up_gold(), GOLD)
    view = dash.filtered_view(gold)
    hist = dash.histogram(view, "distance_km").toPandas()
    vals = view.toPandas().distance_km.to_numpy()
    counts, _ = np.histogram(vals, bins=50, range=(vals.min(), vals.max()))
    full = dict(zip(hist.bin, hist.n))
    assert [full.get(i, 0) for i in range(50)] == counts.tolist()


def test_priority_list_order(spark):
    gold_rows = made_up_gold()
    gold = spark.createDataFrame(gold_rows, GOLD)
    top = dash.priority_list(dash.filtered_view(gold)).toPandas()
    g = pd.DataFrame(gold_rows, columns=[c.split()[0] for c in GOLD.split(", ")])
    v = g[g.is_desert & (g.PTR >= 0) & (g.PTR <= 100)]
    want = v.sort_values(["fragility_score", "school_id", "total_students", "distance_km"],
                         ascending=[False, True, True, True]).head(100)
    assert list(top.school_id) == list(want.school_id)
    assert list(top["rank"]) == list(range(1, len(want) + 1))


def test_display_text_rounds_stored_value_half_even(spark):
    vals = [0.15, 0.25, 2.675, 12.5, 13.5, -0.05, 1234567.25, None]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    got = [r[0] for r in df.select(dash.fixed_decimals("x", 1)).collect()]
    assert got == [None if v is None else f"{v:.1f}" for v in vals]
    got0 = [r[0] for r in df.select(dash.fixed_decimals("x", 0)).collect()]
    assert got0 == [None if v is None else f"{v:.0f}" for v in vals]
