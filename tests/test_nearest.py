"""The distributed nearest-neighbour joins against a brute-force search."""

import math

import numpy as np
import pytest

from schoolreach.operators import nearest
from schoolreach.operators.nearest import k_nearest, knn_join, nearest_join

R = 6371.0


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi, dlmb = p2 - p1, np.radians(lon2) - np.radians(lon1)
    h = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlmb / 2) ** 2
    return 2 * R * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def brute(points, targets, k, metric="haversine"):
    """Per distinct point: the k best (distance, id) over all targets."""
    out = {}
    t_lat = np.array([t[1] for t in targets])
    t_lon = np.array([t[2] for t in targets])
    ids = [t[0] for t in targets]
    for lat, lon in {(p[1], p[2]) for p in points}:
        if metric == "haversine":
            d = haversine(lat, lon, t_lat, t_lon)
        else:
            d = np.sqrt((t_lat - lat) ** 2 + (t_lon - lon) ** 2)
        ranked = sorted(zip(d.tolist(), ids, t_lat.tolist(), t_lon.tolist()))
        seen, best = set(), []
        for row in ranked:
            if (row[1], row[2], row[3]) in seen:
                continue
            seen.add((row[1], row[2], row[3]))
            best.append(row)
        out[(lat, lon)] = best[:k]
    return out


def made_up_points(n, seed, spread=3.0):
    """Random schools: a dense city, scattered towns and awkward places."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        kind = rng.integers(0, 10)
        if kind < 4:   # dense city
            lat, lon = 19.0 + rng.normal(0, 0.03), 72.8 + rng.normal(0, 0.03)
        elif kind < 8:  # country-wide spread
            lat, lon = rng.uniform(8, 8 + spread * 10), rng.uniform(68, 68 + spread * 10)
        else:          # poles, antimeridian, swapped coordinates
            lat, lon = [(89.99, 10.0), (-89.5, -170.0), (0.1, 179.99), (0.1, -179.99),
                        (95.0, 21.0), (77.2, 28.6)][int(rng.integers(0, 6))]
            lat += rng.normal(0, 0.01)
        rows.append((f"S{seed}-{i:05d}", float(round(lat, 6)), float(round(lon, 6))))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "school_id string, latitude double, longitude double")


@pytest.mark.parametrize("k", [1, 3])
def test_k_nearest_matches_brute_force(spark, k):
    points = made_up_points(600, seed=1)
    targets = made_up_points(150, seed=2)
    # Repeated target positions with different ids: ties go to the smaller id.
    targets += [("A-dup", targets[0][1], targets[0][2]), ("Z-dup", targets[0][1], targets[0][2])]
    points += [("P-on-target", targets[0][1], targets[0][2])]
    got = k_nearest(frame(spark, points), frame(spark, targets), k=k).collect()
    expected = brute(points, targets, k)
    by_point = {}
    for r in got:
        by_point.setdefault((r["_p_lat"], r["_p_lon"]), []).append(r)
    assert set(by_point) == set(expected)
    for key, rows in by_point.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(expected[key]) + 1))
        for r, e in zip(rows, expected[key]):
            assert math.isclose(r["distance"], e[0], rel_tol=1e-12, abs_tol=1e-9)
            if abs(r["distance"] - e[0]) < 1e-12:
                assert r["_t_id"] == e[1] or abs(
                    haversine(key[0], key[1], r["_t_lat"], r["_t_lon"]) - e[0]) < 1e-9


def test_planar_metric_matches_brute_force(spark):
    points = made_up_points(300, seed=3)
    targets = made_up_points(80, seed=4)
    got = k_nearest(frame(spark, points), frame(spark, targets), k=1, metric="planar").collect()
    expected = brute(points, targets, 1, metric="planar")
    assert len(got) == len(expected)
    for r in got:
        assert math.isclose(r["distance"], expected[(r["_p_lat"], r["_p_lon"])][0][0], abs_tol=1e-9)


def test_nearest_join_keeps_every_row(spark):
    points = made_up_points(200, seed=5)
    points += [points[0], points[0], ("no-coordinates", None, None)]
    targets = made_up_points(40, seed=6)
    out = nearest_join(frame(spark, points), frame(spark, targets)).collect()
    assert len(out) == len(points)
    missing = [r for r in out if r["school_id"] == "no-coordinates"]
    assert missing[0]["nearest_id"] is None and missing[0]["distance_km"] is None
    expected = brute([p for p in points if p[1] is not None], targets, 1)
    for r in out:
        if r["latitude"] is not None:
            best = expected[(r["latitude"], r["longitude"])][0]
            assert math.isclose(r["distance_km"], best[0], abs_tol=1e-9)
            assert r["nearest_id"] == best[1]


def test_knn_join_with_fewer_targets_than_k(spark):
    points = made_up_points(20, seed=7)
    targets = made_up_points(2, seed=8)
    out = knn_join(frame(spark, points), frame(spark, targets), k=3).collect()
    assert len(out) == 2 * len(points)
    assert {r["rank"] for r in out} == {1, 2}


def test_no_targets_is_an_error(spark):
    with pytest.raises(ValueError):
        k_nearest(frame(spark, made_up_points(5, seed=9)), frame(spark, []), k=1).collect()


def test_points_find_their_leaf_without_a_shuffle(spark):
    split = spark.createDataFrame([(0, 0, 0), (1, 1, 1)], "level int, cx long, cy long")
    rows = spark.createDataFrame([(0, 0, 0), (1, 1, 1), (2, 2, 3), (3, 4, 6), (0, 5, 5), (1, 0, 1)], split.schema)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        leaves = nearest._in_leaves(rows, split, nearest._METRICS["planar"])
        assert "hashpartitioning" not in leaves._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in leaves.collect()} == {(2, 2, 3), (0, 5, 5), (1, 0, 1)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_many_points_around_few_targets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BATCH", 20)
    points = [(f"P{i}", 20.0 + i / 1e4, 75.0) for i in range(200)]
    targets = [(f"T{i}", 20.0 + i / 1e3, 75.001) for i in range(20)]
    got = k_nearest(frame(spark, points), frame(spark, targets), k=1).collect()
    expected = brute(points, targets, 1)
    assert len(got) == len(points)
    assert all(math.isclose(r["distance"], expected[(r["_p_lat"], r["_p_lon"])][0][0], abs_tol=1e-9) for r in got)


def test_schools_are_not_joined_back_to_the_search(spark):
    points, targets = made_up_points(50, seed=10), made_up_points(20, seed=11)
    found = nearest_join(frame(spark, points), frame(spark, targets))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_boxes_that_a_remote_point_meets_are_not_sorted(spark, monkeypatch):
    plans = []

    def kept(df, keep=nearest.materialize):
        if "bound" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(nearest, "materialize", kept)
    # A crowded town, and schools some way off that their own cells leave without a target.
    targets = [(f"T{i:04d}", 20.0 + i % 40 / 1e3, 75.0 + i // 40 / 1e3) for i in range(1600)]
    points = [(f"P{i}", 20.06 + i / 1e3, 75.1 + i / 1e2) for i in range(20)]
    got = k_nearest(frame(spark, points), frame(spark, targets), k=2).collect()
    assert plans and not any("Window" in plan for plan in plans)
    expected = brute(points, targets, 2)
    assert len(got) == 2 * len(points)
    for r in got:
        assert math.isclose(r["distance"], expected[(r["_p_lat"], r["_p_lon"])][r["rank"] - 1][0], abs_tol=1e-9)


def test_few_points_are_compared_with_every_target(spark):
    schema = "school_id STRING, latitude DOUBLE, longitude DOUBLE"
    points = made_up_points(150, 5) + [("lost", None, 70.0)]
    targets = made_up_points(60, 6)
    targets += [("A-twin", *targets[0][1:]), ("no place", 20.0, None)]
    p, t = (spark.createDataFrame(rows, schema) for rows in (points, targets))
    few = nearest_join(p, t, n_points=len(points)).collect()
    assert len(few) == len(points)
    assert sorted(map(str, few)) == sorted(map(str, nearest_join(p, t).collect()))
