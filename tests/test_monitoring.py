"""Hotspots, closures, monthly summaries and the stream of current rows against plain versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from schoolreach.plans import monitoring
from schoolreach.streaming import current

PLACE = "school_id string, latitude double, longitude double, total_students double, is_desert boolean"


def km(a, b):
    p, q, d = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def made_up(seed, n, spread):
    chance = random.Random(seed)
    rows = [(f"{i:04d}", 10 + chance.gauss(0, spread), chance.choice([20, 179.9]) + chance.gauss(0, spread),
             float(chance.randrange(90)), chance.random() < 0.3) for i in range(n)]
    return rows + [(f"{n + i:04d}", *rows[i][1:]) for i in range(5)]


def test_hotspots(spark):
    rows = made_up(1, 400, 0.4)
    inside = [r for r in rows if abs(r[2]) <= 180]
    n, p = len(inside), sum(r[4] for r in inside) / len(inside)
    cells = defaultdict(lambda: [0, 0])
    for _, lat, lon, _, desert in inside:
        own = cells[math.floor(lat / 0.25), math.floor(lon / 0.25)]
        own[0], own[1] = own[0] + 1, own[1] + desert
    found = {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.isolation_hotspots(spark.createDataFrame(rows, PLACE)).collect()}
    assert set(found) == set(cells) and len(inside) < len(rows)
    for (a, b), own in list(cells.items()):
        near = [cells[a + i, b + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, b + j) in found]
        m, d = sum(c[0] for c in near), sum(c[1] for c in near)
        z = (d - m * p) / math.sqrt(p * (1 - p) * m * (n - m) / (n - 1))
        assert found[a, b][:4] == (*own, m, d) and found[a, b][4] == pytest.approx(z) and found[a, b][5] == (z >= 1.96)


def test_hotspots_without_anything_to_compare(spark):
    rows = [(*r[:4], True) for r in made_up(2, 20, 0.1)]
    assert {tuple(r)[-2:] for r in monitoring.isolation_hotspots(spark.createDataFrame(rows, PLACE)).collect()} == {(None, False)}
    assert monitoring.isolation_hotspots(spark.createDataFrame([], PLACE)).count() == 0


def test_closures(spark):
    primary, secondary = made_up(3, 150, 0.05), made_up(4, 30, 0.05)
    expected = {s[0]: [0, 0.0, []] for s in secondary}
    for p in primary:
        near = sorted((km(p[1:3], s[1:3]), s[0]) for s in secondary)
        if near[0][0] <= 5 < near[1][0]:
            own = expected[near[0][1]]
            own[0], own[1] = own[0] + 1, own[1] + p[3]
            own[2].append(near[1][0])
    found = monitoring.secondary_closure_impact(spark.createDataFrame(primary, PLACE), spark.createDataFrame(secondary, PLACE)).collect()
    assert len(found) == len(secondary) and any(r["new_deserts"] for r in found)
    for r in found:
        deserts, students, after = expected[r["school_id"]]
        assert (r["new_deserts"], r["students"]) == (deserts, students)
        assert r["avg_distance_after_km"] == (pytest.approx(sum(after) / len(after)) if after else None)


def test_submissions(spark):
    chance = random.Random(5)
    months = [dt.datetime(2024, 11, 3), dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 9)]
    rows = [(f"{chance.choice(['01', '27'])}{chance.randrange(3000):05d}", chance.choice(months)) for _ in range(9000)]
    rows += [("99x", months[0]), ("99x", months[3]), ("9", months[1])] + rows[:50]
    register = spark.createDataFrame(rows, "udise_school_code string, loaded_at timestamp")
    found = monitoring.submissions_by_period(monitoring.monthly_submissions(register)).collect()
    firsts = [m.date().replace(day=1) for m in months]
    assert len(found) == 2 * 10 + 3 + 1 and {r["first_month"] for r in found} == set(firsts)
    for r in found:
        own = [c for c, t in rows if c[:2] == r["state_code"] and r["first_month"] <= t.date().replace(day=1) <= r["last_month"]]
        assert r["rows"] == len(own) and abs(r["schools"] - len(set(own))) <= max(1, 0.05 * len(set(own)))


@pytest.mark.parametrize("seed,whole_every", [(6, 16), (7, 2)])
def test_current_rows_for_any_order_of_arrival(spark, tmp_path, monkeypatch, seed, whole_every):
    """Files arrive in two waves, with a restart between."""
    monkeypatch.setattr(current, "WHOLE_EVERY", whole_every)
    chance = random.Random(seed)
    rows = [(f"{chance.randrange(12)}", chance.choice([None, "a", "b"]), chance.choice(["f1", "f2"]),
             dt.datetime(2025, 1, chance.randrange(1, 5))) for _ in range(120)]
    best = {}
    for r in rows:
        rank = (r[3], r[2], r[1] is not None, r[1] or "")
        best[r[0]] = max(best.get(r[0], (rank, r)), (rank, r), key=lambda x: x[0])
    uploads, table, progress = (str(tmp_path / name) for name in ("uploads", "table", "progress"))
    chance.shuffle(rows)
    for wave in (rows[:70], rows[70:]):
        spark.createDataFrame(wave, "udise_school_code string, school_name string, source_file string, loaded_at timestamp").repartition(
            3).write.mode("append").parquet(uploads)
        current.start_current_schools(spark, uploads, table, progress, available_now=True).awaitTermination()
    found = [tuple(r) for r in current.read_current(spark, table).collect()]
    assert sorted(found) == sorted(r for _, r in best.values())
