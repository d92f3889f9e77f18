"""The change report between two gold tables."""

from schoolreach.plans.changes import status_changes

GOLD = "school_id STRING, distance_km DOUBLE, is_desert BOOLEAN, fragility_score INT"


def test_status_changes(spark):
    before = spark.createDataFrame([
        ("a", 1.0, False, 0), ("b", 6.0, True, 50), ("c", 2.0, False, 0), ("d", 3.0, False, 0),
    ], GOLD)
    after = spark.createDataFrame([
        ("a", 1.0 + 1e-13, False, 0),   # within tolerance: unchanged
        ("b", 4.0, False, 0),           # no longer a desert
        ("c", 2.5, False, 0),           # farther, same flags
        ("e", 9.0, True, 50),           # new
    ], GOLD)
    got = {r["school_id"]: r for r in status_changes(before, after).collect()}
    assert {k: r["change"] for k, r in got.items()} == {
        "b": "changed", "c": "changed", "d": "removed", "e": "added"}
    assert got["d"]["after_distance_km"] is None and got["e"]["before_score"] is None
    assert got["b"]["before_is_desert"] is True and got["b"]["after_is_desert"] is False
