"""Saved gold comes back exactly; area reports agree with each other and with hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from schoolreach import jobs
from schoolreach.plans.dashboard import ViewSpec
from schoolreach.plans.reports import district_summary, gold_by_block
from schoolreach.sources.gold_csv import (
    GOLD_SCHEMA, read_gold_by_state, read_gold_csv, write_gold_by_state, write_gold_csv,
)


def school(code, name, state, district="Central", distance=1.5, desert=False, zombie=False, score=10):
    return (code, name, state, district, 120.0, 3.0, 20.5, 78.1, distance, 40.0, desert, zombie, score, "Primary")


# Invented schools with awkward names and states.
SCHOOLS = [
    school("001", 'Hill, "Upper"', "Alpha "), school("001", 'Hill, "Upper"', "Alpha "),
    school("002", "Line\nbreak", ""), school("003", "", None), school("004", None, "_none/=%"),
    school("005", " spaced ", "none", distance=0.1 + 0.2), school("006", "\u0905", "ALPHA"),
]


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame(SCHOOLS, GOLD_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_keeps_every_text(spark, gold, tmp_path):
    write_gold_csv(gold, str(tmp_path / "csv"))
    assert rows(read_gold_csv(spark, str(tmp_path / "csv"))) == sorted(SCHOOLS, key=repr)


def test_states_have_their_own_folders(spark, gold, tmp_path):
    path = str(tmp_path / "states")
    write_gold_by_state(gold, path)
    assert rows(read_gold_by_state(spark, path)) == sorted(SCHOOLS, key=repr)
    for state in {s[2] for s in SCHOOLS}:
        assert rows(read_gold_by_state(spark, path, state)) == sorted([s for s in SCHOOLS if s[2] == state], key=repr)


def test_saved_view_reads_one_state(spark, gold, tmp_path):
    path = str(tmp_path / "served")
    flagged = [school("007", "Far", "Beta", distance=9.0, desert=True), school("008", "Far", "Gamma", desert=True)]
    write_gold_by_state(gold.union(spark.createDataFrame(flagged, GOLD_SCHEMA)), path)
    view = jobs.saved_view(spark, path, ViewSpec(state="Beta"))
    assert rows(view) == flagged[:1]
    assert "PartitionFilters: [isnotnull(state_folder" in view._jdf.queryExecution().toString()


def test_block_figures_by_hand(spark):
    made = [
        school("1", "a", "S", "D", 2.0, True, False, 10) + ("B1",), school("2", "b", "S", "D", 4.0, True, True, 30) + ("B1",),
        school("3", "c", "S", "D", 6.0) + (None,), school("4", "d", "S", "E", 8.0) + ("B1",), school("5", "e", "S", "D") + ("",),
    ]
    got = {(r[1], r[2]): tuple(r[3:9]) for r in gold_by_block(
        spark.createDataFrame(made, GOLD_SCHEMA + ", block_name STRING")).collect()}
    assert got[("D", "B1")] == (2, 2, 1, 3.0, 40.0, 20.0)
    assert got[("D", None)] == (1, 0, 0, 6.0, 40.0, 10.0)
    assert set(got) == {("D", "B1"), ("D", None), ("D", ""), ("E", "B1")}


def test_blocks_add_up_to_their_districts(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    counts = ["schools", "deserts", "zombies"]
    keys = ["state_name", "district_name"]
    blocks = jobs.gold_by_block(spark, folder).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    assert rows(blocks) == rows(district_summary(jobs.gold(spark, folder)).select(*keys, *counts))


def test_state_view_needs_saved_gold(spark, data_dir, tmp_path):
    folder, path = str(data_dir / "sf0.001"), str(tmp_path / "saved")
    with pytest.raises(FileNotFoundError, match=path):
        jobs.state_view_from_saved_gold(spark, folder, path)
    jobs.write_gold_partitioned(spark, folder, path)
    served = rows(jobs.state_view_from_saved_gold(spark, "no such register", path))
    wanted = jobs.gold(spark, folder).where(f"state_name = '{jobs.CHOSEN_STATE}' AND is_desert AND PTR BETWEEN 0 AND 100")
    assert served == rows(wanted) and served
    assert rows(jobs.state_view_from_saved_gold(spark, folder)) == served
