"""The gold job against its brute-force SQL in DuckDB, on landed and odd tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from schoolreach import jobs
from schoolreach.plans.gold import build_gold
KEY = ["school_id", "latitude", "longitude", "total_students", "total_teachers", "school_name",
       "state_name", "district_name", "school_category"]


def ordered(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(KEY, na_position="first").reset_index(drop=True)


def test_gold_types(spark, data_dir):
    gold = build_gold(spark.read.parquet(f"{data_dir}/sf0.001/school_register.parquet"))
    assert [f"{f.name} {f.dataType.simpleString()}" for f in gold.schema.fields] == [
        "school_id string", "school_name string", "state_name string", "district_name string",
        "total_students double", "total_teachers double", "latitude double", "longitude double",
        "distance_km double", "PTR double", "is_desert boolean", "is_zombie boolean",
        "fragility_score int", "school_category string",
    ]


def test_missing_register_names_the_input(spark, scratch):
    with pytest.raises(FileNotFoundError, match="school_register"):
        jobs.build_gold(spark, f"{scratch}/no-such-folder", f"{scratch}/gold-out")


def test_build_gold_writes_and_reruns(spark, data_dir, scratch):
    out = f"{scratch}/gold-rerun"
    first = jobs.run_build_gold(spark, str(data_dir / "sf0.001"), out)
    second = jobs.run_build_gold(spark, str(data_dir / "sf0.001"), out)
    assert first == second
    assert first.rows_read == first.rows_kept + first.rows_dropped
    assert spark.read.parquet(out).count() == first.primary


GOLD_LATEST_SQL = (Path(jobs.__file__).parent / "plans" / "gold_latest_table.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gold_latest_matches_sql(spark, data_dir, scale):
    from schoolreach.plans.changes import gold_latest
    folder = data_dir / scale
    got = ordered(gold_latest(spark.read.parquet(f"{folder}/school_register.parquet")).toPandas())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW school_register AS SELECT * FROM read_parquet('{folder}/school_register.parquet')")
    want = ordered(con.execute(GOLD_LATEST_SQL).df())
    assert list(got.school_id) == list(want.school_id)
    assert np.allclose(got.distance_km.to_numpy(), want.distance_km.to_numpy(), rtol=1e-12, atol=1e-9)
    assert (got.fragility_score.to_numpy() == want.fragility_score.to_numpy()).all()
