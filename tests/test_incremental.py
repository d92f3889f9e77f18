"""The incremental gold store against a full rebuild from current rows."""

import datetime as dt

import numpy as np

from schoolreach import jobs
from schoolreach.plans.gold import TEXT_COLUMNS

COLUMNS = ("udise_school_code school_name state_name district_name block_name latitude longitude class_from "
           "class_to school_category school_management rural_urban total_teachers class_students pincode "
           "academic_year source_file").split()


def made_up_register(seed: int = 11, n: int = 90):
    """Invented register rows over three months: new schools, corrections that
    move or re-level a school, dirty rows and a school that turns secondary."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        month = 1 + i % 3
        lat, lon = 20 + rng.uniform(-0.5, 0.5), 78 + rng.uniform(-0.5, 0.5)
        grade = "10" if rng.uniform() < 0.3 else "5"
        code = f"{i % 60:011d}"  # codes 0-29 come again as corrections
        rows.append(dict(
            udise_school_code=code, school_name=f"School {i}", state_name="Alpha", district_name=f"D{i % 4}",
            latitude=f"{lat:.6f}", longitude=f"{lon:.6f}", class_to=grade,
            school_category="Secondary only" if grade == "10" else "Primary",
            total_teachers=str(int(rng.integers(0, 9))), class_students=str(int(rng.integers(0, 400))),
            source_file=f"upload_{month}.csv", loaded_at=dt.datetime(2025, month, 5 + i % 20, 12, 0),
        ))
    rows.append({**rows[0], "latitude": "NA", "loaded_at": dt.datetime(2025, 3, 28)})   # cleaned away
    rows.append({**rows[1], "class_to": "12", "loaded_at": dt.datetime(2025, 3, 28)})    # becomes secondary
    full = [{c: r.get(c) for c in COLUMNS} | {"loaded_at": r["loaded_at"]} for r in rows]
    return full


def test_text_columns_nobody_reads_stay_out_of_gold(spark, tmp_path):
    schema = ", ".join(f"{c} STRING" for c in COLUMNS) + ", loaded_at TIMESTAMP"
    spark.createDataFrame(made_up_register(), schema).write.parquet(f"{tmp_path}/school_register.parquet")
    narrow = jobs.gold(spark, str(tmp_path), texts=())
    assert not set(narrow.columns) & set(TEXT_COLUMNS)
    assert not set(jobs.current_gold(spark, str(tmp_path)).columns) & set(TEXT_COLUMNS)
    whole = jobs.gold(spark, str(tmp_path))
    assert set(TEXT_COLUMNS) < set(whole.columns)
    assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.select(narrow.columns).collect()))
