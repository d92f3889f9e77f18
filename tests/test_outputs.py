"""Outputs and kept results follow their input; reports worked out by hand or from the tables."""

import pytest
from pyspark.sql import functions as F

from schoolreach import jobs
from schoolreach.sources.csv_files import read_csv_by_header, validate_csv_folder


def test_new_uploads_change_the_next_gold(spark, data_dir, tmp_path):
    register = spark.read.parquet(str(data_dir / "sf0.001" / "school_register.parquet"))
    folder = str(tmp_path / "landed")
    first = register.where("academic_year = '2023-24'")
    first.write.parquet(f"{folder}/school_register.parquet")
    before = jobs.gold_detail(spark, folder).count()
    register.where("academic_year = '2024-25'").write.mode("append").parquet(f"{folder}/school_register.parquet")
    assert jobs.gold_detail(spark, folder).count() > before


def test_blank_header_cells_keep_their_place(spark, tmp_path):
    # A made-up file with an unnamed index column in front.
    (tmp_path / "a.csv").write_text(",name, ,code\n0,North,x,77\n1,South,y,78\n")
    rows = read_csv_by_header(spark, str(tmp_path), ["code", "name"], required=("code", "name"))
    assert sorted(map(tuple, rows.collect())) == [("77", "North"), ("78", "South")]


def test_silver_of_the_register_is_written(spark, data_dir, tmp_path):
    path = str(tmp_path / "silver")
    silver = jobs.silver_from_register(spark, str(data_dir / "sf0.001"), path)
    assert silver.count() == spark.read.parquet(path).count() > 0


def test_secondary_load_moves_every_pupil_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    load = jobs.secondary_load(spark, folder)
    latest = jobs.build_gold_latest(spark, folder).agg(F.count("*"), F.sum("total_students")).first()
    total = load.agg(F.sum("primaries"), F.sum("moved_students"), F.count("*"), F.count_distinct("school_id")).first()
    assert total[0] == latest[0] and total[1] == pytest.approx(latest[1]) and total[2] == total[3]


def test_wide_files_and_long_quoted_text_are_read_whole(spark, tmp_path):
    # Made-up submissions: 90 columns with the wanted ones last, and a quoted name of 40,000 characters.
    extra = [f"x{i}" for i in range(88)]
    long_name = "North, " * 6000
    (tmp_path / "wide file.csv").write_text(
        ",".join([*extra, '"code"', "name"]) + "\n" + ",".join(["1"] * 88 + ["77", f'"{long_name}"']) + "\n")
    (tmp_path / "narrow.csv").write_text("name,code\nSouth,78,9\nEast\n")
    rows = read_csv_by_header(spark, str(tmp_path), ["code", "name"], required=("code", "name"))
    assert set(map(tuple, rows.collect())) == {("77", long_name), ("78", "South"), (None, "East")}
    facts = {r["file_name"]: r for r in validate_csv_folder(spark, str(tmp_path), ("code", "grade")).collect()}
    narrow = facts["narrow.csv"]
    assert (narrow["columns"], narrow["records"], narrow["short"], narrow["long"]) == (2, 2, 1, 1)
    assert narrow["missing"] == ["grade"] and {r["columns"] for r in facts.values()} == {2, 90}
