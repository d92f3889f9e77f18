"""CSV submissions read by header name, and the silver stream with a restart."""

import csv
import io
import os

from schoolreach.config import CSV_NULL_TOKENS, REGISTER_COLUMNS
from schoolreach.plans.silver import SILVER_CSV_COLUMNS, build_silver_from_csv
from schoolreach.sources.csv_files import read_csv_by_header, validate_csv_folder
from schoolreach.streaming import ingest

# Invented submissions: columns in different orders, quoted commas, doubled
# quotes, a line break inside a name, a short record, tokens and a file with
# a header only.
FILES = {
    "a.csv": [
        REGISTER_COLUMNS + ("pincode",),
        ("00100000001", 'Hill, "Upper" School', "Alpha", "Central", "20.5", "78.1", "5", "Primary", "3", "120", "1"),
        ("00100000002", "Line\nbreak school", "Alpha", "Central", " 20.6 ", "78.2", "10", "Secondary", "NA", "1,204"),
        ("00100000003", "", "Alpha", "Coastal", "0", "78.3", "8", "Primary", "2", "40", ""),
    ],
    "b.csv": [
        tuple(reversed(REGISTER_COLUMNS)),
        ("55", "4", "Composite", "12", "77.9", "21.0", "Riverside", "Beta", "Riverside High", "00200000001"),
        ("", "", "primary", "4", "N/A", "21.1", "Riverside", "Beta", "Zero School", "00200000002"),
    ],
    "c.csv": [REGISTER_COLUMNS],
}


def write_folder(root, names):
    os.makedirs(root, exist_ok=True)
    for name in names:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerows(FILES[name])
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(buf.getvalue().rstrip("\n"))


def expected_rows(names, columns):
    out = []
    for name in names:
        header, *records = FILES[name]
        for rec in records:
            row = dict(zip(header, rec))
            vals = []
            for c in columns:
                v = row.get(c)
                vals.append(None if v is None or v in CSV_NULL_TOKENS else v)
            out.append(tuple(vals))
    return sorted(out, key=repr)


def test_read_by_header_matches_python_csv(spark, scratch):
    folder = f"{scratch}/csv-by-header"
    write_folder(folder, FILES)
    got = read_csv_by_header(spark, folder, REGISTER_COLUMNS).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected_rows(FILES, REGISTER_COLUMNS)


def test_validation_counts_short_records(spark, scratch):
    folder = f"{scratch}/csv-validate"
    write_folder(folder, FILES)
    got = {r["file_name"]: r for r in validate_csv_folder(spark, folder).collect()}
    assert got["a.csv"]["columns"] == 11 and got["a.csv"]["short"] == 1 and got["a.csv"]["records"] == 3
    assert got["b.csv"]["ok"] and got["c.csv"]["records"] == 0 and got["c.csv"]["ok"]


def test_silver_stream_survives_restart(spark, scratch):
    landing, silver, ckpt = f"{scratch}/land", f"{scratch}/silver-stream", f"{scratch}/silver-ckpt"
    write_folder(landing, ["a.csv"])
    ingest.ingest_available_csv(spark, landing, silver, ckpt)
    write_folder(landing, ["b.csv", "c.csv"])
    ingest.ingest_available_csv(spark, landing, silver, ckpt)
    ingest.ingest_available_csv(spark, landing, silver, ckpt)   # nothing new: no repeats
    streamed = ingest.read_silver(spark, silver).select(*SILVER_CSV_COLUMNS)
    batch_folder = f"{scratch}/csv-batch"
    write_folder(batch_folder, FILES)
    build_silver_from_csv(spark, batch_folder, f"{scratch}/silver-batch")
    batch = spark.read.parquet(f"{scratch}/silver-batch").select(*SILVER_CSV_COLUMNS)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    assert streamed.count() == 3


def test_small_files_share_a_batch(spark, scratch):
    landing, silver = f"{scratch}/small-files", f"{scratch}/small-files-silver"
    write_folder(landing, FILES)
    ingest.ingest_available_csv(spark, landing, silver, f"{scratch}/small-files-ckpt")
    assert [name for name in os.listdir(silver) if name.startswith("batch-")] == ["batch-0000000000"]
    assert ingest.read_silver(spark, silver).count() == 3


def test_waiting_requests_share_a_batch(spark, scratch):
    gold = spark.createDataFrame(
        [("a", "S", "D", "C", 6.0, 12.0, True, False, 50), ("b", "S", "D", "C", 1.0, 30.0, False, False, 0)],
        "school_id STRING, state_name STRING, district_name STRING, school_category STRING, distance_km DOUBLE, "
        "PTR DOUBLE, is_desert BOOLEAN, is_zombie BOOLEAN, fragility_score INT")
    landing, out = f"{scratch}/requests", f"{scratch}/request-answers"
    requests = spark.range(6, numPartitions=3).selectExpr(
        "id AS request_id", "timestamp '2026-01-01' AS requested_at", "'S' AS state_name", "string(null) AS district_name",
        "string(null) AS school_category", "id % 2 = 0 AS show_deserts", "false AS show_zombies", "0 AS ptr_low", "100 AS ptr_high")
    requests.write.parquet(landing)
    ingest.answer_available_requests(spark, gold, landing, out, f"{scratch}/request-ckpt")
    assert [name for name in os.listdir(out) if name.startswith("batch-")] == ["batch-0000000000"]
    answers = {r["request_id"]: r["schools"] for r in ingest.read_answers(spark, out).collect()}
    assert answers == {i: 1 if i % 2 == 0 else 2 for i in range(6)}
