"""The silver layer: typed coordinates and teacher counts, unusable rows removed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, EXTRA_CSV_COLUMNS, REGISTER_COLUMNS, Rules
from ..functions.numbers import parse_count
from ..operators.cleaning import typed_silver, usable_coordinates
from ..sources.csv_files import read_csv_by_header
from ..sources.tables import read_parquet, write_parquet
from .gold import GoldReport, build_gold

# Columns of a silver table built from CSV files, in order.
SILVER_CSV_COLUMNS = REGISTER_COLUMNS + EXTRA_CSV_COLUMNS


@dataclass
class SilverReport:
    """Row counts of one silver build."""

    rows_read: int
    rows_kept: int
    rows_dropped: int


def silver_with_report(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Silver rows of ``rows`` plus an observation counting rows read and kept.

    The counts are gathered while the rows are written, with no extra pass.
    """
    obs = Observation("silver_rows")
    observed = rows.observe(
        obs, F.count(F.lit(1)).alias("read"), F.count_if(usable_coordinates()).alias("kept")
    )
    return typed_silver(observed), obs


def report_of(obs: Observation) -> SilverReport:
    m = obs.get
    return SilverReport(rows_read=m["read"], rows_kept=m["kept"], rows_dropped=m["read"] - m["kept"])


def write_silver(rows: DataFrame, silver_path: str) -> SilverReport:
    """Write silver of ``rows`` as Parquet, replacing earlier output; report counts."""
    silver, obs = silver_with_report(rows)
    write_parquet(silver, silver_path)
    return report_of(obs)


def read_csv_register(spark, csv_folder: str) -> DataFrame:
    """All register columns of the CSV files under ``csv_folder``, as text."""
    return read_csv_by_header(spark, csv_folder, SILVER_CSV_COLUMNS)


def build_silver_from_csv(spark, csv_folder: str, silver_path: str) -> SilverReport:
    """CSV submissions to a silver Parquet table at ``silver_path``."""
    return write_silver(read_csv_register(spark, csv_folder), silver_path)


def gold_from_silver(silver: DataFrame, rules: Rules = DEFAULT_RULES,
                     report: list | None = None) -> DataFrame:
    """Gold from silver rows: the gold rules, with silver's integer teacher count.

    Silver's teachers are already whole numbers (NULL counts as 0); every
    other field is parsed from text as the gold job does.
    """
    as_text = silver.withColumns({
        "latitude": F.col("latitude").cast("string"),
        "longitude": F.col("longitude").cast("string"),
        "total_teachers": parse_count(F.col("total_teachers").cast("string")).cast("string"),
    })
    return build_gold(as_text, rules, report)


def gold_via_silver(spark, csv_folder: str, silver_path: str, rules: Rules = DEFAULT_RULES
                    ) -> tuple[DataFrame, SilverReport, GoldReport]:
    """CSV files to silver (written), silver read back to gold."""
    silver_report = build_silver_from_csv(spark, csv_folder, silver_path)
    report: list[GoldReport] = []
    gold = gold_from_silver(read_parquet(spark, silver_path, "silver table"), rules, report)
    return gold, silver_report, report[0]

