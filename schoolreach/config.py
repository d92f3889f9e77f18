"""Column lists, thresholds and weights shared by the jobs.

The thresholds are the rules the gold table is defined by; they are collected
in one frozen dataclass so a caller can vary one of them (for a what-if
report) without touching the job code.
"""

from __future__ import annotations

from dataclasses import dataclass

# The ten register columns the gold job reads, by header name.
REGISTER_COLUMNS = (
    "udise_school_code",
    "school_name",
    "state_name",
    "district_name",
    "latitude",
    "longitude",
    "class_to",
    "school_category",
    "total_teachers",
    "class_students",
)

# Renames applied when a register row becomes a school row.
RENAMES = {"udise_school_code": "school_id", "class_students": "total_students"}

# Columns of the gold table, in order.
GOLD_COLUMNS = (
    "school_id",
    "school_name",
    "state_name",
    "district_name",
    "total_students",
    "total_teachers",
    "latitude",
    "longitude",
    "distance_km",
    "PTR",
    "is_desert",
    "is_zombie",
    "fragility_score",
    "school_category",
)

# Text tokens that stand for a missing value in submitted CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "null",
    "NULL",
    "NaN",
    "nan",
    "#N/A",
    "None",
    "n/a",
    "<NA>",
    "-nan",
)

# Tokens read as missing in raw CSV files: the list above plus the other
# default missing-value spellings of common CSV readers.
CSV_NULL_TOKENS = MISSING_TOKENS + (
    "#NA",
    "-NaN",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
    "#N/A N/A",
)

# Optional register columns a CSV header may add to the ten above.
EXTRA_CSV_COLUMNS = ("block_name", "class_from", "school_management", "rural_urban", "pincode")

# Mean radius of the earth in kilometres, as a perfect sphere.
EARTH_RADIUS_KM = 6371.0

# Map centre used when a view has no points (latitude, longitude).
DEFAULT_MAP_CENTER = (20.59, 78.96)


@dataclass(frozen=True)
class Rules:
    """Thresholds and weights of the cleaning and scoring rules."""

    max_students_per_teacher: float = 150.0
    secondary_min_grade: float = 9.0
    secondary_keyword: str = "secondary"
    desert_km: float = 5.0
    zombie_ptr_below: float = 10.0
    zombie_teachers_above: float = 2.0
    desert_weight: int = 50
    no_teacher_weight: int = 50


DEFAULT_RULES = Rules()
