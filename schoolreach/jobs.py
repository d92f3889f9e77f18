"""Runnable jobs: each takes a session and the folder holding the landed
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

The gold table is the input of most serving and reporting jobs. It is built
once per session and folder and kept materialized (checkpointed to the
session's shared folder when one is set), the way a dashboard server keeps
one gold table for every interaction.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import logging

from .config import DEFAULT_RULES
from .operators.cleaning import (
    clean_schools,
    cleaning_funnel as _cleaning_funnel,
    quarantine_rejects as _quarantine_rejects,
    row_audit as _row_audit,
    sanitize as _sanitize,
    school_levels as _school_levels,
    source_file_audit as _source_file_audit,
)
from .operators.nearest import knn_join as _knn_join
from .plans import dashboard as dash
from .plans import monitoring as mon
from .plans import planning as plan
from .plans import register as reg
from .plans import reports as rep
from .plans import requests as rq
from .plans.gold import TEXT_COLUMNS, GoldReport, build_gold_detail, project_gold, split_levels
from .runtime import materialize
from .sources.tables import read_parquet, read_table, write_parquet

_log = logging.getLogger(__name__)
_lock = threading.Lock()
_gold_cache: dict[tuple[str, str, bool], list[tuple[tuple, set[str], tuple[DataFrame, GoldReport]]]] = {}
_building: dict[tuple[str, str, bool], threading.Lock] = {}

# Text columns of gold as kept for all jobs.
GOLD_TEXTS = (*TEXT_COLUMNS, "block_name")

# Names the fixed-selection jobs use.
SAMPLE_DISTRICT = "Riverside"
NORMAL_DISTRICT = "Portmeridian City"
CHOSEN_STATE = "Norwick Coast"
PTR_RANGE = (20.0, 40.0)


def register_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "school_register")


def gold_detail(spark: SparkSession, folder: str, texts: tuple[str, ...] = GOLD_TEXTS) -> DataFrame:
    """Materialized gold rows plus nearest_id for the register under ``folder``.

    ``texts``: the text columns needed besides school_id; others may be missing.
    """
    return _gold_entry(spark, folder, texts=texts)[0]


def _gold_entry(spark: SparkSession, folder: str, current: bool = False,
                texts: tuple[str, ...] = GOLD_TEXTS) -> tuple[DataFrame, GoldReport]:
    """Gold of the register as its files are now: new or changed files build it anew.

    ``current``: from the current row of each school code only. Callers that come while
    it is built wait for it. Text columns are most of a row, so gold is built with those in ``texts``
    only, unless gold that has them is there already.
    """
    register = register_table(spark, folder)
    files = register.agg(F.max("_metadata.file_modification_time"), F.count_distinct("_metadata.file_path"),
                         F.count("*")).first()
    key, state = (spark.sparkContext.applicationId, folder, current), tuple(files)
    with _lock:
        building = _building.setdefault(key, threading.Lock())
    with building:
        golds = _gold_cache[key] = [g for g in _gold_cache.get(key, []) if g[0] == state]
        for _, held, found in golds:
            if held >= set(texts):
                return found
        report: list[GoldReport] = []
        rows = reg.latest_schools(register) if current else register
        built = build_gold_detail(rows, DEFAULT_RULES, report, extra=tuple(t for t in texts if t not in TEXT_COLUMNS),
                                  texts=tuple(t for t in texts if t in TEXT_COLUMNS))
        golds.append((state, set(texts), (built, report[0])))
    return built, report[0]


def current_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of the current row of each school code, so that school_id is unique; without names and categories."""
    return project_gold(_gold_entry(spark, folder, current=True, texts=())[0])


def gold(spark: SparkSession, folder: str, texts: tuple[str, ...] = GOLD_TEXTS) -> DataFrame:
    return project_gold(gold_detail(spark, folder, texts))


# ---- gold and its layers ---------------------------------------------------

def build_gold(spark: SparkSession, folder: str, gold_path: str | None = None) -> DataFrame:
    """Gold built from the register, written as Parquet (replacing earlier
    output), read back. The row counts of the build are logged."""
    from .runtime import output_path
    gold_path = gold_path or output_path(spark, "gold", folder)
    detail, report = _gold_entry(spark, folder)
    write_parquet(project_gold(detail), gold_path)
    _log.info("gold: read %d, dropped %d, kept %d (primary %d, secondary %d)", report.rows_read,
              report.rows_dropped, report.rows_kept, report.primary, report.secondary)
    return load_gold(spark, gold_path)


def run_build_gold(spark: SparkSession, folder: str, gold_path: str) -> GoldReport:
    """Build gold from the register and replace the Parquet folder ``gold_path``."""
    report: list[GoldReport] = []
    detail = build_gold_detail(register_table(spark, folder), DEFAULT_RULES, report)
    write_parquet(project_gold(detail), gold_path)
    return report[0]


def build_gold_latest(spark: SparkSession, folder: str, gold_path: str | None = None) -> DataFrame:
    """Gold from each school code's current row only, written as Parquet
    (replacing earlier output) and read back. Rows read, superseded, dropped
    by cleaning and kept are logged."""
    from .runtime import output_path
    gold_path = gold_path or output_path(spark, "gold_latest", folder)
    register = register_table(spark, folder)
    latest = reg.latest_schools(register)
    report: list[GoldReport] = []
    write_parquet(project_gold(build_gold_detail(latest, DEFAULT_RULES, report)), gold_path)
    r = report[0]
    read = register.count()
    _log.info("gold from current rows: read %d, superseded %d, dropped %d, kept %d",
              read, read - r.rows_read, r.rows_dropped, r.rows_kept)
    return load_gold(spark, gold_path)


def desert_status_changes(spark: SparkSession, folder: str,
                          cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Schools whose current-row gold changes once uploads from ``cutoff`` (UTC) on count."""
    from .plans.changes import desert_status_changes as _changes
    return _changes(register_table(spark, folder), cutoff)


def incremental_gold_update(spark: SparkSession, folder: str, store_path: str | None = None,
                            stop_after: int | None = None) -> DataFrame:
    """Merge the register into a stored gold table month by month (skipping
    months merged by an earlier run) and return the stored gold table."""
    from .plans.incremental import GoldStore, replay_by_month
    from .runtime import output_path
    store = GoldStore(spark, store_path or output_path(spark, "gold_store", folder))
    replay_by_month(spark, register_table(spark, folder), store, stop_after)
    return store.gold()


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All panels of the dashboard for the most recent logged request's selection."""
    spec = dash.latest_request(view_requests_table(spark, folder))
    return dash.dashboard_refresh(gold(spark, folder), spec)


def nearest_join(spark: SparkSession, folder: str) -> DataFrame:
    return gold_detail(spark, folder).select("school_id", "latitude", "longitude", "nearest_id", "distance_km")


def _levels(spark: SparkSession, folder: str, current: bool = False) -> tuple[DataFrame, DataFrame]:
    """Places and pupils of clean primary and secondary rows; ``current``: of the current row of each school code.

    Searches read both several times, so the register is cleaned once and kept.
    """
    register = register_table(spark, folder)
    clean = clean_schools(reg.latest_schools(register) if current else register)
    return split_levels(materialize(clean.select("school_id", "latitude", "longitude", "total_students", "is_high_school")))


def secondary_targets(spark: SparkSession, folder: str) -> DataFrame:
    _, secondary = split_levels(clean_schools(register_table(spark, folder)))
    return secondary.select(
        "school_id", "school_name", "state_name", "district_name", "latitude", "longitude",
        "school_category", "total_teachers", "total_students",
    )


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    primary, secondary = _levels(spark, folder)
    out = _knn_join(primary.select("school_id", "latitude", "longitude"),
                    secondary.select("school_id", "latitude", "longitude"), k=3)
    return out.select("school_id", "latitude", "longitude", "rank", "target_id", "target_latitude",
                      "target_longitude", F.col("distance").alias("distance_km"))


def planar_knn_join(spark: SparkSession, folder: str) -> DataFrame:
    primary, secondary = _levels(spark, folder)
    points = primary.select("school_id", "latitude", "longitude")
    targets = secondary.select("school_id", "latitude", "longitude")
    return _knn_join(points, targets, k=1, metric="planar").select("school_id", "target_id", "distance")


def secondary_catchment(spark: SparkSession, folder: str) -> DataFrame:
    return rep.secondary_catchment(gold_detail(spark, folder, texts=()), secondary_targets(spark, folder))


# ---- planning: what to build, upgrade and move ------------------------------

def secondary_upgrade_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Schools to upgrade, most useful first, until no school is left in a desert."""
    return plan.secondary_upgrade_plan(current_gold(spark, folder))


def teacher_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """A spare teacher from the closest overstaffed school for every school without any."""
    return plan.teacher_transfers(current_gold(spark, folder))


def desert_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring desert schools joined into areas."""
    return plan.desert_areas(current_gold(spark, folder))


def schools_within_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary schools within 5, 10 and 20 km of every primary school."""
    return plan.schools_within_reach(*_levels(spark, folder, current=True))


def same_school_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of schools near each other whose names are nearly equal."""
    from .plans.same_school import same_school_candidates as _candidates
    return _candidates(clean_schools(reg.latest_record_per_school(register_table(spark, folder))))


def secondary_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Primary schools that would become deserts if a secondary school closed."""
    return mon.secondary_closure_impact(*_levels(spark, folder, current=True))


def isolation_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas with far more desert schools in and around them than chance would explain."""
    return mon.isolation_hotspots(current_gold(spark, folder))


# ---- cleaning audits -------------------------------------------------------

def sanitize(spark: SparkSession, folder: str) -> DataFrame:
    return _sanitize(register_table(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaning_funnel(register_table(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rejected rows with their first failed rule, written to a quarantine table."""
    rejects = _quarantine_rejects(register_table(spark, folder))
    if out_path is None:
        from .runtime import output_path
        out_path = output_path(spark, "quarantine", folder)
    write_parquet(rejects, out_path)
    return read_parquet(spark, out_path, "quarantine table")


def source_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _source_file_audit(register_table(spark, folder))


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _row_audit(register_table(spark, folder))


def school_levels(spark: SparkSession, folder: str) -> DataFrame:
    return _school_levels(register_table(spark, folder))


def silver_from_register(spark: SparkSession, folder: str, silver_path: str | None = None) -> DataFrame:
    """Silver of the landed register, written as Parquet (replacing earlier output) and read back."""
    from .plans.silver import write_silver
    from .runtime import output_path
    silver_path = silver_path or output_path(spark, "silver_from_register", folder)
    report = write_silver(register_table(spark, folder), silver_path)
    _log.info("silver: read %d, kept %d, dropped %d", report.rows_read, report.rows_kept, report.rows_dropped)
    return read_parquet(spark, silver_path, "silver table")


def secondary_load(spark: SparkSession, folder: str) -> DataFrame:
    """Pupils of every secondary school if all primary pupils moved to their nearest one."""
    return rep.secondary_load(reg.latest_record_per_school(register_table(spark, folder)))


# ---- register reports ------------------------------------------------------

def duplicate_code_report(spark: SparkSession, folder: str) -> DataFrame:
    return reg.duplicate_code_report(register_table(spark, folder))


def latest_record_per_school(spark: SparkSession, folder: str) -> DataFrame:
    return reg.latest_record_per_school(register_table(spark, folder))


def submissions_by_period(spark: SparkSession, folder: str, summary_path: str | None = None) -> DataFrame:
    """Schools that reported in any span of months, from monthly summaries that are written first."""
    from .runtime import output_path
    summary_path = summary_path or output_path(spark, "monthly_submissions", folder)
    write_parquet(mon.monthly_submissions(register_table(spark, folder)), summary_path)
    return mon.submissions_by_period(read_parquet(spark, summary_path, "monthly summaries"))


def stream_current_schools(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Read the register's files as a stream into a table of current rows, and return that table.

    ``out_path`` holds the table and the progress, so a later call goes on with new files only.
    """
    from .runtime import output_path
    from .sources.tables import table_path
    from .streaming.current import read_current, start_current_schools
    out_path = (out_path or output_path(spark, "current_schools", folder)).rstrip("/")
    start_current_schools(spark, table_path(folder, "school_register"), f"{out_path}/table", f"{out_path}/progress",
                          files_per_batch=8, available_now=True).awaitTermination()
    return read_current(spark, f"{out_path}/table")


def repair_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows with shifted or swapped names and coordinates put right."""
    from .plans.repair import repair_register as _repair
    return _repair(register_table(spark, folder))


def shifted_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reg.shifted_name_candidates(register_table(spark, folder))


# ---- serving: the default view and its panels ------------------------------

def filtered_view(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filtered_view(gold(spark, folder))


def desert_schools(spark: SparkSession, folder: str) -> DataFrame:
    return rep.desert_schools(gold(spark, folder))


def filter_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filter_dimensions(gold(spark, folder), district=SAMPLE_DISTRICT)


def filter_ptr_range(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filter_ptr_range(gold(spark, folder), *PTR_RANGE)


def filter_risk(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filter_risk(gold(spark, folder), True, True)


def filter_normal(spark: SparkSession, folder: str) -> DataFrame:
    return dash.filter_normal(gold(spark, folder), NORMAL_DISTRICT)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dash.sample_rows(gold(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return dash.map_points(gold(spark, folder))


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    return dash.map_center(dash.map_points(gold(spark, folder, texts=())))


def risk_colors(spark: SparkSession, folder: str) -> DataFrame:
    return dash.with_risk_color(gold(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dash.kpi_summary(dash.filtered_view(gold(spark, folder)))


def kpi_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return dash.kpis_per(gold(spark, folder), "state_name")


def kpi_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return dash.kpis_per(gold(spark, folder), "school_category")


def format_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dash.format_kpis(kpi_summary(spark, folder))


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dash.histogram(dash.filtered_view(gold(spark, folder)), "distance_km")


def ptr_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dash.histogram(dash.filtered_view(gold(spark, folder)), "PTR")


def priority_list(spark: SparkSession, folder: str) -> DataFrame:
    return dash.priority_list(dash.filtered_view(gold(spark, folder, TEXT_COLUMNS)))


def format_priority_list(spark: SparkSession, folder: str) -> DataFrame:
    return dash.format_priority_list(priority_list(spark, folder))


def map_tooltips(spark: SparkSession, folder: str) -> DataFrame:
    return dash.map_tooltips(dash.filtered_view(gold(spark, folder)))


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return dash.density_grid(dash.filtered_view(gold(spark, folder)))


def state_options(spark: SparkSession, folder: str) -> DataFrame:
    return dash.options(gold(spark, folder), "state_name")


def district_options(spark: SparkSession, folder: str) -> DataFrame:
    return dash.options(gold(spark, folder), "district_name")


def category_options(spark: SparkSession, folder: str) -> DataFrame:
    return dash.options(gold(spark, folder), "school_category")


def districts_of_state(spark: SparkSession, folder: str) -> DataFrame:
    return dash.districts_of_state(gold(spark, folder), CHOSEN_STATE)


def districts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return dash.districts_by_state(gold(spark, folder))


def district_priority_lists(spark: SparkSession, folder: str) -> DataFrame:
    return dash.district_priority_lists(gold(spark, folder))


# ---- logged requests -------------------------------------------------------

def view_requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "view_requests")


def answer_view_requests(spark: SparkSession, folder: str) -> DataFrame:
    names = ("state_name", "district_name", "school_category")
    return rq.answer_view_requests(gold(spark, folder, names), view_requests_table(spark, folder))


def view_request_priority_lists(spark: SparkSession, folder: str) -> DataFrame:
    return rq.view_request_priority_lists(gold(spark, folder), view_requests_table(spark, folder))


# ---- reports ---------------------------------------------------------------

def district_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.district_summary(gold(spark, folder))


def gold_by_block(spark: SparkSession, folder: str) -> DataFrame:
    return rep.gold_by_block(gold_detail(spark, folder))


def risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rep.risk_rollup(gold(spark, folder))


def risk_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.risk_flag_counts(gold(spark, folder))


def district_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return rep.district_name_collisions(gold(spark, folder))


def most_isolated_per_district(spark: SparkSession, folder: str) -> DataFrame:
    return rep.most_isolated_per_district(gold(spark, folder))


def desert_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    return rep.desert_threshold_curve(gold(spark, folder))


def distance_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return rep.distance_quantiles_by_state(gold(spark, folder))


# ---- saving and loading gold -----------------------------------------------

def scan_gold(spark: SparkSession, folder: str, gold_path: str | None = None) -> DataFrame:
    """Write gold as Parquet and load it back for serving."""
    from .runtime import output_path
    gold_path = gold_path or output_path(spark, "served_gold", folder)
    write_parquet(gold(spark, folder), gold_path)
    return load_gold(spark, gold_path)


def load_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Saved gold with its fixed column types; a missing folder is an error."""
    loaded = read_parquet(spark, gold_path, "gold table")
    return project_gold(loaded)


def write_gold_csv(spark: SparkSession, folder: str, csv_path: str | None = None) -> DataFrame:
    """Write gold as headed CSV (replacing the folder) and read it back."""
    from .runtime import output_path
    from .sources.gold_csv import read_gold_csv, write_gold_csv as _write
    csv_path = csv_path or output_path(spark, "gold_csv", folder)
    _write(gold(spark, folder), csv_path)
    return read_gold_csv(spark, csv_path)


def write_gold_partitioned(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write gold as Parquet partitioned by state and read the whole output back."""
    from .runtime import output_path
    from .sources.gold_csv import read_gold_by_state, write_gold_by_state
    out_path = out_path or output_path(spark, "gold_by_state", folder)
    write_gold_by_state(gold(spark, folder), out_path)
    return read_gold_by_state(spark, out_path)


def saved_view(spark: SparkSession, gold_path: str, view: dash.ViewSpec = dash.DEFAULT_VIEW) -> DataFrame:
    """One dashboard view served from gold saved by ``write_gold_partitioned``.

    A view of one state reads only that state's files.
    """
    from .sources.gold_csv import ALL_STATES, read_gold_by_state
    state = ALL_STATES if view.state is None else view.state
    return dash.filtered_view(read_gold_by_state(spark, gold_path, state), view)


def state_view_from_saved_gold(spark: SparkSession, folder: str, saved_path: str | None = None,
                               state: str = CHOSEN_STATE) -> DataFrame:
    """The default view of one state, served from saved gold alone.

    ``saved_path``: gold saved by ``write_gold_partitioned``, an error if absent. Without it, the gold
    of ``folder`` is saved first.
    """
    if saved_path is None:
        from .runtime import output_path
        from .sources.gold_csv import write_gold_by_state
        saved_path = output_path(spark, "served_by_state", folder)
        write_gold_by_state(gold(spark, folder), saved_path)
    return saved_view(spark, saved_path, dash.ViewSpec(state=state))


# ---- raw CSV submissions -----------------------------------------------------
# These jobs take the folder the CSV submission files were landed in.

def scan_csv_columns(spark: SparkSession, csv_folder: str) -> DataFrame:
    """The ten register columns of every data record, taken by header name, as text."""
    from .config import REGISTER_COLUMNS
    from .sources.csv_files import read_csv_by_header
    return read_csv_by_header(spark, csv_folder, REGISTER_COLUMNS)


def scan_csv_inferred(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Every column any header names, with types inferred from the values."""
    from .sources.csv_files import scan_csv_inferred as _scan
    return _scan(spark, csv_folder)


def validate_csv_files(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Per file: header width, missing required columns, record, short and long counts.

    Files that fail validation are logged.
    """
    from .sources.csv_files import validate_csv_folder
    checked = validate_csv_folder(spark, csv_folder)
    for row in checked.filter(~F.col("ok")).toLocalIterator():
        _log.warning("CSV file %s fails validation: missing %s, %d short and %d long records",
                     row["file_name"], row["missing"], row["short"], row["long"])
    return checked


def build_silver(spark: SparkSession, csv_folder: str, silver_path: str | None = None) -> DataFrame:
    """CSV submissions to the typed silver table (written, replacing earlier output), read back."""
    from .plans.silver import build_silver_from_csv
    from .runtime import output_path
    silver_path = silver_path or output_path(spark, "silver", csv_folder)
    report = build_silver_from_csv(spark, csv_folder, silver_path)
    _log.info("silver: read %d, kept %d, dropped %d", report.rows_read, report.rows_kept,
              report.rows_dropped)
    return read_parquet(spark, silver_path, "silver table")


def build_gold_from_csv(spark: SparkSession, csv_folder: str, gold_path: str | None = None) -> DataFrame:
    """Gold straight from CSV submissions (written as Parquet, replacing earlier output)."""
    from .config import REGISTER_COLUMNS
    from .runtime import output_path
    from .sources.csv_files import read_csv_by_header
    gold_path = gold_path or output_path(spark, "gold_from_csv", csv_folder)
    report: list[GoldReport] = []
    rows = read_csv_by_header(spark, csv_folder, REGISTER_COLUMNS)
    write_parquet(project_gold(build_gold_detail(rows, DEFAULT_RULES, report)), gold_path)
    r = report[0]
    _log.info("gold from CSV: read %d, dropped %d, kept %d", r.rows_read, r.rows_dropped, r.rows_kept)
    return load_gold(spark, gold_path)


def build_gold_from_silver(spark: SparkSession, csv_folder: str, silver_path: str | None = None,
                           gold_path: str | None = None) -> DataFrame:
    """CSV submissions to silver (written), silver read back and turned into gold (written)."""
    from .plans.silver import gold_via_silver
    from .runtime import output_path
    silver_path = silver_path or output_path(spark, "silver", csv_folder)
    gold_path = gold_path or output_path(spark, "gold_from_silver", csv_folder)
    gold_df, silver_report, gold_report = gold_via_silver(spark, csv_folder, silver_path)
    write_parquet(gold_df, gold_path)
    _log.info("silver kept %d of %d rows; gold kept %d", silver_report.rows_kept,
              silver_report.rows_read, gold_report.rows_kept)
    return load_gold(spark, gold_path)
