"""The dashboard's serving queries over the gold table.

A view is a selection of gold rows: optional state, district and category
(exact text), an inclusive pupil-teacher-ratio range and two risk switches.
Everything here is a filter or an aggregate over gold that Spark runs in one
or two stages; nothing is collected except scalars (bin edges) and the
one-row results a caller asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_MAP_CENTER
from ..functions.scoring import risk_color


def priority_order() -> tuple[Column, ...]:
    """Order of the priority list: most fragile first, ties by id, enrolment, distance."""
    return (
        F.col("fragility_score").desc(),
        F.col("school_id").asc(),
        F.col("total_students").asc(),
        F.col("distance_km").asc(),
    )


PRIORITY_COLUMNS = (
    "school_id", "school_name", "state_name", "district_name", "school_category",
    "distance_km", "PTR", "total_students", "total_teachers", "fragility_score",
)

# Share of normal schools drawn onto the map as background points.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


@dataclass(frozen=True)
class ViewSpec:
    """One dashboard selection; ``None`` for a dimension means all values."""

    state: str | None = None
    district: str | None = None
    category: str | None = None
    show_deserts: bool = True
    show_zombies: bool = False
    ptr_low: float = 0.0
    ptr_high: float = 100.0


DEFAULT_VIEW = ViewSpec()


def risk_condition(show_deserts: bool, show_zombies: bool) -> Column:
    """The risk switches: deserts, zombies, either, or no risk filter."""
    d, z = F.col("is_desert"), F.col("is_zombie")
    if show_deserts and show_zombies:
        return d | z
    if show_deserts:
        return d
    if show_zombies:
        return z
    return F.lit(True)


def view_condition(spec: ViewSpec) -> Column:
    """Row filter of a view; exact, case-sensitive name matches."""
    cond = (F.col("PTR") >= F.lit(spec.ptr_low)) & (F.col("PTR") <= F.lit(spec.ptr_high))
    for column, value in (("state_name", spec.state), ("district_name", spec.district),
                          ("school_category", spec.category)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return F.coalesce(cond & risk_condition(spec.show_deserts, spec.show_zombies), F.lit(False))


def filtered_view(gold: DataFrame, spec: ViewSpec = DEFAULT_VIEW) -> DataFrame:
    """Gold rows of one view, columns unchanged."""
    return gold.filter(view_condition(spec))


def filter_dimensions(gold: DataFrame, state: str | None = None, district: str | None = None,
                      category: str | None = None) -> DataFrame:
    """Gold rows matching the chosen names only (no ratio or risk filter)."""
    cond = F.lit(True)
    for column, value in (("state_name", state), ("district_name", district),
                          ("school_category", category)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return gold.filter(F.coalesce(cond, F.lit(False)))


def filter_ptr_range(gold: DataFrame, low: float, high: float) -> DataFrame:
    """Gold rows with ``low <= PTR <= high``."""
    return gold.filter(F.col("PTR").between(low, high))


def filter_risk(gold: DataFrame, show_deserts: bool = True, show_zombies: bool = True) -> DataFrame:
    """Gold rows passing the risk switches."""
    return gold.filter(risk_condition(show_deserts, show_zombies))


def normal_schools(gold: DataFrame) -> DataFrame:
    """Gold rows with neither risk flag."""
    return gold.filter(~F.col("is_desert") & ~F.col("is_zombie"))


def filter_normal(gold: DataFrame, district: str | None = None) -> DataFrame:
    """Normal schools, of one district when one is given."""
    normal = normal_schools(gold)
    if district is not None:
        normal = normal.filter(F.col("district_name") == F.lit(district))
    return normal


def sample_by_id(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each school with probability ``fraction`` decided by a hash of its id.

    Rows sharing a school_id are kept or dropped together and a rerun keeps
    the same rows. A narrow filter: no shuffle, nothing counted first.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.coalesce(F.col("school_id"), F.lit("")), F.lit(seed)), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))


def sample_rows(gold: DataFrame) -> DataFrame:
    """The map's background layer: about a tenth of the normal schools."""
    return sample_by_id(normal_schools(gold))


def with_risk_color(df: DataFrame) -> DataFrame:
    """Add the map colour R, G, B: zombie gold, desert red, normal blue."""
    r, g, b = risk_color("is_desert", "is_zombie")
    return df.withColumns({"R": r.cast("int"), "G": g.cast("int"), "B": b.cast("int")})


def map_points(gold: DataFrame, spec: ViewSpec = DEFAULT_VIEW) -> DataFrame:
    """Every view row plus the sampled normal schools (of the chosen district,
    if any), each coloured by risk."""
    view = filtered_view(gold, spec)
    background = sample_by_id(filter_normal(gold, spec.district))
    return with_risk_color(view.unionByName(background))


def map_center(points: DataFrame) -> DataFrame:
    """Mean position of the points, or the default centre when there are none."""
    lat0, lon0 = DEFAULT_MAP_CENTER
    return points.agg(
        F.coalesce(F.avg("latitude"), F.lit(lat0)).alias("latitude"),
        F.coalesce(F.avg("longitude"), F.lit(lon0)).alias("longitude"),
    )


def kpi_summary(view: DataFrame) -> DataFrame:
    """One row: schools in the view and mean distance, ratio and score."""
    return view.agg(
        F.count(F.lit(1)).cast("bigint").alias("schools"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("PTR").alias("avg_ptr"),
        F.avg("fragility_score").cast("double").alias("avg_score"),
    )


def kpis_per(gold: DataFrame, dimension: str, spec: ViewSpec = DEFAULT_VIEW) -> DataFrame:
    """The view's KPI row for every non-NULL value of ``dimension`` at once.

    One grouped aggregate with conditional measures, so values whose view
    is empty still get a row (0 schools, NULL means) and no join is needed.
    """
    base = ViewSpec(None, None, None, spec.show_deserts, spec.show_zombies, spec.ptr_low, spec.ptr_high)
    other = {
        "state_name": spec.state, "district_name": spec.district, "school_category": spec.category,
    }
    rows = gold.filter(F.col(dimension).isNotNull())
    for column, value in other.items():
        if column != dimension and value is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    inside = view_condition(base)
    return rows.groupBy(dimension).agg(
        F.count_if(inside).cast("bigint").alias("schools"),
        F.avg(F.when(inside, F.col("distance_km"))).alias("avg_distance_km"),
        F.avg(F.when(inside, F.col("PTR"))).alias("avg_ptr"),
        F.avg(F.when(inside, F.col("fragility_score"))).cast("double").alias("avg_score"),
    )


def histogram(view: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``column`` between its least and greatest value.

    Bin edges come from one global aggregate (two scalars); counting is a
    grouped aggregate with map-side partial counts. The greatest value falls
    in the last bin; with one distinct value every row is in bin 0.
    """
    lo, hi = view.agg(F.min(column), F.max(column)).collect()[0]
    schema = "bin INT, low DOUBLE, high DOUBLE, n BIGINT"
    if lo is None:
        return view.sparkSession.createDataFrame([], schema)
    width = (hi - lo) / bins
    x = F.col(column)
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counted = view.filter(x.isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    low = F.lit(lo) + F.col("bin") * F.lit(width)
    return counted.select("bin", low.alias("low"), (low + F.lit(width)).alias("high"), "n")


def ranked_top(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows in priority order, numbered from 1.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by a
    merge of at most n rows per partition, so no full sort happens.
    """
    top = df.orderBy(*priority_order()).limit(n)
    w = Window.orderBy(*priority_order())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def priority_list(view: DataFrame, n: int = 100) -> DataFrame:
    """The dashboard's priority list of a view: top ``n`` by fragility."""
    return ranked_top(view, n).select("rank", *PRIORITY_COLUMNS)


def top_per_group(df: DataFrame, keys: list[str], n: int, order) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered from 1.

    A ``row_number() <= n`` filter is planned with a partial per-group limit
    before the shuffle, so a huge group ships at most n rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def district_priority_lists(gold: DataFrame, n: int = 100, spec: ViewSpec = DEFAULT_VIEW) -> DataFrame:
    """Priority list of every (state, district) pair's view."""
    view = filtered_view(gold, ViewSpec(None, None, spec.category, spec.show_deserts,
                                        spec.show_zombies, spec.ptr_low, spec.ptr_high))
    view = view.filter(F.col("state_name").isNotNull() & F.col("district_name").isNotNull())
    top = top_per_group(view, ["state_name", "district_name"], n, priority_order())
    return top.select(
        "state_name", "district_name", "rank", "school_id", "school_name", "school_category",
        "distance_km", "PTR", "total_students", "total_teachers", "fragility_score",
    )


def fixed_decimals(c: Column | str, places: int) -> Column:
    """A number as plain text with ``places`` decimals.

    ``format_number`` rounds the exact stored double half to even (so 0.15,
    stored just below, gives 0.1); its group commas are removed.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(col.cast("double"), places), ",", "")


def format_priority_list(top: DataFrame) -> DataFrame:
    """The priority list with distance, ratio and score as display text."""
    return top.select(
        "rank", "school_name", "state_name", "district_name", "school_category",
        fixed_decimals("distance_km", 2).alias("distance_text"),
        fixed_decimals("PTR", 1).alias("ptr_text"),
        fixed_decimals("fragility_score", 0).alias("score_text"),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """The KPI row as display text: grouped count, km, ratio, score out of 100."""
    return kpis.select(
        F.format_number(F.col("schools"), 0).alias("schools_text"),
        F.concat(fixed_decimals("avg_distance_km", 1), F.lit(" km")).alias("distance_text"),
        fixed_decimals("avg_ptr", 1).alias("ptr_text"),
        F.concat(fixed_decimals("avg_score", 0), F.lit("/100")).alias("score_text"),
    )


def plain_decimal(c: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, without an
    exponent and without a trailing ``.0``."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    widened = F.regexp_replace(
        F.regexp_replace(col.cast("decimal(38,32)").cast("string"), "0+$", ""), r"\.$", ""
    )
    return F.when(F.upper(text).contains("E"), widened).otherwise(F.regexp_replace(text, r"\.0$", ""))


def map_tooltips(view: DataFrame) -> DataFrame:
    """The three-line hover label of every view row."""
    label = F.concat(
        F.coalesce(F.col("school_name"), F.lit("")), F.lit("\nSchool Category: "),
        F.coalesce(F.col("school_category"), F.lit("")), F.lit("\nDistance: "),
        F.coalesce(plain_decimal("distance_km"), F.lit("")), F.lit("km"),
    )
    return view.select("school_id", label.alias("label"))


def options(gold: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` in code-point order, numbered.

    Strings compare by their UTF-8 bytes, which is code-point order. The
    numbering window runs over the already deduplicated values only.
    """
    values = gold.select(column).filter(F.col(column).isNotNull()).distinct()
    w = Window.orderBy(F.col(column))
    return values.select(F.row_number().over(w).cast("int").alias("ord"), column)


def districts_of_state(gold: DataFrame, state: str) -> DataFrame:
    """District choices once ``state`` is chosen."""
    return options(gold.filter(F.col("state_name") == F.lit(state)), "district_name")


def districts_by_state(gold: DataFrame) -> DataFrame:
    """District choices of every state, numbered per state."""
    pairs = (
        gold.select("state_name", "district_name")
        .filter(F.col("state_name").isNotNull() & F.col("district_name").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("state_name").orderBy("district_name")
    return pairs.select("state_name", F.row_number().over(w).cast("int").alias("ord"), "district_name")


def density_grid(view: DataFrame, cell_deg: float = 0.25) -> DataFrame:
    """Rows per ``cell_deg`` cell of latitude and longitude."""
    cl = F.floor(F.col("latitude") / F.lit(cell_deg)).cast("bigint")
    cn = F.floor(F.col("longitude") / F.lit(cell_deg)).cast("bigint")
    return (
        view.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(cl.alias("cell_lat"), cn.alias("cell_lon"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select("cell_lat", "cell_lon",
                (F.col("cell_lat") * F.lit(cell_deg)).alias("lat_low"),
                (F.col("cell_lon") * F.lit(cell_deg)).alias("lon_low"), "n")
    )


def latest_request(requests: DataFrame) -> ViewSpec:
    """The selection of the most recent logged request (ties: greatest id);
    the default view when there are none. One row reaches the driver."""
    row = requests.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).limit(1).collect()
    if not row:
        return DEFAULT_VIEW
    r = row[0]
    return ViewSpec(r["state_name"], r["district_name"], r["school_category"], bool(r["show_deserts"]),
                    bool(r["show_zombies"]), float(r["ptr_low"]), float(r["ptr_high"]))


def _panel(name: str, df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Rows of one panel as (panel, item, JSON payload); ``item`` numbers the
    rows in ``order`` when one is given."""
    item = F.row_number().over(Window.orderBy(*order)) if order else F.monotonically_increasing_id() + 1
    return df.select(
        F.lit(name).alias("panel"), item.cast("bigint").alias("item"),
        F.to_json(F.struct(*df.columns)).alias("payload"),
    )


def dashboard_refresh(gold: DataFrame, spec: ViewSpec = DEFAULT_VIEW) -> DataFrame:
    """Everything one interaction shows, for the selection ``spec``.

    Panels: the filter choices (states, districts of the chosen state or all
    districts, categories), the KPI row as numbers and as display text, the
    map points and map centre, the distance and ratio histograms and the
    priority list. The view is cached for the panels that share it.
    """
    view = filtered_view(gold, spec).cache()
    points = map_points(gold, spec)
    kpis = kpi_summary(view)
    districts = (districts_of_state(gold, spec.state) if spec.state is not None
                 else options(gold, "district_name"))
    panels = [
        _panel("state_options", options(gold, "state_name"), ["ord"]),
        _panel("district_options", districts, ["ord"]),
        _panel("category_options", options(gold, "school_category"), ["ord"]),
        _panel("kpis", kpis),
        _panel("kpi_text", format_kpis(kpis)),
        _panel("map_points", points.select("school_id", "school_name", "latitude", "longitude",
                                           "is_desert", "is_zombie", "R", "G", "B")),
        _panel("map_center", map_center(points)),
        _panel("distance_histogram", histogram(view, "distance_km"), ["bin"]),
        _panel("ptr_histogram", histogram(view, "PTR"), ["bin"]),
        _panel("priority_list", format_priority_list(priority_list(view)), ["rank"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
