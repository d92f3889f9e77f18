"""Exact nearest-neighbour joins between two point sets, written as equi-joins.

A distance condition in a join makes Spark fall back to a nested-loop join,
which is quadratic. Here both sides meet on grid cells whose size follows the
local density of the targets, and a result is accepted only when it is
provably exact:

1. Targets are reduced to distinct coordinates. Each coordinate becomes a position in a Euclidean
   space: a point on a sphere of the earth's radius for great-circle search
   (chord length grows with arc length, so the ordering is the same and
   neither the poles nor the antimeridian need a special case), or the plain
   (latitude, longitude) plane for the planar metric.
2. A cell is split in half along every axis while some half-edge part of
   it or its surroundings is crowded with targets. What is left are
   leaf cells: large in empty country, small in a city, each with a bounded
   number of targets within half an edge of it, however dense the data are.
   The cells to split are few enough for every task to hold them, so a point
   finds its leaf without a shuffle. Points and targets then meet once, many
   leaves to a group, and are compared as arrays. Points bring their other columns along,
   so the result needs no join back to them. If a point's k-th best
   target is nearer than everything its leaf leaves out, the point is done.
3. The few points still open (next to a dense place, or remote) are resolved
   by pruning nested target cells from coarse to fine (Roussopoulos, Kelley
   and Vincent, SIGMOD 1995, as joins): every level keeps, per point, only the
   cells whose bounding box may hold one of the k nearest targets.

Ties at equal distance go to the smaller target id. Each step is
materialized, so lineage stays short and a lost executor only recomputes the
current step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import EARTH_RADIUS_KM
from ..functions.geo import haversine_km, planar_distance, unit_xyz
from ..runtime import materialize, materialize_counted

# Internal column names, prefixed so they never clash with caller columns.
_PLAT, _PLON = "_p_lat", "_p_lon"
_TLAT, _TLON, _TID = "_t_lat", "_t_lon", "_t_id"
_ROW = "_row"

# Targets that a half-edge part of a cell may hold before the cell is split: this many,
# or more where the crowded parts of one level could otherwise outnumber MAX_CROWDED.
CROWD = 32
MAX_CROWDED = 50_000

# Points that are searched together, and distances that are held at once.
BATCH = 20_000
HELD = 1_000_000

# Pairs of points and targets up to which every point meets every target, and pairs for one group of these.
FEW_PAIRS = 400_000_000
GROUP_PAIRS = 25_000_000

# Level of a leaf that holds every place.
EVERYWHERE = -1000

# Points are counted in so many bins of leaves to find the leaves with very many.
BINS = 65_536

# Splits of the widest cell; the last one is some ten metres wide.
MAX_SPLITS = 15

# Levels whose targets are counted at once, each time only where the level above is crowded.
COUNTED_LEVELS = 5

# Edge ratio of consecutive pruning levels.
PRUNE_FACTOR = 16

# Shares of a distance known to hold k targets that are tried as closer bounds on the next level.
BOUND_SHARES = tuple(0.75 ** i for i in range(1, 13))


@dataclass(frozen=True)
class _Metric:
    """A search space: its axes, how coordinates map to it, the reported
    distance, the edge of the widest leaf cell and the reach of ordinary
    positions along an axis (positions beyond count as lying on that edge
    when pruning cells are formed; their boxes stay true)."""

    axes: tuple[str, ...]
    top_edge: float
    span: float

    def position(self, lat: Column, lon: Column) -> tuple[Column, ...]:
        raise NotImplementedError

    def positions(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """``position`` of many places at once, a row for each axis."""
        raise NotImplementedError

    def distance(self, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
        raise NotImplementedError


class _Sphere(_Metric):
    def position(self, lat, lon):
        return unit_xyz(lat, lon, EARTH_RADIUS_KM)

    def positions(self, lat, lon):
        phi, lam = np.radians(lat), np.radians(lon)
        return EARTH_RADIUS_KM * np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])

    def distance(self, lat1, lon1, lat2, lon2):
        return haversine_km(lat1, lon1, lat2, lon2)


class _Plane(_Metric):
    def position(self, lat, lon):
        return lat, lon

    def positions(self, lat, lon):
        return np.stack([lat, lon])

    def distance(self, lat1, lon1, lat2, lon2):
        return planar_distance(lat1, lon1, lat2, lon2)


_METRICS = {
    "haversine": _Sphere(axes=("x", "y", "z"), top_edge=256.0, span=EARTH_RADIUS_KM),
    "planar": _Plane(axes=("x", "y"), top_edge=2.56, span=360.0),
}


def _cells(axes: tuple[str, ...]) -> list[str]:
    return [f"c{a}" for a in axes]


def _edge(metric: _Metric) -> Column:
    """Cell edge at the row's ``level``."""
    return F.lit(metric.top_edge) / F.pow(F.lit(2.0), F.col("level"))


def _at_levels(df: DataFrame, levels: int, first: int = 0) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(levels - 1))))


def _spread(df: DataFrame, metric: _Metric, low, high) -> DataFrame:
    """One row per cell between the indices ``low(axis)`` and ``high(axis)`` on every axis."""
    for a in metric.axes:
        df = df.withColumn(f"c{a}", F.explode(F.sequence(low(a), high(a))))
    return df


def _crowded_cells(targets: DataFrame, crowd: int, metric: _Metric) -> tuple[DataFrame, int | None]:
    """Cells to split, as (level, cell), and the deepest level with any: those where a half-edge part of the
    cell or of the half-edge margin around it holds more than ``crowd`` targets.

    A crowded cell's parent is crowded too, so the cells to split form a tree.
    """
    half = _edge(metric) / F.lit(2.0)
    parts = {f"h{a}": F.floor(F.col(f"t_{a}") / half) for a in metric.axes}
    found, deepest = [], None
    for first in range(0, MAX_SPLITS, COUNTED_LEVELS):
        end = min(first + COUNTED_LEVELS, MAX_SPLITS)
        counts = _at_levels(targets, end, first).withColumns(parts).groupBy("level", *parts).agg(F.count("*").alias("n"))
        found.append(materialize(counts.filter(F.col("n") > crowd).select("level", *parts)))
        top = found[-1].agg(F.max("level")).first()[0]
        deepest = deepest if top is None else top
        if top != end - 1:
            break
        # Parts nest, so a crowded part lies in a crowded part of the level above.
        above = found[-1].filter(F.col("level") == top)
        targets = targets.withColumn("level", F.lit(top)).withColumns(parts).join(
            F.broadcast(above), ["level", *parts], "left_semi").drop("level", *parts)
    crowded = reduce(DataFrame.unionByName, found)
    # Part h lies in cell h // 2 and in the margin of one neighbour.
    return _spread(
        crowded, metric,
        lambda a: F.floor((F.col(f"h{a}") - 1) / 2), lambda a: F.floor((F.col(f"h{a}") + 1) / 2),
    ).select("level", *_cells(metric.axes)).distinct(), deepest


def _in_leaves(rows: DataFrame, crowded: DataFrame, metric: _Metric) -> DataFrame:
    """The rows, keyed by (level, cell), whose cell is a leaf: not split itself, but its parent is."""
    key = ["level", *_cells(metric.axes)]
    above = [F.when(F.col("level") > 0, F.floor(F.col(c) / 2)).alias(f"q{c}") for c in key[1:]]
    parents = crowded.select((F.col("level") + 1).alias("level"), *[F.col(c).alias(f"q{c}") for c in key[1:]])
    top = F.broadcast(parents), ["level", *[f"q{c}" for c in key[1:]]]
    inner = rows.filter(F.col("level") > 0).select("*", *above).join(*top, "left_semi").select(*rows.columns)
    return rows.filter(F.col("level") == 0).unionByName(inner).join(F.broadcast(crowded), key, "left_anti")


def _near_targets(points: pa.Table, targets: pa.Table, k: int, metric: _Metric) -> pa.Table:
    """Every point with ``near``, the targets that may be among its k nearest, or NULL where its leaf cannot prove them.

    A point without a place has none. Every target within ``reach`` = half an edge + the gap from the point to its nearest cell face is among
    the targets of its leaf.
    """
    at, level = (points.column(c).to_numpy() for c in ("leaf", "level"))
    own = metric.positions(points.column(_PLAT).to_numpy(), points.column(_PLON).to_numpy())
    edge = metric.top_edge / 2.0 ** level
    inside = own - np.floor(own / edge) * edge
    reach = edge / 2 + np.maximum(np.minimum(inside, edge - inside).min(axis=0), 0) - 2e-9
    targets = targets.sort_by("leaf")
    theirs = metric.positions(targets.column(_TLAT).to_numpy(), targets.column(_TLON).to_numpy())
    order = np.argsort(at, kind="stable")
    leaves, first = np.unique(at[order], return_index=True)
    low, high = (np.searchsorted(targets.column("leaf").to_numpy(), leaves, side) for side in ("left", "right"))
    of, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for mine, a, b in zip(np.split(order, first[1:]), low, high):
        if b - a < k:
            continue
        step = max(1, HELD // int(b - a))
        for rows in (mine[i:i + step] for i in range(0, len(mine), step)):
            chords = np.sqrt(sum((p[rows, None] - t[None, a:b]) ** 2 for p, t in zip(own, theirs)))
            kth = chords.min(axis=1) if k == 1 else np.partition(chords, k - 1, axis=1)[:, k - 1]
            # Rounding may order near-equal chords unlike distances: a slack keeps both.
            row, col = np.nonzero((chords <= kth[:, None] + 1e-9) & (kth <= reach[rows])[:, None])
            of.append(rows[row])
            found.append(col + a)
    of, found = np.concatenate(of), np.concatenate(found)
    counts = np.bincount(of, minlength=len(at))
    values = targets.select([_TID, _TLAT, _TLON]).take(pa.array(found[np.argsort(of, kind="stable")])).combine_chunks()
    near = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32()),
        pa.StructArray.from_arrays([c.combine_chunks() for c in values.columns], names=["tid", "tlat", "tlon"]),
        mask=pa.array(counts == 0))
    return points.select([_ROW, _PLAT, _PLON]).append_column("near", near)


def _leaf_search(points: DataFrame, targets: DataFrame, crowded: DataFrame, levels: int, k: int,
                 metric: _Metric) -> DataFrame:
    """Every point with ``best``, its k nearest targets, or NULL where its leaf cannot prove them.

    A leaf's targets are those in it or within half an edge of it. A leaf with very many points is
    searched in parts, each with all of its targets.
    """
    edge = _edge(metric)
    # Leaves whose hashes are equal only see each other's targets too.
    leaf = F.xxhash64("level", *_cells(metric.axes)).alias("leaf")
    copies = _spread(
        _at_levels(targets, levels), metric,
        lambda a: F.floor(F.col(f"t_{a}") / edge - 0.5), lambda a: F.floor(F.col(f"t_{a}") / edge + 0.5),
    )
    held = _in_leaves(copies, crowded, metric).select(leaf, _TID, _TLAT, _TLON)
    keyed = _at_levels(points, levels).withColumns({f"c{a}": F.floor(F.col(f"p_{a}") / edge) for a in metric.axes})
    leaf_bin = F.pmod("leaf", F.lit(BINS)).alias("bin")
    placed = _in_leaves(keyed, crowded, metric).select(leaf, "level", _ROW, _PLAT, _PLON).select("*", leaf_bin)
    counts = materialize(placed.groupBy("bin").agg(F.count("*").alias("n")))
    n_points = counts.agg(F.sum("n")).first()[0] or 0

    parts = F.broadcast(counts.select("bin", F.ceil(F.col("n") / BATCH).alias("parts")))
    many = F.col("parts")
    group = F.pmod(F.xxhash64("leaf", "part"), F.lit(n_points // BATCH + 1)).alias("group")
    left = placed.join(parts, "bin").withColumn("part", F.pmod(F.xxhash64(_ROW), many))
    # Targets of a bin without points meet nobody, so they stay behind.
    right = held.select("*", leaf_bin).join(parts, "bin").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), many - 1)))
    return _compared(left.select("*", group), right.select("*", group), k, metric)


def _full_search(points: DataFrame, targets: DataFrame, pairs: int, k: int, metric: _Metric) -> DataFrame:
    """Every point with ``best``, found by comparing it with every target. One step, so quick for few ``pairs``."""
    groups = F.lit(pairs // GROUP_PAIRS + 1)
    leaf = F.lit(0).cast("long").alias("leaf")
    left = points.select("*", leaf, F.lit(EVERYWHERE).alias("level"), F.pmod(F.xxhash64(_ROW), groups).alias("group"))
    right = targets.select("*", leaf, F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)).alias("group"))
    return _compared(left, right, k, metric)


def _compared(left: DataFrame, right: DataFrame, k: int, metric: _Metric) -> DataFrame:
    """The points of each group and leaf with ``best``, their k nearest targets of the same group and leaf."""
    schema = T.StructType([*left.select(_ROW, _PLAT, _PLON).schema, T.StructField("near", T.ArrayType(T.StructType([
        T.StructField(name, right.schema[c].dataType) for name, c in (("tid", _TID), ("tlat", _TLAT), ("tlon", _TLON))])))])
    met = left.select("group", "leaf", "level", _ROW, _PLAT, _PLON).groupBy("group").cogroup(
        right.select("group", "leaf", _TID, _TLAT, _TLON).groupBy("group")
    ).applyInArrow(lambda p, t: _near_targets(p, t, k, metric), schema)
    ranked = F.array_sort(F.transform("near", lambda t: F.struct(
        metric.distance(F.col(_PLAT), F.col(_PLON), t["tlat"], t["tlon"]).alias("distance"),
        t["tid"].alias("tid"), t["tlat"].alias("tlat"), t["tlon"].alias("tlon"),
    )))
    return met.select(_ROW, _PLAT, _PLON, F.slice(ranked, 1, k).alias("best"))


def _pruning_cells(metric: _Metric, finest: float, level: int) -> list[Column]:
    """Cell of a target at a pruning level, by integer division from the finest one, so levels nest."""
    inside = [F.greatest(F.least(F.col(f"t_{a}"), F.lit(metric.span)), F.lit(-metric.span)) for a in metric.axes]
    return [F.floor(F.floor(v / F.lit(finest)) / F.lit(PRUNE_FACTOR ** level)) for v in inside]


def _pruned(cands: DataFrame, boxes: DataFrame, on: list[str], k: int, metric: _Metric) -> DataFrame:
    """Points with the cells of ``boxes`` that may hold any of their k nearest targets.

    ``cands`` are points with the cells ``on`` to look in, and ``bound``, a distance within which
    k targets lie. Cells that together hold k targets, by their boxes' farthest corners, lower the
    bound; a box wholly beyond it goes. A point meets hundreds of boxes, so these are only
    counted, and met again once the bound is known: they are never sorted or sent on.
    """
    def length(parts):
        return F.sqrt(sum(p * p for p in parts))

    near = length([F.greatest(F.col(f"lo_{a}") - F.col(f"p_{a}"), F.col(f"p_{a}") - F.col(f"hi_{a}"), F.lit(0.0))
                   for a in metric.axes])
    far = length([F.greatest(F.col(f"hi_{a}") - F.col(f"p_{a}"), F.col(f"p_{a}") - F.col(f"lo_{a}"))
                  for a in metric.axes])
    point = [_PLAT, _PLON]
    held = [F.min(F.when(F.col("n") >= k, F.col("far"))), F.when(F.sum("n") >= k, F.max("far"))]
    if k > 1:
        radii = [F.col("bound") * F.lit(share) for share in BOUND_SHARES]
        held += [F.when(F.sum(F.when(F.col("far") <= r, F.col("n"))) >= k, F.max(r)) for r in radii]
    bounds = cands.join(boxes, on).withColumn("far", far).groupBy(*point).agg(
        F.least(F.max("bound"), *held).alias("bound"))
    within = near <= F.col("bound") * F.lit(1 + 1e-12) + F.lit(1e-9)
    own = [*point, *[f"p_{a}" for a in metric.axes], "bound"]
    return materialize(cands.drop("bound").join(bounds, point).join(boxes, on).where(within).select(*own, *_cells(metric.axes)))


def _pruned_search(points: DataFrame, targets: DataFrame, finest: float, k: int, metric: _Metric) -> DataFrame:
    """The k nearest targets of every point by coarse-to-fine cell pruning, one row per rank."""
    cells = _cells(metric.axes)
    levels = 1
    while finest * PRUNE_FACTOR ** (levels - 1) <= metric.span:
        levels += 1
    forms = F.array(*[
        F.struct(F.lit(i).alias("level"), *[c.alias(n) for c, n in zip(_pruning_cells(metric, finest, i), cells)])
        for i in range(levels)
    ])
    boxes = materialize(
        targets.withColumn("form", F.explode(forms)).select("form.*", *[f"t_{a}" for a in metric.axes])
        .groupBy("level", *cells).agg(
            F.count("*").alias("n"), *[F.min(f"t_{a}").alias(f"lo_{a}") for a in metric.axes],
            *[F.max(f"t_{a}").alias(f"hi_{a}") for a in metric.axes],
        )
    )
    # The widest cells reach from the origin past the span: two on each axis.
    cands = points.withColumn("bound", F.lit(float("inf")))
    for c in cells:
        cands = cands.withColumn(c, F.explode(F.array(F.lit(-1).cast("long"), F.lit(0).cast("long"))))
    cands = _pruned(cands, boxes.filter(F.col("level") == levels - 1).drop("level"), cells, k, metric)
    parents = [f"q{a}" for a in metric.axes]
    for level in range(levels - 2, -1, -1):
        children = boxes.filter(F.col("level") == level).drop("level").withColumns(
            {q: F.floor(F.col(c) / PRUNE_FACTOR) for q, c in zip(parents, cells)}
        )
        cands = _pruned(cands.withColumnsRenamed(dict(zip(cells, parents))), children, parents, k, metric)
    keyed = targets.withColumns(dict(zip(cells, _pruning_cells(metric, finest, 0))))
    distance = metric.distance(F.col(_PLAT), F.col(_PLON), F.col(_TLAT), F.col(_TLON))
    order = Window.partitionBy(_PLAT, _PLON).orderBy("distance", _TID, _TLAT, _TLON)
    return (
        cands.select(*points.columns, *cells).join(keyed, cells)
        .select(_PLAT, _PLON, _TID, _TLAT, _TLON, distance.alias("distance"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    )


def _search(points: DataFrame, targets: DataFrame, k: int, metric: str, lat: str, lon: str, target_id: str,
            fields: tuple[str, ...] = ("distance", "tid", "tlat", "tlon"), n_points: int | None = None) -> DataFrame:
    """Every row of ``points`` as ``_row``, and ``best``: these fields of its k nearest targets, nearest first.

    ``best`` is NULL where a coordinate is missing. ``n_points``: how many points there are, if known.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    m = _METRICS[metric]

    def placed(df: DataFrame, lat_col: str, lon_col: str, prefix: str) -> DataFrame:
        at = m.position(F.col(lat_col), F.col(lon_col))
        return df.withColumns({f"{prefix}{a}": v for a, v in zip(m.axes, at)})

    own = [F.col(f"{_ROW}.`{c}`").cast("double") for c in (lat, lon)]
    whole = ~(own[0].isNull() | own[1].isNull() | F.isnan(own[0]) | F.isnan(own[1]))
    at = [F.when(whole, v).alias(name) for v, name in zip(own, (_PLAT, _PLON))]
    pts = placed(points.select(F.struct("*").alias(_ROW)).select(_ROW, *at), _PLAT, _PLON, "p_")
    tg = targets.select(
        F.col(target_id).alias(_TID), F.col(lat).cast("double").alias(_TLAT),
        F.col(lon).cast("double").alias(_TLON),
    ).dropna(subset=[_TLAT, _TLON])
    best = F.transform("best", lambda b: F.struct(*[b[f].alias(f) for f in fields])).alias("best")
    if n_points is not None:
        pairs = n_points * tg.count()
        if k * n_points <= pairs <= FEW_PAIRS:
            return materialize(_full_search(pts, tg, pairs, k, m).select(_ROW, best))
    if k == 1:
        tg = tg.groupBy(_TLAT, _TLON).agg(F.min(_TID).alias(_TID))
    else:
        place = Window.partitionBy(_TLAT, _TLON).orderBy(_TID)
        tg = tg.distinct().withColumn("_n", F.row_number().over(place)).filter(F.col("_n") <= k).drop("_n")
    tg, n_targets = materialize_counted(placed(tg, _TLAT, _TLON, "t_"))
    if not n_targets:
        raise ValueError("nearest-neighbour search needs at least one target")

    crowd = max(CROWD, n_targets // MAX_CROWDED)
    cells, deepest = _crowded_cells(tg, crowd, m)
    crowded = materialize(cells)
    levels = 1 if deepest is None else deepest + 2
    obs = Observation()
    unproven = F.col("best").isNull() & whole
    searched = materialize(
        _leaf_search(pts, tg, crowded, levels, k, m).select(_ROW, best).observe(obs, F.count_if(unproven).alias("open")))
    if not obs.get["open"]:
        return searched
    # No cell of this edge holds more than ``crowd`` targets' positions.
    finest = m.top_edge / 2 ** levels
    left = searched.filter(unproven).select(_ROW, *at)
    rest = _pruned_search(placed(left.select(_PLAT, _PLON).distinct(), _PLAT, _PLON, "p_"), tg, finest, k, m)
    ranked = F.array_sort(F.collect_list(F.struct(
        "rank", "distance", F.col(_TID).alias("tid"), F.col(_TLAT).alias("tlat"), F.col(_TLON).alias("tlon"))))
    rest = rest.groupBy(_PLAT, _PLON).agg(ranked.alias("best")).select(_PLAT, _PLON, best)
    return searched.filter(~unproven).unionByName(materialize(left.join(rest, [_PLAT, _PLON]).select(_ROW, "best")))


def k_nearest(points: DataFrame, targets: DataFrame, *, k: int = 1, metric: str = "haversine",
              lat: str = "latitude", lon: str = "longitude", target_id: str = "school_id") -> DataFrame:
    """The k nearest targets of every distinct point coordinate.

    ``points`` needs ``lat``/``lon``; ``targets`` needs ``target_id``, ``lat``
    and ``lon``. Rows with a missing coordinate take part on neither side.
    Targets are distinct (id, position) triples; several at one position are
    separate targets, of which only the k smallest ids can win.

    Returns one row per (distinct point position, rank) with columns
    ``_p_lat, _p_lon, rank, _t_id, _t_lat, _t_lon, distance``. Raises
    ``ValueError`` when there are no targets.
    """
    places = points.select(F.col(lat).cast("double").alias(lat), F.col(lon).cast("double").alias(lon)).dropna().distinct()
    return _search(places, targets, k, metric, lat, lon, target_id).select(
        F.col(f"{_ROW}.`{lat}`").alias(_PLAT), F.col(f"{_ROW}.`{lon}`").alias(_PLON), F.posexplode("best").alias("at", "c"),
    ).select(
        _PLAT, _PLON, (F.col("at") + 1).alias("rank"), F.col("c.tid").alias(_TID),
        F.col("c.tlat").alias(_TLAT), F.col("c.tlon").alias(_TLON), F.col("c.distance").alias("distance"),
    )


def nearest_join(points: DataFrame, targets: DataFrame, *, lat: str = "latitude", lon: str = "longitude",
                 target_id: str = "school_id", metric: str = "haversine",
                 id_out: str = "nearest_id", distance_out: str = "distance_km", n_points: int | None = None) -> DataFrame:
    """Every point row with its nearest target's id and distance.

    One output row per input row, repeats kept; a row with a missing
    coordinate gets NULLs. Raises ``ValueError`` when there are no targets.
    The search has run, and its result is kept, when this returns. With the
    number of rows given as ``n_points``, a small search takes fewer steps.
    """
    found = _search(points, targets, 1, metric, lat, lon, target_id, ("distance", "tid"), n_points)
    best = F.get("best", F.lit(0))
    return found.select(f"{_ROW}.*", best["tid"].alias(id_out), best["distance"].alias(distance_out))


def knn_join(points: DataFrame, targets: DataFrame, *, k: int = 3, lat: str = "latitude",
             lon: str = "longitude", target_id: str = "school_id", metric: str = "haversine") -> DataFrame:
    """Every point row paired with its k nearest targets, ranked from 1.

    Output: the point's columns plus ``rank``, ``target_id``,
    ``target_latitude``, ``target_longitude`` and ``distance``; fewer than k
    rows when there are fewer targets; none for a missing coordinate.
    """
    found = _search(points, targets, k, metric, lat, lon, target_id)
    return found.select(_ROW, F.posexplode("best").alias("at", "c")).select(
        f"{_ROW}.*", (F.col("at") + 1).alias("rank"), F.col("c.tid").alias("target_id"),
        F.col("c.tlat").alias("target_latitude"), F.col("c.tlon").alias("target_longitude"), F.col("c.distance").alias("distance"),
    )
