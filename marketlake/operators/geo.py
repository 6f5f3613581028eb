"""Location operators: prefix centroids and distance filters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import haversine_km
from marketlake.model import EARTH_RADIUS_KM


def prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per non-NULL prefix, repeats weighted; sample count.

    Partial aggregation combines samples before the shuffle, so a prefix holding
    a large share of all samples is summed on every map task first.
    """
    return (
        geolocation.filter(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def bounding_box(df: DataFrame, lat_col: str, lng_col: str, lat: float, lng: float, half_deg: float) -> DataFrame:
    """Rows whose point lies within ±half_deg of the centre on both axes (inclusive)."""
    return df.filter(
        F.col(lat_col).between(lat - half_deg, lat + half_deg) & F.col(lng_col).between(lng - half_deg, lng + half_deg)
    )


def covering_box(lat: float, km: float, radius_km: float = EARTH_RADIUS_KM) -> tuple[float, float | None]:
    """Half-widths (degrees) of a box that contains every point within ``km`` of latitude ``lat``.

    Returns (dlat, dlng); dlng is None when the circle reaches a pole, where no
    longitude bound is safe.
    """
    ang = km / radius_km
    dlat = math.degrees(ang)
    if abs(lat) + dlat >= 90 or ang >= math.pi / 2:
        return dlat, None
    return dlat, math.degrees(math.asin(min(1.0, math.sin(ang) / math.cos(math.radians(lat)))))


def _cells_expr(lo: str, hi: str) -> str:
    return f"sequence(CAST(floor({lo}) AS INT), CAST(floor({hi}) AS INT))"


def grid_cells(points: DataFrame, cell_deg: float) -> DataFrame:
    """Adds the grid cell (``_ci``, ``_cj``) of each point; longitude cells wrap around."""
    n_lng = int(round(360 / cell_deg))
    return points.withColumns({
        "_ci": F.floor(F.col("lat") / cell_deg).cast("int"),
        "_cj": F.pmod(F.floor(F.col("lng") / cell_deg).cast("int"), F.lit(n_lng)),
    })


def count_within(queries: DataFrame, targets: DataFrame, km: float, cell_deg: float = 0.5,
                 radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each query point (qid, lat, lng): total ``weight`` of targets (tid, lat, lng, weight) within ``km``.

    Each query expands to the grid cells covering its search circle (a box
    from ``covering_box``; the whole latitude band when the circle reaches a
    pole), so only targets in nearby cells are compared: no all-pairs join.
    """
    n_lng = int(round(360 / cell_deg))
    ang = km / radius_km
    dlat = math.degrees(ang)
    q = queries.withColumns({
        "_dlat": F.lit(dlat),
        "_dlng": F.when((F.abs("lat") + dlat < 90) & F.lit(ang < math.pi / 2),
                        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians("lat")))))),
    })
    q = q.withColumn("_ci", F.explode(F.expr(_cells_expr(f"(lat - _dlat) / {cell_deg}", f"(lat + _dlat) / {cell_deg}"))))
    full = F.expr(f"sequence(0, {n_lng - 1})")
    part = F.expr(_cells_expr(f"(lng - _dlng) / {cell_deg}", f"(lng + _dlng) / {cell_deg}"))
    q = q.withColumn("_cj", F.explode(F.when(F.col("_dlng").isNull() | (F.col("_dlng") * 2 >= 360 - cell_deg), full).otherwise(part)))
    q = q.withColumn("_cj", F.pmod(F.col("_cj"), F.lit(n_lng))).dropDuplicates(["qid", "_ci", "_cj"])
    t = grid_cells(targets, cell_deg).select("_ci", "_cj", F.col("lat").alias("_tlat"), F.col("lng").alias("_tlng"), "weight")
    j = q.select("qid", "lat", "lng", "_ci", "_cj").join(t, ["_ci", "_cj"])
    j = j.withColumn("_d", haversine_km("lat", "lng", "_tlat", "_tlng", radius_km)).filter(F.col("_d") <= km)
    counted = j.groupBy("qid").agg(F.sum("weight").alias("within"))
    return queries.select("qid").join(counted, "qid", "left").select("qid", F.coalesce("within", F.lit(0)).cast("bigint").alias("within"))


def _ring_bound(r: int, cell_deg: float, radius_km: float) -> F.Column:
    """Lower bound (km) on the distance from a point to anything outside its ring-``r`` cell box."""
    lo_lat = (F.col("_ci") - r) * cell_deg
    hi_lat = (F.col("_ci") + r + 1) * cell_deg
    inf = F.lit(float("inf"))
    d_lo = F.when(lo_lat <= -90, inf).otherwise(F.radians(F.col("lat") - lo_lat))
    d_hi = F.when(hi_lat >= 90, inf).otherwise(F.radians(hi_lat - F.col("lat")))
    if (2 * r + 1) * cell_deg >= 360:
        d_lng = inf
    else:
        lng_in = F.col("lng") - F.floor(F.col("lng") / cell_deg) * cell_deg
        west = F.radians(F.least(F.lit(90.0), lng_in + r * cell_deg))
        east = F.radians(F.least(F.lit(90.0), (r + 1) * cell_deg - lng_in))
        cosphi = F.abs(F.cos(F.radians("lat")))
        d_lng = F.least(F.asin(cosphi * F.sin(west)), F.asin(cosphi * F.sin(east)))
    return F.least(d_lo, d_hi, d_lng) * radius_km


def nearest_target(queries: DataFrame, targets: DataFrame, cell_deg: float = 0.5, rings=(1, 2, 4, 8, 16, 32),
                   radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Exact nearest target (smallest distance, ties by smallest ``tid``) for each query point.

    Ring search: a query compares targets in the (2r+1)^2 cells around its own
    and is settled once its best distance does not exceed the bound of what
    lies outside those cells; unsettled queries move to the next, larger ring.
    The few left after the last ring compare against every target, which is
    exact and affordable because ``targets`` is small (one row per located
    postal prefix, at most 100,000) and broadcast.
    """
    n_lng = int(round(360 / cell_deg))
    t = grid_cells(targets, cell_deg).select("_ci", "_cj", "tid", F.col("lat").alias("_tlat"), F.col("lng").alias("_tlng"))
    open_q = grid_cells(queries.select("qid", "lat", "lng"), cell_deg)
    settled = []

    def best(pairs: DataFrame) -> DataFrame:
        d = pairs.withColumn("_d", haversine_km("lat", "lng", "_tlat", "_tlng", radius_km))
        return d.groupBy("qid").agg(F.min_by(F.struct("_d", "tid"), F.struct("_d", "tid")).alias("_b")).select(
            "qid", F.col("_b._d").alias("nearest_km"), F.col("_b.tid").alias("nearest_tid"))

    for r in rings:
        offs = F.expr(f"sequence(-{r}, {r})")
        cand = (open_q.withColumn("_di", F.explode(offs)).withColumn("_dj", F.explode(offs))
                .select("qid", "lat", "lng", (F.col("_ci") + F.col("_di")).alias("_ti"),
                        F.pmod(F.col("_cj") + F.col("_dj"), F.lit(n_lng)).alias("_tj"), F.col("_ci").alias("_qi"), F.col("_cj").alias("_qj"))
                .dropDuplicates(["qid", "_ti", "_tj"]))
        pairs = cand.join(t, (cand["_ti"] == t["_ci"]) & (cand["_tj"] == t["_cj"]))
        b = best(pairs)
        bound = open_q.withColumn("_lb", _ring_bound(r, cell_deg, radius_km)).select("qid", "_lb")
        done = b.join(bound, "qid").filter(F.col("nearest_km") <= F.col("_lb")).select("qid", "nearest_km", "nearest_tid")
        settled.append(done)
        # Only the shrinking open set is cut from its lineage; once it is empty
        # the larger rings are skipped.
        open_q = open_q.join(done.select("qid"), "qid", "left_anti").checkpoint()
        if open_q.isEmpty():
            break
    else:
        rest = open_q.select("qid", "lat", "lng").join(F.broadcast(t.select("tid", "_tlat", "_tlng")), how="inner")
        settled.append(best(rest))
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out
