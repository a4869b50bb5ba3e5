"""Nearest-neighbour join from receipts to weather stations with a reading on the same date.

Positions are converted to 3D Cartesian coordinates and indexed in a grid of cubes, so the poles and the
antimeridian need no special handling. Each *query point*, a distinct receipt date and position, probes the
few cubes within the search radius. Stations in a sparse cube are compared with it directly. Dense cubes are
subdivided, and subcubes that cannot improve on the best match so far are pruned (branch and bound). The
search is exact, but avoids comparing every query point with every station in a dense city.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    sequence,
    sqrt,
    struct,
)

from tillcast.functions.geo import cartesian_m, haversine_m, is_valid_coordinate
from tillcast.joins import null_safe_join, union_by_name
from tillcast.operators import placing
from tillcast.rules import DEFAULT_RULES, Rules
from tillcast.schemas import LOCATION_KEY, LOCATION_DAY_KEY
from tillcast.sources.workspace import materialize

_AXES = ("x", "y", "z")
_CUBE_DAY_KEY = ("date", "cube")
_SUBDIVISIONS_PER_AXIS = 4
# Distances are rounded to whole metres, so subdividing cubes below a centimetre would gain almost nothing.
_MIN_CUBE_SIDE_M = 0.01
_FLOAT_TOLERANCE_M = 1e-4


def join_nearest_readings(
    receipts: DataFrame,
    weather: DataFrame,
    radius_m: int = 10_000,
    crowd: int = 128,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Left join each receipt in ``rules.year`` to the nearest same-day station reading within ``radius_m``.

    Distances are rounded to whole metres. Ties are broken by lowest latitude, longitude and temperature.

    Args:
        crowd: Stations per cube and day above which the cube is subdivided. Affects performance only.
    """
    lat, lng = col("lat"), col("lng")
    has_valid_position = is_valid_coordinate(lat, lng)
    cartesian_columns = cartesian_m(lat, lng)
    sales = placing.with_receipt_date(
        placing.filter_receipts_by_year(receipts, rules)
    ).select("id", "receipt_id", *LOCATION_DAY_KEY)
    query_points = (
        sales.filter(has_valid_position)
        .select(*LOCATION_DAY_KEY)
        .distinct()
        .withColumns(cartesian_columns)
    )

    valid_readings = placing.readings(
        placing.filter_weather_by_year(weather, rules)
    ).filter(has_valid_position)
    station = struct(lat.alias("station_lat"), lng.alias("station_lng"), "avg_tmpr_c")
    stations = (
        valid_readings.groupBy(*LOCATION_DAY_KEY)
        .agg(F.min("avg_tmpr_c").alias("avg_tmpr_c"))
        .withColumns(cartesian_columns)
    )
    stations = stations.select("date", station.alias("station"), *_AXES)

    best_matches = (
        _find_candidates(query_points, stations, radius_m, crowd)
        .groupBy(*LOCATION_KEY, "date")
        .agg(F.min("match").alias("match"))
    )
    nearest = best_matches.filter(col("match.distance_m") <= radius_m)
    joined = null_safe_join(
        sales,
        nearest.select(*LOCATION_DAY_KEY, "match.distance_m", "match.station.*"),
        LOCATION_DAY_KEY,
        "left",
    )
    return joined.select(
        *sales.columns, "station_lat", "station_lng", "distance_m", "avg_tmpr_c"
    )


def _find_candidates(
    query_points: DataFrame, stations: DataFrame, radius_m: int, crowd: int
) -> DataFrame:
    """Return candidate ``match`` rows for each query point, including its best match if that is within the radius."""
    padded_radius_m = radius_m + 1.0
    side_m = padded_radius_m * _SUBDIVISIONS_PER_AXIS
    probes = _explode_cubes_in_range(query_points, padded_radius_m, side_m)
    stations = materialize(stations.withColumn("cube", _cube_index(side_m)), "stations")
    candidates = []
    while side_m > _MIN_CUBE_SIDE_M:
        dense_cubes = (
            stations.groupBy(*_CUBE_DAY_KEY).count().filter(col("count") > crowd)
        )
        if dense_cubes.isEmpty():
            break
        candidates.append(
            _find_nearest_in_cube(
                probes,
                null_safe_join(stations, dense_cubes, _CUBE_DAY_KEY, "anti"),
                padded_radius_m,
            )
        )
        side_m /= _SUBDIVISIONS_PER_AXIS
        subcube_stations = materialize(
            null_safe_join(stations, dense_cubes, _CUBE_DAY_KEY, "semi").withColumn(
                "part", _cube_index(side_m)
            ),
            "stations",
        )
        subcubes = materialize(
            _find_candidate_subcubes(probes, subcube_stations, radius_m), "probes"
        )
        candidates.append(subcubes.select(*LOCATION_DAY_KEY, "match"))
        probes = subcubes.filter("may_improve").select(
            *LOCATION_DAY_KEY, *_AXES, col("part").alias("cube")
        )
        stations = subcube_stations.drop("cube").withColumnRenamed("part", "cube")
    return union_by_name(
        [*candidates, _find_nearest_in_cube(probes, stations, padded_radius_m)]
    )


def _cube_index(side_m: float) -> Column:
    return struct(*(floor(col(axis) / side_m).alias(axis) for axis in _AXES))


def _explode_cubes_in_range(
    query_points: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    for axis in _AXES:
        min_index, max_index = (
            floor((col(axis) + offset) / side_m) for offset in (-radius_m, radius_m)
        )
        query_points = query_points.withColumn(
            f"cube_{axis}", explode(sequence(min_index, max_index))
        )
    cube = struct(*(col(f"cube_{axis}").alias(axis) for axis in _AXES))
    return query_points.select(*LOCATION_DAY_KEY, *_AXES, cube.alias("cube"))


def _sortable_match(distance_m: Column) -> Column:
    """Build a struct of rounded distance and ``station`` that sorts better matches first."""
    return struct(floor(distance_m + 0.5).cast("int").alias("distance_m"), "station")


def _haversine_match() -> Column:
    station = col("station")
    return _sortable_match(
        haversine_m(
            col("lat"), col("lng"), station["station_lat"], station["station_lng"]
        )
    )


def _find_nearest_in_cube(
    probes: DataFrame, stations: DataFrame, radius_m: float
) -> DataFrame:
    """Return each probe's best matches within its cube.

    Aggregating match structs requires a sort, whereas a numeric minimum does not. The minimum Euclidean distance
    is therefore computed first, and only stations within a metre of it, which could tie after rounding, are kept.
    """
    stations = stations.withColumnsRenamed({axis: f"station_{axis}" for axis in _AXES})
    deltas = [col(axis) - col(f"station_{axis}") for axis in _AXES]
    euclidean_m = sqrt(sum(delta * delta for delta in deltas))
    within_radius = null_safe_join(probes, stations, _CUBE_DAY_KEY).filter(
        euclidean_m <= radius_m
    )
    min_distances = within_radius.groupBy(*probes.columns).agg(
        F.min(euclidean_m).alias("shortest_m")
    )
    nearest = null_safe_join(min_distances, stations, _CUBE_DAY_KEY).filter(
        euclidean_m <= col("shortest_m") + (1 + _FLOAT_TOLERANCE_M)
    )
    return nearest.select(*LOCATION_DAY_KEY, _haversine_match().alias("match"))


def _find_candidate_subcubes(
    probes: DataFrame, stations: DataFrame, radius_m: int
) -> DataFrame:
    """For each query point, return the subcube with its best ``match`` so far and those that ``may_improve`` on it.

    Each subcube is represented by its stations' bounding box and the station that would win a tie-break. That station
    is an actual match, and pairing it with the distance to the box gives a lower bound on any match in the subcube.
    """
    bounds = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    ]
    bounding_boxes = stations.groupBy(*_CUBE_DAY_KEY, "part").agg(
        F.min("station").alias("station"), *bounds
    )
    axis_distances = [
        greatest(
            col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"), lit(0.0)
        )
        for axis in _AXES
    ]
    # Euclidean distance never exceeds great-circle distance, so it is a valid lower bound.
    lower_bound = _sortable_match(reduce(hypot, axis_distances) - _FLOAT_TOLERANCE_M)
    subcubes = null_safe_join(probes, bounding_boxes, _CUBE_DAY_KEY).withColumns(
        {"match": _haversine_match(), "at_best": lower_bound}
    )
    within_radius = subcubes.filter(col("at_best.distance_m") <= radius_m)
    best_match = F.min("match").over(Window.partitionBy(*LOCATION_DAY_KEY))
    flagged = within_radius.withColumns(
        {
            "may_improve": col("at_best") < best_match,
            "is_best": col("match") == best_match,
        }
    )
    return flagged.filter("may_improve OR is_best").select(
        *LOCATION_DAY_KEY, *_AXES, "part", "match", "may_improve"
    )
