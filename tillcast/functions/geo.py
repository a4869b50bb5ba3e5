"""Geospatial helpers for grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, expr, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0

# One less than the number of significant decimal digits that a double is guaranteed to preserve.
_EXACT_DIGITS = 14


def grid_cell_columns(decimals: int) -> dict[str, Column]:
    """Return ``withColumns`` expressions that round ``lat`` and ``lng`` to a grid cell."""
    return {
        "lat": round_coordinate("lat", decimals),
        "lng": round_coordinate("lng", decimals),
    }


def round_coordinate(col_name: str, decimals: int) -> Column:
    """Round a double column to ``decimals`` places, with decimal ties away from zero: 1.005 becomes 1.01.

    This matches ``round`` but avoids its per-value string conversion, which costs more than the scan itself.
    A value rounds away from zero exactly when its magnitude reaches the double nearest the decimal midpoint,
    which takes one division to compute. Values that need too many digits for this to hold fall back to ``round``.
    """
    if not 0 <= decimals <= _EXACT_DIGITS:
        return F.round(col_name, decimals)
    value, scale = f"`{col_name}`", f"1e{decimals}"
    floored = f"floor(abs({value}) * {scale})"
    rounded = f"({floored} + int(abs({value}) >= ({floored} + 0.5D) / {scale})) * if({value} < 0, -1, 1)"
    return expr(
        f"if(abs({value}) < 1e{_EXACT_DIGITS - decimals}, {rounded} / {scale}, round({value}, {decimals}))"
    )


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that latitude is in [-90, 90] degrees and longitude is in [-180, 180]."""
    return lat.between(-90, 90) & lng.between(-180, 180)


def haversine_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Compute the great-circle distance in metres between two coordinates given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lng_term = sin(radians(lng_b - lng_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Floating-point error can push the haversine of antipodal points just above 1, where asin is undefined.
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def cartesian_m(lat: Column, lng: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous at the poles and antimeridian."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(lng_rad),
        "y": xy_radius * sin(lng_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }
