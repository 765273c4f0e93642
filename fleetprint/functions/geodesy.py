"""Distances on the WGS-84 ellipsoid, as native column expressions evaluated in the JVM.

Consecutive GPS fixes are almost always close together, so a closed-form approximation applies: the
chord length corrected for surface curvature. Only position jumps need the iterative solver, and
Spark evaluates it only for those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    atan,
    atan2,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sign,
    sin,
    sqrt,
    struct,
    tan,
    transform,
    when,
)

# The WGS-84 ellipsoid: equatorial radius in metres, and flattening.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
MEAN_RADIUS = (2 * EQUATORIAL_RADIUS + POLAR_RADIUS) / 3
ECCENTRICITY2 = 1 - (POLAR_RADIUS / EQUATORIAL_RADIUS) ** 2
SECOND_ECCENTRICITY2 = (EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2 - 1

# Up to this chord length, the closed form is accurate to a few hundredths of a millimetre.
SHORT_CHORD_METRES = 200_000.0

# Solver limits: fixed-point iterations, fallback bisection steps and longitude tolerance (radians).
_GUESSES, _HALVINGS, _CLOSE_ENOUGH = 6, 24, 1e-9

Position = tuple[str, str]
"""The names of a longitude and a latitude column, both in degrees."""


def with_geodesic_distance(
    df: DataFrame, output_col: str, start: Position, end: Position
) -> DataFrame:
    """Add ``output_col`` with the geodesic distance in metres from ``start`` to ``end``.

    Identical positions give exactly 0. All other pairs, including antimeridian crossings, poles and
    antipodal points, are accurate to a fraction of a millimetre. A null coordinate gives null.
    """
    radius_cols, chord_cols, distance = _build_geodesic_columns(
        df.sparkSession.sparkContext, start, end
    )
    return (
        df.withColumns(radius_cols)
        .withColumns(chord_cols)
        .withColumn(output_col, distance)
        .drop(*radius_cols, *chord_cols)
    )


def solved_geodesic(start: Position, end: Position) -> Column:
    """Compute the geodesic distance in metres at any range by solving for the initial azimuth.

    The endpoints are reflected so that the path heads east from the southern one, which is farther
    from the equator. The longitude difference then increases monotonically with azimuth (Karney
    2013). A few fixed-point iterations on the auxiliary sphere usually converge. Near antipodal
    points they do not, so the solver falls back to bisection, which always converges.
    """
    lat1, lat2 = col(start[1]), col(end[1])
    far_lat = greatest(F.abs(lat1), F.abs(lat2))
    near_lat = -sign(lat1) * sign(lat2) * least(F.abs(lat1), F.abs(lat2))

    def solve(south: Column, north: Column, gap: Column) -> Column:
        def refine_path(path: Column, step: Column) -> Column:
            north_component = cos(south) * sin(north) + sin(south) * cos(north) * cos(
                path.aim
            )
            azimuth = (
                when(
                    step < 1, atan2(cos(north) * F.abs(sin(path.aim)), north_component)
                )
                .when(step == 1, math.pi / 2)
                .otherwise(path.azimuth + sign(path.miss) * math.pi / F.pow(2.0, step))
            )
            next_path = _let(
                lambda azimuth: _trace_geodesic(south, north, gap, azimuth),
                azimuth=azimuth,
            )
            return when(F.abs(path.miss) < _CLOSE_ENOUGH, path).otherwise(next_path)

        placeholder = lit(1.0)
        initial_path = _struct(
            aim=gap,
            azimuth=placeholder,
            miss=placeholder,
            east=placeholder,
            arc=placeholder,
            middle=placeholder,
        )
        steps = sequence(lit(1 - _GUESSES), lit(_HALVINGS))
        return aggregate(steps, initial_path, refine_path, _geodesic_length)

    return _let(
        solve,
        south=_reduced_latitude(far_lat),
        north=_reduced_latitude(near_lat),
        gap=_longitude_difference(start, end),
    )


def great_circle_distance(start: Position, end: Position) -> Column:
    """Return the haversine distance in metres, within 0.57% of the geodesic at any range."""
    lat_term = _square(sin(radians(col(end[1]) - col(start[1])) / 2.0))
    lon_term = _square(sin(_longitude_difference(start, end) / 2.0))
    haversine = lat_term + _cos_latitude(start[1]) * _cos_latitude(end[1]) * lon_term
    return 2 * MEAN_RADIUS * asin(sqrt(least(haversine, lit(1.0))))


def grid_cell_index(coordinate_col: str) -> Column:
    """Return the index of the 0.01-degree grid cell that contains a coordinate."""
    return floor(col(coordinate_col) * 100.0).cast("int")


@lru_cache(maxsize=8)
def _build_geodesic_columns(
    context: SparkContext, start: Position, end: Position
) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Build two projections of helper columns and the distance expression that uses them.

    The result is cached per ``context`` because building it takes thousands of JVM calls.
    """
    radius_cols = {}
    for suffix, (_, latitude) in zip("12", (start, end)):
        sin_lat = sin(radians(latitude))
        normal = EQUATORIAL_RADIUS / sqrt(1.0 - ECCENTRICITY2 * _square(sin_lat))
        radius_cols[f"_normal{suffix}"] = normal
        radius_cols[f"_from_axis{suffix}"] = normal * _cos_latitude(latitude)
        radius_cols[f"_height{suffix}"] = normal * sin_lat * (1 - ECCENTRICITY2)
    normal1, axis_dist1, z1, normal2, axis_dist2, z2 = map(col, radius_cols)

    dz_squared = _square(z2 - z1)
    lon_term = (
        4.0
        * axis_dist1
        * axis_dist2
        * _square(sin(_longitude_difference(start, end) / 2.0))
    )
    chord_cols = {"_chord2": dz_squared + _square(axis_dist2 - axis_dist1) + lon_term}

    chord_squared = col("_chord2")
    curvature_term = _square(chord_squared + SECOND_ECCENTRICITY2 * dz_squared) / (
        chord_squared * normal1 * normal2
    )
    distance = (
        when(chord_squared == 0.0, 0.0)
        .when(chord_squared > SHORT_CHORD_METRES**2, solved_geodesic(start, end))
        .otherwise(
            sqrt(chord_squared)
            * (1.0 + curvature_term * (1 / 24 + 3 / 640 * curvature_term))
        )
    )
    return radius_cols, chord_cols, distance


def _trace_geodesic(
    south: Column, north: Column, gap: Column, azimuth: Column
) -> Column:
    """Trace the geodesic with initial ``azimuth`` from reduced latitude ``-south`` to ``north``.

    The returned struct describes the path on the auxiliary sphere: ``arc`` is its angular length,
    ``middle / 2`` is the arc from the equator to its midpoint, and ``east`` is the sine of its
    equatorial azimuth. ``aim`` is the spherical longitude difference that corresponds to ``gap`` on
    the ellipsoid, from Vincenty's (1975) series, and ``miss`` is the residual against that target.
    """

    def trace_from_headings(east: Column, up1: Column, up2: Column) -> Column:
        def trace_from_arcs(before: Column, after: Column, c: Column) -> Column:
            arc, middle = before + after, after - before
            series = arc + c * sin(arc) * (
                cos(middle) + c * cos(arc) * cos(2.0 * middle)
            )
            target_lon_diff = gap + (1.0 - c) * FLATTENING * east * series
            actual_lon_diff = atan2(east * sin(south), up1) + atan2(
                east * sin(north), up2
            )
            arc_fields = {"east": east, "arc": arc, "middle": middle}
            return _struct(
                aim=target_lon_diff,
                azimuth=azimuth,
                miss=target_lon_diff - actual_lon_diff,
                **arc_fields,
            )

        cos_sq_alpha = 1.0 - _square(east)
        return _let(
            trace_from_arcs,
            before=atan2(sin(south), up1),
            after=atan2(sin(north), up2),
            c=FLATTENING
            / 16
            * cos_sq_alpha
            * (4.0 + FLATTENING * (4.0 - 3.0 * cos_sq_alpha)),
        )

    north_component1 = cos(azimuth) * cos(south)
    north_component2 = sqrt(
        _square(north_component1) + F.abs(sin(south - north) * sin(south + north))
    )
    return _let(
        trace_from_headings,
        east=sin(azimuth) * cos(south),
        up1=north_component1,
        up2=north_component2,
    )


def _geodesic_length(path: Column) -> Column:
    """Return the length in metres, correcting the longitude residual with Clairaut's relation."""

    def evaluate_series(k: Column) -> Column:
        harmonics = [sin(n * path.arc) * cos(n * path.middle) for n in (1.0, 2.0, 3.0)]
        arc_correction = k * (
            (1.0 - 0.375 * k * k) * harmonics[0]
            + k / 8.0 * (harmonics[1] + k / 3.0 * harmonics[2])
        )
        return (
            POLAR_RADIUS * (1.0 + k * k / 4.0) / (1.0 - k) * (path.arc - arc_correction)
        )

    scale_factor = sqrt(1.0 + SECOND_ECCENTRICITY2 * (1.0 - _square(path.east)))
    return (
        _let(evaluate_series, k=1.0 - 2.0 / (1.0 + scale_factor))
        + EQUATORIAL_RADIUS * path.east * path.miss
    )


def _let(body: Callable[..., Column], **bindings: Column) -> Column:
    """Return ``body(**bindings)``, evaluating each binding only once per row."""
    bindings_array = array(_struct(**bindings))
    return transform(
        bindings_array, lambda row: body(**{name: row[name] for name in bindings})
    )[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _square(value: Column) -> Column:
    return value * value


def _cos_latitude(latitude: str) -> Column:
    """Return the cosine of a latitude, computed as a sine so that it is exactly 0 at the poles."""
    return sin(radians(90.0 - F.abs(latitude)))


def _reduced_latitude(latitude: Column) -> Column:
    """Convert a latitude in degrees to the reduced latitude on the auxiliary sphere, in radians."""
    return atan((1 - FLATTENING) * tan(radians(latitude)))


def _longitude_difference(start: Position, end: Position) -> Column:
    """Return the smaller angle between two meridians, in radians."""
    degrees = F.abs(col(end[0]) - col(start[0]))
    return radians(least(degrees, 360.0 - degrees))
