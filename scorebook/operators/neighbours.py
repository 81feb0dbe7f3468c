"""Approximate k-nearest-neighbour search for all points in a low-dimensional space.

Points are sorted along several shifted Z-order curves, and each point is compared only with those
just before and after it on each curve (Zhang, Li and Jestes, 2012). The cost is linear in the
number of points regardless of clustering, even when many points coincide.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.expressions import sum_columns
from scorebook.operators.ranking import with_row_number
from scorebook.workspace import StoredTable, store

# In three dimensions, this many curves and extra candidates on each side give about 99% recall for
# the five nearest neighbours.
NUM_CURVES = 5
EXTRA_SEARCH_RADIUS = 3

POINTS_PER_SLICE = 20_000
MAX_DIMENSIONS = 5


def nearest_neighbours(
    points: DataFrame, id_col: str, coordinates: Sequence[str], count: int
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each point.

    Each result row has the rank (`place`), the `neighbour` ID and the exact Euclidean `distance`.
    """
    if not 1 <= len(coordinates) <= MAX_DIMENSIONS:
        raise ValueError(
            f"Give 1 to {MAX_DIMENSIONS} coordinates, not {len(coordinates)}"
        )
    axes = [f"x{index}" for index in range(len(coordinates))]
    stored_points = store(
        points.select(id_col, *coordinates).toDF("id", *axes),
        lowest=F.min(F.array_min(F.array(*axes))),
        highest=F.max(F.array_max(F.array(*axes))),
    )
    merged_candidates = F.array_distinct(
        F.sort_array(F.flatten(F.collect_list("closest")))
    )
    return (
        _closest_per_curve(stored_points, axes, count)
        .groupBy("id")
        .agg(F.slice(merged_candidates, 1, count).alias("closest"))
        .select("id", F.posexplode("closest").alias("index", "found"))
        .select("id", F.col("index") + 1, "found.neighbour", "found.distance")
        .toDF(id_col, "place", "neighbour", "distance")
    )


def _closest_per_curve(
    points: StoredTable, axes: Sequence[str], count: int
) -> DataFrame:
    """Return the `closest` candidates within a sliding window, for each point and curve.

    Each curve is partitioned into slices that overlap by the search radius, so slice boundaries
    do not affect the result.
    """
    radius = count + EXTRA_SEARCH_RADIUS
    window = (
        Window.partitionBy("curve", "slice")
        .orderBy("place")
        .rowsBetween(-radius, radius)
    )

    def slice_at(offset: int) -> Column:
        return F.floor((F.col("place") + offset) / POINTS_PER_SLICE)

    def with_distance(other: Column) -> Column:
        distance = F.sqrt(
            sum_columns((other[axis] - F.col(axis)) ** 2 for axis in axes)
        )
        return F.struct(distance.alias("distance"), other["id"].alias("neighbour"))

    candidates = F.filter("candidates", lambda other: other["id"] != F.col("id"))
    closest = F.slice(F.sort_array(F.transform(candidates, with_distance)), 1, count)
    return (
        with_row_number(
            _with_curve_positions(points, axes),
            ["curve"],
            ["coarse_code", "fine_code", "id"],
        )
        .withColumn("slice", F.explode(F.sequence(slice_at(-radius), slice_at(radius))))
        .withColumn("candidates", F.collect_list(F.struct("id", *axes)).over(window))
        .filter(F.col("slice") == slice_at(0))
        .select("id", closest.alias("closest"))
    )


def _with_curve_positions(points: StoredTable, axes: Sequence[str]) -> DataFrame:
    """Return one row per point and `curve`, with its Z-order code split into two 64-bit words.

    One word is enough for evenly distributed points; the second preserves resolution when an
    extreme outlier stretches the grid.
    """
    bits = 60 // max(len(axes), 3)
    min_coord = float(points.measured["lowest"] or 0)
    span = float(points.measured["highest"] or 0) - min_coord or 1.0
    shift = F.col("curve") / NUM_CURVES
    cells = [
        (((F.col(axis) - min_coord) / span + shift) * 2 ** (2 * bits - 1)).cast(
            "bigint"
        )
        for axis in axes
    ]
    return points.rows.withColumn(
        "curve", F.explode(F.lit(list(range(NUM_CURVES))))
    ).withColumns(
        {
            "coarse_code": _interleave_bits(
                [F.shiftright(cell, bits) for cell in cells]
            ),
            "fine_code": _interleave_bits(
                [cell.bitwiseAND(2**bits - 1) for cell in cells]
            ),
        }
    )


def _interleave_bits(values: Sequence[Column]) -> Column:
    """Interleave the bits of n values. Parsing binary digits in base 2^n puts them n bits apart."""
    return sum_columns(
        F.shiftleft(F.conv(F.bin(value), 2 ** len(values), 10).cast("bigint"), index)
        for index, value in enumerate(values)
    )
