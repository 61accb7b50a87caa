"""Exact geospatial nearest-neighbour search using equi-joins on grid cells."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.places import great_circle_km, to_cartesian_km
from skytally.schemas import COORDINATES
from skytally.sources.scratch import materialize

_SITE_COORDINATES = ("site_latitude", "site_longitude")
_CELL = ("cell_x", "cell_y", "cell_z")

# The search starts at a radius with at most this many sites per cell, then expands in steps.
DENSE_CELL_THRESHOLD = 256
_RADIUS_GROWTH_FACTOR = 4
_MAX_RADIUS_EXPANSIONS = 8
# Round distances before comparing them so that floating-point error does not break ties.
_DISTANCE_DECIMALS = 9


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    count: int,
    max_km: float,
    tie_break: Sequence[Column | str],
    min_km: float | None = None,
    dense_cell_threshold: int = DENSE_CELL_THRESHOLD,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Find the `count` nearest `sites` within `max_km` of each distinct position in `points`.

    Both inputs need `latitude` and `longitude`. The result has the point's coordinates, the site's
    other columns and `distance_km`. `min_km` is an optional exclusive lower bound on distance.
    `alike` lists additional join keys, such as month, on which a point and its sites must match.

    In dense areas, searching the full radius would pair every point with every site. The search
    therefore starts with a small radius and expands only for points with too few matches.
    """
    site_columns = sites.drop(*COORDINATES, *alike).columns
    point_keys = [*COORDINATES, *alike]
    sites = sites.withColumnsRenamed(dict(zip(COORDINATES, _SITE_COORDINATES)))
    # Keep the top `count` sites per position, since the rest can never be selected.
    sites = materialize(
        _top_n_per_group(sites, [*_SITE_COORDINATES, *alike], tie_break, count)
    )
    points = points.select(point_keys).dropna().distinct()

    def search(points: DataFrame, radius: float) -> DataFrame:
        distance = F.round("distance_km", _DISTANCE_DECIMALS)
        pairs = _find_candidate_pairs(points, sites, radius, alike).where(
            distance <= radius
        )
        if min_km is not None:
            pairs = pairs.where(distance > min_km)
        nearest = _top_n_per_group(pairs, point_keys, [distance, *tie_break], count)
        return nearest.select(*point_keys, *site_columns, "distance_km")

    results = []
    for radius in _choose_initial_radii(
        sites, max_km, min_km or 0.0, dense_cell_threshold
    ):
        match_count = F.count("*").over(Window.partitionBy(point_keys))
        matches = search(points, radius).withColumn("hits", match_count)
        results.append(materialize(matches.where(F.col("hits") == count).drop("hits")))
        points = materialize(points.join(results[-1], point_keys, "left_anti"))
    return reduce(DataFrame.unionByName, results, search(points, max_km))


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def _grid_cell(
    coordinates: Sequence[str], radius: Column, shift: float = 0.0
) -> dict[str, Column]:
    """Return a position's cell indices in a 3D grid with cells just wider than twice `radius`."""
    axes = to_cartesian_km(*coordinates)
    return {
        name: F.floor(axis / (2.001 * radius) + shift)
        for name, axis in zip(_CELL, axes)
    }


def _find_candidate_pairs(
    points: DataFrame, sites: DataFrame, radius: float, alike: Sequence[str]
) -> DataFrame:
    """Join each point to the sites in the eight grid cells its search sphere can intersect."""
    cell_offsets = F.array(
        *(F.lit(list(offset)) for offset in product((0, 1), repeat=3))
    )
    probes = (
        points.withColumns(_grid_cell(COORDINATES, F.lit(radius), shift=-0.5))
        .withColumn("corner", F.explode(cell_offsets))
        .withColumns(
            {name: F.col(name) + F.col("corner")[i] for i, name in enumerate(_CELL)}
        )
    )
    indexed_sites = sites.withColumns(_grid_cell(_SITE_COORDINATES, F.lit(radius)))
    pairs = probes.join(indexed_sites, [*_CELL, *alike])
    return pairs.withColumn(
        "distance_km", great_circle_km(*COORDINATES, *_SITE_COORDINATES)
    )


def _choose_initial_radii(
    sites: DataFrame, max_km: float, min_km: float, dense_cell_threshold: int
) -> list[float]:
    """Return the ascending radii to search before `max_km`; empty if no cell is dense."""
    radii = [
        max_km / _RADIUS_GROWTH_FACTOR**step for step in range(_MAX_RADIUS_EXPANSIONS)
    ]
    cells = sites.withColumn("radius", F.explode(F.lit(radii))).withColumns(
        _grid_cell(_SITE_COORDINATES, F.col("radius"))
    )
    dense_cells = (
        cells.groupBy("radius", *_CELL)
        .count()
        .where(F.col("count") > dense_cell_threshold)
    )
    min_dense_radius = dense_cells.agg(F.min("radius")).first()[0]
    if min_dense_radius is None:
        return []
    initial_radii = (
        radius / _RADIUS_GROWTH_FACTOR
        for radius in reversed(radii)
        if radius >= min_dense_radius
    )
    return [radius for radius in initial_radii if radius > min_km]
