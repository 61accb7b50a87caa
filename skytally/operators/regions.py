"""Spatial outlier detection and heat event clustering across neighbouring places."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import count_true, exceeds, median_of_sorted
from skytally.operators.climate import HOT_EXCESS, find_hot_days
from skytally.operators.components import connected_components
from skytally.operators.history import collect_highs_by_month, get_usable_rows
from skytally.operators.lookups import Lookup
from skytally.operators.places import (
    NEIGHBOUR_KEY,
    as_neighbour,
    find_nearest_neighbours,
)
from skytally.schemas import PLACE, PLACE_DAY
from skytally.sources.scratch import materialize

_CELL = ("cell_north", "cell_east")
_CELL_DAY = (*_CELL, "obs_date")
_NUM_LONGITUDE_CELLS = 360


def find_spatial_outliers(
    history: DataFrame,
    positions: DataFrame,
    max_difference: float = 5.0,
    num_neighbours: int = 5,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find daily highs that differ from the nearest neighbours' median by over `max_difference`."""
    monthly_highs = materialize(collect_highs_by_month(get_usable_rows(history)))
    neighbour_months = (
        join_neighbour_highs(monthly_highs, positions, num_neighbours)
        .groupBy(*PLACE, "year", "month")
        .agg(F.collect_list("their_highs").alias("around"))
    )
    daily_highs = monthly_highs.join(
        neighbour_months, [*PLACE, "year", "month"]
    ).select("*", F.posexplode("highs").alias("day", "temp_max"))
    neighbour_highs = [F.get(F.get("around", i), "day") for i in range(num_neighbours)]
    with_neighbour_stats = daily_highs.withColumns(
        {
            "obs_date": F.make_date("year", "month", F.col("day") + 1),
            "theirs": F.sort_array(F.array(*neighbour_highs), asc=False),
            "neighbours": count_true(high.isNotNull() for high in neighbour_highs),
        }
    ).withColumn("neighbour_median", median_of_sorted("theirs", F.col("neighbours")))
    is_outlier = exceeds(
        F.abs(F.col("temp_max") - F.col("neighbour_median")), max_difference
    )
    return with_neighbour_stats.where(
        (F.col("neighbours") >= min_neighbours) & is_outlier
    ).select(*PLACE_DAY, "temp_max", "neighbour_median", "neighbours")


def join_neighbour_highs(
    monthly_highs: DataFrame, positions: DataFrame, num_neighbours: int
) -> DataFrame:
    """Join each place from `collect_highs_by_month` to its nearest neighbours' highs (`their_highs`)."""
    matched_positions = positions.join(
        monthly_highs.select(*PLACE).distinct(), list(PLACE), "left_semi"
    )
    neighbour_highs = as_neighbour(monthly_highs).withColumnRenamed(
        "highs", "their_highs"
    )
    return find_nearest_neighbours(matched_positions, num_neighbours).join(
        neighbour_highs, list(NEIGHBOUR_KEY)
    )


def find_heat_events(
    history: DataFrame, positions: DataFrame, excess: float = HOT_EXCESS
) -> DataFrame:
    """Cluster hot days that are connected in space and time, returning one row per event.

    Hot days are connected if they are at most a day apart and in the same or adjacent one-degree
    grid cells. An event is identified by its first date and place.

    The graph is built over cells rather than places, so however many places share a cell, a node
    has at most 26 neighbours.
    """
    cells = positions.select(
        *PLACE,
        F.floor("latitude").alias("cell_north"),
        F.pmod(F.floor("longitude"), F.lit(_NUM_LONGITUDE_CELLS)).alias("cell_east"),
    )
    hot_days = find_hot_days(history, excess).select(*PLACE_DAY, "temp_max")
    gridded_hot_days = materialize(Lookup(cells, PLACE).join(hot_days))
    spells = _find_hot_spells(gridded_hot_days)
    events = spells.join(
        connected_components(_link_adjacent_spells(spells)), "node", "left"
    ).select(*_CELL_DAY, F.coalesce("component", "node").alias("event"))
    place_stats = (
        Lookup(events, _CELL_DAY)
        .join(gridded_hot_days)
        .groupBy("event", *PLACE)
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("temp_max").alias("peak_temp"),
        )
    )
    summary = place_stats.groupBy("event").agg(
        F.min(F.struct("start_date", *PLACE)).alias("origin"),
        F.max("end_date").alias("end_date"),
        F.sum("days").alias("place_days"),
        F.count("*").alias("places"),
        F.max("peak_temp").alias("peak_temp"),
    )
    return summary.select("origin.*", "end_date", "place_days", "places", "peak_temp")


def _find_hot_spells(gridded_hot_days: DataFrame) -> DataFrame:
    """Return each cell's hot days. Consecutive days share a `node` ID to shorten graph paths."""
    row_number = F.row_number().over(Window.partitionBy(*_CELL).orderBy("obs_date"))
    spells = (
        gridded_hot_days.select(*_CELL_DAY)
        .distinct()
        .withColumn("spell", F.date_sub("obs_date", row_number))
        .groupBy(*_CELL, "spell")
        .agg(F.sequence(F.min("obs_date"), F.max("obs_date")).alias("dates"))
    )
    # The IDs depend on the partitioning, so materialize them before they are used downstream.
    nodes = materialize(spells.withColumn("node", F.monotonically_increasing_id()))
    return nodes.select(*_CELL, F.explode("dates").alias("obs_date"), "node")


def _link_adjacent_spells(spells: DataFrame) -> DataFrame:
    """Build the edges between spells in adjacent cells.

    Edges are undirected, so checking half of the directions finds each edge once.
    """
    directions = [offset for offset in product((-1, 0, 1), repeat=2) if offset > (0, 0)]
    offsets = F.array(
        *(
            F.lit([*offset, day_offset])
            for offset in directions
            for day_offset in (-1, 0, 1)
        )
    )
    north_offset, east_offset, day_offset = (F.col("step")[axis] for axis in range(3))
    shifted = spells.withColumn("step", F.explode(offsets)).select(
        F.try_add("cell_north", north_offset).alias("cell_north"),
        F.pmod(F.col("cell_east") + east_offset, F.lit(_NUM_LONGITUDE_CELLS)).alias(
            "cell_east"
        ),
        F.date_add("obs_date", day_offset).alias("obs_date"),
        F.col("node").alias("other"),
    )
    return spells.join(shifted, list(_CELL_DAY)).select("node", "other").distinct()
