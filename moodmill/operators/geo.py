"""Geospatial operators. Bounding boxes include their edges and do not cross the antimeridian."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POLARITIES, positive_share, hit_sum_aggregates
from moodmill.operators.lookup import lookup_join

# Cell size in degrees for each grid level of the spatial index, finest first.
CELL_DEGREES = (1 / 64, 1 / 8, 1.0, 8.0, 64.0)
# A box is indexed in the finest grid in which its sides are at most this many cells long.
MAX_CELLS_PER_SIDE = 8
BOX_INDEX_ROW_BYTES = 64


class Box(NamedTuple):
    """A bounding box, in degrees."""

    west: float
    south: float
    east: float
    north: float

    def holds_status(self) -> Column:
        """Return whether the box contains ``lon`` and ``lat``. False for null or NaN values."""
        in_lon_range = F.col("lon").between(self.west, self.east)
        return (
            _are_numbers("lon", "lat")
            & in_lon_range
            & F.col("lat").between(self.south, self.north)
        )


WORLD = Box(-180.0, -90.0, 180.0, 90.0)


def filter_bounding_box(statuses: DataFrame, box: Box = WORLD) -> DataFrame:
    """Return the statuses located in ``box``."""
    return statuses.filter(box.holds_status())


def _are_numbers(*columns: str) -> Column:
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull() & ~F.isnan(column)
    return condition


def _grid_index(coordinate: str) -> Column:
    """Return the row or column index in ``grid`` of a coordinate clamped to [-180, 180]."""
    offset_degrees = F.least(F.greatest(coordinate, F.lit(-180.0)), F.lit(180.0)) + 180
    return F.floor(offset_degrees / F.lit(list(CELL_DEGREES))[F.col("grid")])


def _cell_key(x: Column, y: Column) -> Column:
    """Pack a cell's position and ``grid`` level into one integer, the fastest type of join key."""
    return (F.shiftleft(x, 32) + F.shiftleft(y, 8) + F.col("grid")).alias("cell")


def _index_boxes_by_cell(boxes: DataFrame) -> DataFrame:
    """Build a spatial index with one row per non-empty box and grid cell it intersects."""
    west, south, east, north = map(F.col, Box._fields)
    valid_boxes = boxes.filter(
        _are_numbers(*Box._fields) & (west <= east) & (south <= north)
    )
    longest_side = F.greatest(east - west, north - south)
    grid = sum(
        (longest_side > size * MAX_CELLS_PER_SIDE).cast("int")
        for size in CELL_DEGREES[:-1]
    )
    return (
        valid_boxes.withColumn("grid", grid)
        .withColumn(
            "x", F.explode(F.sequence(_grid_index("west"), _grid_index("east")))
        )
        .withColumn(
            "y", F.explode(F.sequence(_grid_index("south"), _grid_index("north")))
        )
        .select("box_id", *Box._fields, "grid", _cell_key(F.col("x"), F.col("y")))
    )


def join_boxes(statuses: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each status to every box that contains it, adding ``box_id``.

    Uses an equi-join on grid cells followed by an exact containment check. Each box is indexed at
    a grid level suited to its size, so a status is compared only with nearby boxes.
    """
    box_index = _index_boxes_by_cell(boxes)
    n_cells, grids = box_index.agg(F.count("*"), F.collect_set("grid")).first()
    probes = (
        statuses.filter(_are_numbers("lon", "lat"))
        .withColumn("grid", F.explode(F.lit(grids).cast("array<int>")))
        .select(*statuses.columns, _cell_key(_grid_index("lon"), _grid_index("lat")))
    )
    candidates = lookup_join(probes, box_index, ["cell"], n_cells * BOX_INDEX_ROW_BYTES)
    is_inside = Box(*map(F.col, Box._fields)).holds_status()
    return candidates.filter(is_inside).select("box_id", *statuses.columns)


def polarity_by_box(scores: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate status counts and hits per box, including boxes with no statuses."""
    matched = join_boxes(scores, boxes)
    totals = matched.groupBy("box_id").agg(
        F.count("*").alias("n_statuses"), *hit_sum_aggregates()
    )
    all_boxes = boxes.select("box_id", "box_name").join(totals, "box_id", "left")
    return all_boxes.fillna(0, ["n_statuses", *POLARITIES]).select(
        "*", positive_share()
    )


def polarity_by_cell(scores: DataFrame) -> DataFrame:
    """Count statuses, distinct authors and hits per ``hour_start`` and one-degree cell."""
    cell_cols = [
        F.floor(name).cast("int").alias(f"cell_{name}") for name in ("lon", "lat")
    ]
    # Pre-aggregate by author to split skewed cells and reduce a high-volume author to one row.
    authors = scores.groupBy("hour_start", *cell_cols, "user_id").agg(
        F.count("*").alias("n_statuses"), *hit_sum_aggregates()
    )
    return authors.groupBy("hour_start", "cell_lon", "cell_lat").agg(
        F.sum("n_statuses").alias("n_statuses"),
        F.count("*").alias("n_authors"),
        *hit_sum_aggregates(),
    )
