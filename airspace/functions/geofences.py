"""An index from places to geofences, so that a position is only held against the boxes around it.

The sky is cut into grids of several cell sizes. Every box is entered in the finest grid where it
touches few cells, so the index grows with the number of boxes, whatever their size. A position looks up
one cell of each grid and tests the boxes entered there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.functions.geo import StoredBox

#: Cell sizes in degrees, fine to coarse; the last grid is a single cell.
CELL_DEGREES = (2, 20, 1000)
#: A box is entered in this many cells at most.
MOST_CELLS = 16


def _row(lat: Column, size: int) -> Column:
    return F.floor((F.greatest(F.lit(-90.0), F.least(F.lit(90.0), lat)) + 90) / size).cast("int")


def _column(lon: Column, size: int) -> Column:
    return F.floor((F.greatest(F.lit(-180.0), F.least(F.lit(180.0), lon)) + 180) / size).cast("int")


def _grids() -> list[tuple[int, int, int]]:
    """Cell size, columns and number of the first cell of each grid, then the number of all cells."""
    grids, first = [], 0
    for size in CELL_DEGREES:
        columns = 360 // size + 1
        grids.append((size, columns, first))
        first += columns * (180 // size + 1)
    return [*grids, (0, 0, first)]


def geofence_index(boxes: DataFrame) -> Column:
    """The index as one value for use in other frames: for each cell, the boxes that touch it.

    ``boxes`` has the columns of ``geofences``. Boxes over the 180th meridian are entered on both sides of it.
    """
    *grids, (_, _, n_cells) = _grids()
    entered = None
    for size, columns, first in reversed(grids):
        rows = F.sequence(_row(F.col("lat_min"), size), _row(F.col("lat_max"), size))
        west, east = _column(F.col("lon_min"), size), _column(F.col("lon_max"), size)
        wrapped = F.array_union(F.sequence(west, F.lit(columns - 1)), F.sequence(F.lit(0), east))
        across = F.when(F.col("lon_min") > F.col("lon_max"), wrapped).otherwise(F.sequence(F.least(west, east), east))
        cells = F.flatten(F.transform(rows, lambda r: F.transform(across, lambda c: r * columns + c + first)))
        entered = cells if entered is None else F.when(F.size(rows) * F.size(across) <= MOST_CELLS, cells).otherwise(entered)
    there = boxes.where("lat_min <= lat_max").select(F.explode(entered).alias("cell"), F.struct(*boxes.columns).alias("box"))
    every = boxes.sparkSession.range(0, n_cells, 1, 1).select(F.col("id").cast("int").alias("cell"), F.lit(None).alias("box"))
    cells = there.union(every).groupBy("cell").agg(F.collect_list("box").alias("boxes"))  # nulls are not collected
    ordered = F.sort_array(F.collect_list(F.struct("cell", "boxes")))
    return cells.agg(F.transform(ordered, lambda c: c["boxes"])).scalar()


def boxes_near(index: Column, lat: Column, lon: Column) -> Column:
    """The boxes entered in the cells of a position."""
    cells = [_row(lat, size) * columns + _column(lon, size) + first for size, columns, first in _grids()[:-1]]
    return F.concat(*(F.coalesce(F.get(index, cell), F.array()) for cell in cells))


def with_geofences(places: DataFrame, boxes: DataFrame, name: str = "geofences") -> DataFrame:
    """Add the names of the boxes that hold each row's ``latitude`` and ``longitude``, by the edge rules of
    ``StoredBox``; an empty list without both coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    near = places.withColumn("_near", boxes_near(geofence_index(boxes), lat, lon))
    holding = F.transform(F.filter("_near", lambda box: StoredBox(box).contains(lat, lon)), lambda box: box["name"])
    return near.withColumn(name, F.coalesce(holding, F.array().cast("array<string>"))).drop("_near")
