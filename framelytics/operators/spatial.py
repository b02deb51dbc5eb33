"""Spatial analytics within a camera's view. Coordinates are compared as integer hundredths of a pixel."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from framelytics.functions.boxes import (
    CORNERS,
    area,
    grid_cell,
    intersects,
    intersection_area,
)
from framelytics.functions.numbers import UNITS_PER_PIXEL, coordinate_units
from framelytics.operators.skew import doubly_salted_join
from framelytics.schemas import BBOX_COLUMNS, FRAME_SIZE

CELL_PIXELS = 32
_JOIN_CELL_PIXELS = 160


def with_exact_corners(facts: DataFrame, *required_cols: str) -> DataFrame:
    """Drop facts with nulls in the box columns or ``required_cols``, and add integer corners x1, y1, x2, y2."""
    x, y, width, height = (coordinate_units(name) for name in BBOX_COLUMNS)
    valid_facts = facts.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*required_cols, *BBOX_COLUMNS))
    )
    return valid_facts.withColumns(
        {"x1": x, "y1": y, "x2": x + width, "y2": y + height}
    )


def _centre_cell(cell_pixels: int) -> list[Column]:
    return [
        grid_cell(col(f"{axis}1"), col(f"{axis}2"), cell_pixels).alias(f"cell_{axis}")
        for axis in "xy"
    ]


def box_heatmap(facts: DataFrame, cell_pixels: int = CELL_PIXELS) -> DataFrame:
    """Compute the count and mean area of the boxes centred in each grid cell, per camera and class."""
    total_area = F.sum(expr("double((x2 - x1) * (y2 - y1))"))
    return (
        with_exact_corners(facts, "source_id", "class_id")
        .groupBy("source_id", "class_id", *_centre_cell(cell_pixels))
        .agg(
            F.count("*").alias("total"),
            (total_area / (F.count("*") * UNITS_PER_PIXEL**2)).alias("avg_area"),
        )
    )


def _find_connected_components(cells: Column) -> Column:
    """Group an array of cells into connected components, where cells that share an edge are adjacent."""

    def add_cell(zones: Column, cell: Column) -> Column:
        def is_adjacent(zone: Column) -> Column:
            return exists(
                zone,
                lambda c: F.abs(c.cell_x - cell.cell_x) + F.abs(c.cell_y - cell.cell_y)
                == 1,
            )

        merged_zone = concat(flatten(F.filter(zones, is_adjacent)), array(cell))
        return concat(
            F.filter(zones, lambda zone: ~is_adjacent(zone)), array(merged_zone)
        )

    return aggregate(
        cells,
        array().cast("array<array<struct<cell_x:int,cell_y:int,total:bigint>>>"),
        add_cell,
    )


def activity_zones(
    facts: DataFrame, cell_pixels: int = CELL_PIXELS, busy_factor: int = 2
) -> DataFrame:
    """Find connected regions of cells with at least ``busy_factor`` times their camera's mean count.

    Facts are pre-aggregated per cell, so the grid size bounds each camera's group regardless of data volume.
    """
    camera_window = Window.partitionBy("source_id")
    is_busy = col("total") * F.count("*").over(camera_window) >= busy_factor * F.sum(
        "total"
    ).over(camera_window)
    cells_per_row = math.ceil(FRAME_SIZE / cell_pixels)
    zone = col("zone")
    return (
        with_exact_corners(facts, "source_id")
        .groupBy("source_id", *_centre_cell(cell_pixels))
        .agg(F.count("*").alias("total"))
        .withColumn("is_busy", is_busy)
        .filter("is_busy")
        .groupBy("source_id")
        .agg(collect_list(struct("cell_x", "cell_y", "total")).alias("cells"))
        .select(
            "source_id", explode(_find_connected_components(col("cells"))).alias("zone")
        )
        .select(
            "source_id",
            array_min(
                transform(zone, lambda cell: cells_per_row * cell.cell_y + cell.cell_x)
            ).alias("zone_id"),
            size(zone).alias("n_cells"),
            aggregate(
                zone.total, lit(0).cast("bigint"), lambda acc, count: acc + count
            ).alias("n_detections"),
            array_min(zone.cell_x).alias("min_x"),
            array_max(zone.cell_x).alias("max_x"),
            array_min(zone.cell_y).alias("min_y"),
            array_max(zone.cell_y).alias("max_y"),
        )
    )


def person_vehicle_overlaps(facts: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Return person-vehicle pairs in the same frame where the vehicle's box covers at least half of the person's.

    A box that covers half of another also contains its centre. Joining each person to the vehicles that
    overlap the grid cell of that centre therefore finds every match without a per-frame cross join.
    """
    boxes = with_exact_corners(facts).filter((col("bbox_w") > 0) & (col("bbox_h") > 0))

    def filter_by_category(category: str) -> DataFrame:
        return boxes.join(dim_class.filter(col("category") == category), "class_id")

    def explode_cells(axis: str) -> Column:
        bounds = (col(f"{axis}1"), col(f"{axis}2"))
        return explode(
            sequence(*(grid_cell(bound, bound, _JOIN_CELL_PIXELS) for bound in bounds))
        )

    frame_key = ("frame_id", "detected_at")
    people = filter_by_category("human").select(
        *frame_key,
        *_centre_cell(_JOIN_CELL_PIXELS),
        "source_id",
        col("detection_id").alias("person_id"),
        struct(*CORNERS).alias("person"),
    )
    vehicles = filter_by_category("vehicle").select(
        *frame_key,
        explode_cells("x").alias("cell_x"),
        explode_cells("y").alias("cell_y"),
        col("detection_id").alias("vehicle_id"),
        col("class_name").alias("vehicle_class"),
        struct(*CORNERS).alias("vehicle"),
    )
    overlap = f"try_divide({intersection_area('person', 'vehicle')}, {area('person')})"
    return (
        doubly_salted_join(
            people,
            vehicles,
            [*frame_key, "cell_x", "cell_y"],
            "person_id",
            "vehicle_id",
        )
        .filter(f"{intersects('person', 'vehicle')} AND {overlap} >= 0.5D")
        .selectExpr(
            "person_id",
            "vehicle_id",
            *frame_key,
            "source_id",
            "vehicle_class",
            f"{overlap} AS overlap",
        )
    )
