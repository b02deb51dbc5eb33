"""Cluster box shapes with weighted k-means over the distinct widths and heights.

Several independently initialised runs share each pass over the data. Sampling uses hashes of the shapes
and sums use integers, so the centres do not depend on how the facts are partitioned.

Nearly every box has a unique shape, so each pass prunes distance computations that cannot affect its result.
The centres are the same as without pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    floor,
    hypot,
    lit,
    log2,
    min_by,
    shiftleft,
)

from framelytics.functions import Sql
from framelytics.functions.numbers import UNITS_PER_PIXEL, coordinate_units
from framelytics.runtime import materialize

Centres = list[tuple[float, float]]

_SIZE_COLUMNS = ("bbox_w", "bbox_h")
_RESULT_SCHEMA = "cluster_no int, centre_w double, centre_h double, n_boxes bigint, squared_error double"
_NUM_RUNS = 6
_LLOYD_STEPS = 12
# Pruning parameters. These affect performance only, never the result.
_CELLS_PER_DOUBLING = 64
_SHORTLIST = 20_000
_ROUNDING_MARGIN = 1 + 1e-9


def _aggregate_shapes(facts: DataFrame) -> DataFrame:
    """Count boxes per distinct shape and assign its grid ``cell``. The grid is logarithmic to suit any image size."""
    column, row = (floor(log2(side) * _CELLS_PER_DOUBLING) for side in _SIZE_COLUMNS)
    boxes = facts.filter((col("bbox_w") > 0) & (col("bbox_h") > 0))
    return (
        boxes.groupBy(*_SIZE_COLUMNS)
        .agg(count("*").alias("n_boxes"))
        .withColumn("cell", shiftleft(column, 20) + row)
    )


def _with_units(shapes: DataFrame) -> DataFrame:
    return shapes.withColumns(
        {
            f"{side}_units": coordinate_units(side) * col("n_boxes")
            for side in _SIZE_COLUMNS
        }
    )


def _aggregate_cells(shapes: DataFrame) -> DataFrame:
    """Aggregate shapes per ``cell`` into totals and the midpoint and ``diagonal`` of their bounding rectangle."""
    totals = (
        F.sum(name).alias(name) for name in ("n_boxes", "bbox_w_units", "bbox_h_units")
    )
    midpoint = (((F.min(side) + F.max(side)) / 2).alias(side) for side in _SIZE_COLUMNS)
    diagonal = hypot(*(F.max(side) - F.min(side) for side in _SIZE_COLUMNS))
    return (
        _with_units(shapes)
        .groupBy("cell")
        .agg(*totals, *midpoint, diagonal.alias("diagonal"))
    )


def _explode_runs(rows: DataFrame, runs: list[Centres]) -> DataFrame:
    return rows.selectExpr("*", f"explode(sequence(0, {len(runs) - 1})) AS search")


def _with_nearest_centre(rows: DataFrame, runs: list[Centres]) -> DataFrame:
    """Add the squared distances ``d1``, ``d2``... to the centres of each row's run (``search``), and the nearest centre.

    The centres are passed as data. Inlining them in the distance expressions would make Spark generate new code
    for every pass, in a method too long for the JVM to compile.
    """

    def to_struct(centres: Centres) -> Sql:
        return f"struct({', '.join(f'{w}D AS w{n}, {h}D AS h{n}' for n, (w, h) in enumerate(centres, 1))})"

    cluster_ids = range(1, len(runs[0]) + 1)
    squared_distances = (
        f"(bbox_w - w{n}) * (bbox_w - w{n}) + (bbox_h - h{n}) * (bbox_h - h{n}) AS d{n}"
        for n in cluster_ids
    )
    min_distance = (
        f"least({', '.join(f'd{n}' for n in cluster_ids)})"
        if len(cluster_ids) > 1
        else "d1"
    )
    return (
        rows.selectExpr(
            "*", f"inline(array(array({', '.join(map(to_struct, runs))})[search]))"
        )
        .selectExpr(*rows.columns, *squared_distances)
        .selectExpr("*", f"{min_distance} AS distance")
        .selectExpr(
            "*",
            f"CASE distance {' '.join(f'WHEN d{n} THEN {n}' for n in cluster_ids)} END AS cluster_no",
        )
    )


def _sample_next_centres(
    shapes: DataFrame, runs: list[Centres], seed: int, threshold: float
) -> list[Row]:
    """Return the shape with the lowest weighted sampling key (``lot``) for each run.

    A shape is pruned only if its key exceeds ``threshold`` divided by its squared distance.
    A threshold of 1 disables pruning.
    """

    def uniform(run_index: int | Sql) -> Sql:
        bits = f"shiftrightunsigned(xxhash64({seed}, {run_index}, {len(runs[0])}, bbox_w, bbox_h), 12)"
        return f"({bits} + 1) / {2**52}"

    # 1 - u is a cheap lower bound of -ln(u).
    is_candidate = " OR ".join(
        f"1 - {uniform(run_index)} <= {threshold}D * n_boxes"
        for run_index in range(len(runs))
    )
    candidates = _explode_runs(shapes.filter(is_candidate), runs)
    with_distances = (
        _with_nearest_centre(candidates, runs)
        if runs[0]
        else candidates.withColumn("distance", lit(1))
    )
    with_keys = with_distances.selectExpr(
        "*", f"try_divide(-ln({uniform('search')}), n_boxes * distance) AS lot"
    )
    # Aggregate width and height separately: a struct of both would force a sort-based aggregation.
    sides = (min_by(side, "lot").alias(side) for side in _SIZE_COLUMNS)
    sampled = with_keys.groupBy("search").agg(F.min("lot").alias("lot"), *sides)
    return sorted(sampled.filter("lot IS NOT NULL").collect())


def _init_centres(shapes: DataFrame, k: int, seed: int) -> list[Centres]:
    """Initialise centres with k-means++, sampling boxes in proportion to squared distance from the nearest centre.

    Each draw tries a hash-based shortlist first and falls back to all shapes if a pruned one could be selected.
    """
    runs: list[Centres] = [[] for _ in range(_NUM_RUNS)]
    n_boxes, diagonal = shapes.agg(
        F.sum("n_boxes"), hypot(*(F.max(side) - F.min(side) for side in _SIZE_COLUMNS))
    ).first()
    if not n_boxes:
        return runs
    threshold = min(_SHORTLIST / n_boxes, 1)
    for _ in range(k):
        max_squared_distance = (diagonal**2 if runs[0] else 1) * _ROUNDING_MARGIN
        sampled = _sample_next_centres(shapes, runs, seed, threshold)
        if (
            threshold < 1
            and sum(shape.lot * max_squared_distance < threshold for shape in sampled)
            < _NUM_RUNS
        ):
            sampled = _sample_next_centres(shapes, runs, seed, 1)
        if len(sampled) < _NUM_RUNS:
            break
        runs = [
            [*centres, (shape.bbox_w, shape.bbox_h)]
            for centres, shape in zip(runs, sampled, strict=True)
        ]
    return runs


def _assign_clusters(
    shapes: DataFrame, cells: DataFrame, runs: list[Centres]
) -> DataFrame:
    """Assign whole cells to each run's clusters, falling back to individual shapes near cluster boundaries.

    By the triangle inequality, all shapes in a cell share the centre nearest to its midpoint if every other
    centre is farther from the midpoint by more than the diagonal.
    """
    radius = f"(sqrt(distance) + diagonal) * {_ROUNDING_MARGIN}D"
    n_nearby_centres = " + ".join(
        f"int(sqrt(d{n}) <= {radius})" for n in range(1, len(runs[0]) + 1)
    )
    with_distances = _with_nearest_centre(_explode_runs(cells, runs), runs)
    # The explode stops Spark from inlining every distance expression into the filters below.
    assigned_cells = with_distances.selectExpr(
        "*", f"explode(array({n_nearby_centres} > 1)) AS on_border"
    )
    # Safe to broadcast: the grid bounds the row count regardless of the number of boxes.
    border_cells = broadcast(
        assigned_cells.filter("on_border").select("cell", "search")
    )
    border_shapes = _with_units(
        _with_nearest_centre(shapes.join(border_cells, "cell"), runs)
    )
    return (
        assigned_cells.filter("NOT on_border")
        .drop("diagonal", "on_border")
        .unionByName(border_shapes)
    )


def _summarize_clusters(shapes: DataFrame, runs: list[Centres]) -> DataFrame:
    """Return the box count and sum of squared errors per run (``search``) and ``cluster_no``."""
    return (
        _with_nearest_centre(_explode_runs(shapes, runs), runs)
        .groupBy("search", "cluster_no")
        .agg(
            F.sum("n_boxes").alias("n_boxes"),
            F.sum(col("distance") * col("n_boxes")).alias("squared_error"),
        )
    )


def _fit_best_centres(shapes: DataFrame, runs: list[Centres]) -> Centres:
    """Run Lloyd's algorithm and return the centres of the run with the fewest empty clusters, then the lowest error."""
    cells = materialize(_aggregate_cells(shapes))
    means = [
        (F.sum(f"{side}_units") / F.sum("n_boxes") / UNITS_PER_PIXEL).alias(side)
        for side in _SIZE_COLUMNS
    ]
    for _ in range(_LLOYD_STEPS):
        previous = [list(centres) for centres in runs]
        for cluster in (
            _assign_clusters(shapes, cells, previous)
            .groupBy("search", "cluster_no")
            .agg(*means)
            .collect()
        ):
            runs[cluster.search][cluster.cluster_no - 1] = (
                cluster.bbox_w,
                cluster.bbox_h,
            )
        if runs == previous:
            break
    clusters = _summarize_clusters(shapes, previous).collect()
    errors = [
        [cluster.squared_error for cluster in clusters if cluster.search == n]
        for n in range(len(runs))
    ]
    return sorted(
        min(
            zip(errors, runs, strict=True),
            key=lambda pair: (-len(pair[0]), sum(pair[0])),
        )[1]
    )


def cluster_box_shapes(facts: DataFrame, k: int = 9, seed: int = 0) -> DataFrame:
    """Return ``k`` cluster centres with box counts and squared errors, or one per distinct shape if there are fewer."""
    shapes = materialize(_aggregate_shapes(facts))
    runs = _init_centres(shapes, k, seed)
    if not runs[0]:
        return facts.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    centres = _fit_best_centres(shapes, runs)
    widths, heights = (
        element_at(lit(list(side)), col("cluster_no"))
        for side in zip(*centres, strict=True)
    )
    return _summarize_clusters(shapes, [centres]).select(
        "cluster_no",
        widths.alias("centre_w"),
        heights.alias("centre_h"),
        "n_boxes",
        "squared_error",
    )
