"""Frame-level analytics: occupancy, class co-occurrence and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from framelytics.functions.times import HOUR, hour_start, to_micros, micros_into_bucket
from framelytics.operators.dimensions import join_classes
from framelytics.runtime import materialize
from framelytics.schemas import FACT_COLUMNS


def peak_occupancy(facts: DataFrame) -> DataFrame:
    """Return the peak per-frame object count and when it first occurred, per camera, class and hour.

    Facts are deduplicated before counting.
    """
    # Rank by highest object count, then earliest time, in a single number; a struct would force a sort.
    micros_per_hour = to_micros(HOUR)
    encoded_peak = F.max(
        col("objects") * micros_per_hour - micros_into_bucket("detected_at", HOUR)
    )
    return (
        facts.filter(col("source_id").isNotNull() & col("class_id").isNotNull())
        .select(*(name for name in FACT_COLUMNS if name != "detection_id"))
        .distinct()
        .groupBy("source_id", "class_id", "frame_id", "detected_at")
        .agg(count("*").alias("objects"))
        .withColumn("hour_bucket", hour_start("detected_at"))
        .groupBy("source_id", "class_id", "hour_bucket")
        .agg(
            count("*").alias("n_frames"),
            F.max("objects").alias("peak_count"),
            timestamp_micros(
                unix_micros("hour_bucket")
                + F.max("objects") * micros_per_hour
                - encoded_peak
            ).alias("peak_at"),
            avg("objects").alias("avg_count"),
        )
    )


def frame_classes(facts: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Return each frame's sorted, distinct registered class names as ``classes``, bounded by the dimension size."""
    enriched = join_classes(facts.select("frame_id", "class_id"), dim_class)
    return (
        enriched.groupBy("frame_id")
        .agg(sort_array(collect_set("class_name")).alias("classes"))
        .drop("frame_id")
    )


def class_cooccurrence(facts: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Return the class pairs that co-occur in a frame, with their ``lift`` relative to independence.

    Pairs are generated once per distinct class set rather than per frame or per box.
    """
    class_sets = materialize(
        frame_classes(facts, dim_class)
        .groupBy("classes")
        .agg(count("*").alias("frames"))
    )
    # A self-pair holds the total number of frames containing that class.
    class_frame_count = F.max(
        when(col("class_a") == col("class_b"), col("frames_both"))
    )
    total_frames = class_sets.agg(F.sum("frames").cast("double")).scalar()
    return (
        class_sets.select("*", posexplode("classes").alias("position", "class_a"))
        .withColumn(
            "class_b", explode(F.slice("classes", col("position") + 1, size("classes")))
        )
        .groupBy("class_a", "class_b")
        .agg(F.sum("frames").alias("frames_both"))
        .withColumn("frames_a", class_frame_count.over(Window.partitionBy("class_a")))
        .withColumn("frames_b", class_frame_count.over(Window.partitionBy("class_b")))
        .filter(col("class_a") != col("class_b"))
        .withColumn(
            "lift",
            col("frames_both")
            * total_frames
            / (col("frames_a").cast("double") * col("frames_b")),
        )
    )


def frequent_class_sets(
    facts: DataFrame, dim_class: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Use FP-Growth to find class sets of any size that occur in at least ``min_share`` of the frames."""
    frames = materialize(frame_classes(facts, dim_class))
    total_frames = max(frames.count(), 1)
    # Set minSupport half a frame below the exact count so floating-point error cannot shift the threshold.
    min_frames = math.ceil(Fraction(str(min_share)) * total_frames)
    model = FPGrowth(
        itemsCol="classes", minSupport=(min_frames - 0.5) / total_frames
    ).fit(frames)
    return model.freqItemsets.select(
        array_join(sort_array("items"), "|").alias("class_names"),
        size("items").alias("set_size"),
        col("freq").alias("n_frames"),
        (col("freq") / total_frames).alias("frame_share"),
    )
