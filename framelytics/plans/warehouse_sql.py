"""DuckDB SQL for the expected results of ``plans.warehouse``. Assumes a UTC session time zone.

Queries ending in ``_WITHOUT_IDS`` omit the surrogate keys generated by the job, whose values are unspecified.
"""

from framelytics.plans.models_sql import VALID_BOXES, SUPPRESS_OVERLAPS
from framelytics.plans.reports_sql import EXACT_MEAN_CONFIDENCE, NAMED_FACTS

CREATE_WAREHOUSE = """
WITH seeds AS (
    SELECT unnest(['person', 'car', 'truck', 'bicycle', 'motorcycle', 'bus', 'dog', 'cat', 'chair', 'laptop'])
           AS class_name
)
SELECT 'dim_class' AS table_name, count(*) AS row_count FROM dim_class FULL JOIN seeds USING (class_name)
UNION ALL SELECT 'dim_source', count(*) + (count(*) FILTER (stream_name = 'coco128-stream') = 0)::INT FROM dim_source
UNION ALL SELECT 'detection_events', count(*) FROM detection_events
UNION ALL SELECT 'dim_time', 0
UNION ALL SELECT 'detection_summary', 0
"""

REGISTER_CLASSES_WITHOUT_IDS = """
SELECT class_name, category, false AS is_new FROM dim_class
UNION ALL
SELECT DISTINCT class_name, NULL, true FROM model_classes ANTI JOIN dim_class USING (class_name)
WHERE length(class_name) <= 100
  AND cls IN (SELECT box.cls FROM (SELECT unnest(boxes) AS box FROM model_outputs) WHERE box.conf >= 0.4)
"""

REGISTER_SOURCES_WITHOUT_IDS = """
SELECT stream_name, created_at, false AS is_new FROM dim_source
UNION ALL
SELECT DISTINCT stream_name, TIMESTAMPTZ '2025-03-17 17:05:00+00', true
FROM model_outputs ANTI JOIN dim_source USING (stream_name) WHERE length(stream_name) <= 100
"""

BUILD_DIM_TIME = """
SELECT full_ts, epoch_us(full_ts) AS time_id, hour(full_ts)::INT AS hour, day(full_ts)::INT AS day,
       month(full_ts)::INT AS month, year(full_ts)::INT AS year, dayname(full_ts) AS day_of_week
FROM (SELECT DISTINCT detected_at AS full_ts FROM detection_events)
"""

_STORED_SUMMARY = "SELECT * EXCLUDE (summary_id) FROM detection_summary"


def _refresh_summary_query(
    summary_query: str, now: str, start: str, end: str = "9999-01-01"
) -> str:
    return f"""
    SELECT * FROM ({summary_query}) WHERE hour_bucket < TIMESTAMPTZ '{start}' OR hour_bucket >= TIMESTAMPTZ '{end}'
    UNION ALL
    SELECT date_trunc('hour', detected_at), class_name, count(*), {EXACT_MEAN_CONFIDENCE}, TIMESTAMPTZ '{now}'
    FROM {NAMED_FACTS} WHERE detected_at >= TIMESTAMPTZ '{start}' AND detected_at < TIMESTAMPTZ '{end}' GROUP BY 1, 2
    """


HOURLY_ROLLUP_WITHOUT_IDS = f"""
WITH faults AS (FROM detection_events WHERE confidence IS NULL OR detected_at > TIMESTAMPTZ '2025-03-17 17:05:00')
FROM ({_refresh_summary_query(_STORED_SUMMARY, "2025-03-17 17:05:00", "2025-03-17 16:00:00")}) WHERE NOT EXISTS (FROM faults)
UNION ALL
FROM ({_STORED_SUMMARY}) WHERE EXISTS (FROM faults)
"""

REFRESH_SUMMARY_LEGACY_WITHOUT_IDS = _refresh_summary_query(
    _refresh_summary_query(
        _STORED_SUMMARY, "2025-03-17 17:05:00", "2025-03-17 16:05:00"
    ),
    "2025-03-17 17:10:00",
    "2025-03-17 16:10:00",
)

BACKFILL_SUMMARY_WITHOUT_IDS = _refresh_summary_query(
    _STORED_SUMMARY, "2025-03-17 17:05:00", "2025-03-01", "2025-03-16 12:00:00"
)

RECONCILE_SUMMARY = f"""
WITH counted AS (
    SELECT date_trunc('hour', detected_at) AS hour_bucket, class_name, count(*) AS facts FROM {NAMED_FACTS} GROUP BY ALL
),
stored AS (
    SELECT hour_bucket, class_name, count(*) AS n, sum(total_count)::BIGINT AS total FROM detection_summary GROUP BY ALL
)
SELECT hour_bucket, class_name, coalesce(facts, 0) AS fact_count, coalesce(n, 0) AS summary_rows,
       coalesce(total, 0) AS summary_count,
       CASE WHEN summary_rows = 0 THEN 'missing' WHEN fact_count = 0 THEN 'no_facts'
            WHEN summary_rows > 1 THEN 'repeated' WHEN summary_count <> fact_count THEN 'stale' ELSE 'ok' END AS status
FROM counted FULL JOIN stored USING (hour_bucket, class_name)
"""

LATE_FACT_HOURS = """
WITH stored AS (
    SELECT detected_at, date_trunc('hour', detected_at) AS hour_bucket,
           max(detected_at) OVER (ORDER BY detection_id) AS stored_after
    FROM detection_events WHERE detected_at <= TIMESTAMPTZ '2025-03-17 17:05:00+00'
)
SELECT hour_bucket, count(*) AS n_facts, count(*) FILTER (stored_after >= hour_bucket + INTERVAL 2 HOUR) AS n_late,
       max(epoch_us(stored_after) - epoch_us(detected_at)) / 1e6 AS max_delay_seconds
FROM stored GROUP BY hour_bucket HAVING n_late > 0
"""

CHECK_ROW_CONSTRAINTS = """
SELECT detection_id, 'frame_id' AS column_name, 'too_long' AS violation
FROM staged_detections WHERE length(frame_id) > 100
UNION ALL SELECT detection_id, 'detection_id', 'null' FROM staged_detections WHERE detection_id IS NULL
UNION ALL SELECT detection_id, 'frame_id', 'null' FROM staged_detections WHERE frame_id IS NULL
UNION ALL SELECT detection_id, 'detected_at', 'null' FROM staged_detections WHERE detected_at IS NULL
UNION ALL SELECT detection_id, 'confidence', 'null' FROM staged_detections WHERE confidence IS NULL
"""

CHECK_UNIQUE = """
SELECT check_name, key_value, count(*) AS n_rows FROM (
    SELECT 'detection_id' AS check_name, detection_id::TEXT AS key_value FROM detection_events
    UNION ALL SELECT 'detection_id', detection_id::TEXT FROM staged_detections
    UNION ALL SELECT 'class_name', class_name FROM dim_class
    UNION ALL SELECT 'stream_name', stream_name FROM dim_source
    UNION ALL SELECT 'hour_class', strftime(hour_bucket, '%Y-%m-%d %H:%M:%S|') || class_name FROM detection_summary
) WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

FIND_ORPHANS = """
SELECT detection_id, 'class_id' AS column_name, class_id AS missing_id
FROM staged_detections ANTI JOIN dim_class USING (class_id) WHERE class_id IS NOT NULL
UNION ALL
SELECT detection_id, 'source_id', source_id
FROM staged_detections ANTI JOIN dim_source USING (source_id) WHERE source_id IS NOT NULL
"""

LOAD_STAGED_DETECTIONS = """
WITH sound AS (
    SELECT DISTINCT * FROM staged_detections
    WHERE detection_id IS NOT NULL AND length(frame_id) <= 100 AND confidence IS NOT NULL
      AND detected_at <= TIMESTAMPTZ '2025-03-17 17:05:00+00'
      AND (class_id IS NULL OR class_id IN (SELECT class_id FROM dim_class))
      AND (source_id IS NULL OR source_id IN (SELECT source_id FROM dim_source))
)
SELECT * FROM sound ANTI JOIN detection_events USING (detection_id)
QUALIFY count(*) OVER (PARTITION BY detection_id) = 1
"""

LOAD_MODEL_OUTPUTS_WITHOUT_IDS = f"""
SELECT call_id, box_index, frame_id, detected_at, class_id, source_id, round_even(conf, 4) AS confidence,
       round_even(x1, 2) AS bbox_x, round_even(y1, 2) AS bbox_y,
       round_even(x2 - x1, 2) AS bbox_w, round_even(y2 - y1, 2) AS bbox_h
FROM ({VALID_BOXES}) LEFT JOIN dim_class USING (class_name) LEFT JOIN dim_source USING (stream_name)
"""

RELINK_UNREGISTERED_FACTS = f"""
WITH linked AS (
    SELECT detected_at, CASE WHEN length(stream_name) <= 100 THEN stream_name END AS stream_name,
           CASE WHEN length(class_name) <= 100 THEN class_name END AS class_name
    FROM ({VALID_BOXES})
)
SELECT stream_name, class_name, count(*) AS n_rows, min(detected_at) AS first_seen, max(detected_at) AS last_seen
FROM linked GROUP BY ALL
"""

UPSERT_RESCORED_FRAMES = f"""
WITH winners AS (
    SELECT frame_id, call_id, model_name FROM model_outputs WHERE frame_id IS NOT NULL AND boxes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY scored_at DESC, call_id DESC) = 1
)
SELECT frame_id, box_index, call_id, model_name, cls, conf, x1, y1, x2, y2
FROM winners JOIN ({SUPPRESS_OVERLAPS}) USING (call_id)
"""

REMOVE_REPEATED_DETECTIONS = """
SELECT detection_id, frame_id, detected_at,
       min(detection_id) OVER (PARTITION BY frame_id, class_id, source_id, confidence, bbox_x, bbox_y, bbox_w, bbox_h)
       AS kept_detection_id
FROM detection_events QUALIFY detection_id > kept_detection_id
"""

FACTS_PER_DATE = """
SELECT detected_at::DATE AS event_date, count(*) AS n_rows, count(DISTINCT frame_id) AS n_frames,
       min(detection_id) AS min_detection_id, max(detection_id) AS max_detection_id, sum(confidence) AS confidence_sum
FROM detection_events GROUP BY 1
"""

FACT_INVENTORY = """
SELECT source_id, class_id, stream_name, class_name, count(*) AS n_rows,
       count(*) FILTER (bbox_x + bbox_y + bbox_w + bbox_h IS NULL) AS n_null_boxes,
       max(detection_id) AS max_detection_id, min(detected_at) AS first_seen, max(detected_at) AS last_seen,
       sum(confidence) AS confidence_sum
FROM detection_events LEFT JOIN dim_source USING (source_id) LEFT JOIN dim_class USING (class_id) GROUP BY ALL
"""

ARCHIVED_HOURS = """
WITH facts AS (
    SELECT date_trunc('hour', detected_at) AS hour_bucket, count(*) AS n_facts,
           count(DISTINCT class_name) AS n_classes, count(class_name) AS n_named,
           min(detected_at) < TIMESTAMPTZ '2025-03-14 00:00:00+00' AS is_old
    FROM detection_events LEFT JOIN dim_class USING (class_id) GROUP BY 1
), stored AS (SELECT hour_bucket, count(*) AS n_rows, sum(total_count) AS total FROM detection_summary GROUP BY 1)
SELECT hour_bucket, if(NOT is_old, n_facts, 0) AS live_facts, if(is_old, n_facts, 0) AS archived_facts,
       if(is_old, n_classes, coalesce(n_rows, 0)) AS summary_rows,
       if(is_old, n_named, coalesce(total, 0))::BIGINT AS summary_count
FROM facts FULL JOIN stored USING (hour_bucket)
"""
