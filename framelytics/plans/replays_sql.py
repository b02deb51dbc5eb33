"""DuckDB SQL batch equivalents of the ``plans.replays`` output tables that need no image decoding."""

from framelytics.plans.frames_sql import MESSAGES
from framelytics.plans.models_sql import FRAME_STATS
from framelytics.plans.reports_sql import UNROUNDED_MEAN_CONFIDENCE

SLIDING_COUNTS = f"""
SELECT window_start, source_id, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS total,
       {UNROUNDED_MEAN_CONFIDENCE} AS avg_confidence
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, detected_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM detection_events
) GROUP BY 1, 2
"""

PRESENCE_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(detected_at) - lag(epoch_us(detected_at)) OVER in_order > 30000000, true) AS opens
    FROM detection_events WHERE source_id IS NOT NULL AND class_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_id, class_id ORDER BY detected_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id, class_id ORDER BY detected_at) AS visit FROM marked
)
SELECT source_id, class_id, min(detected_at) AS first_seen, max(detected_at) AS last_seen, count(*) AS n_detections,
       max(confidence) AS max_confidence
FROM numbered GROUP BY source_id, class_id, visit
"""

CAMERA_STATUS = f"""
SELECT stream_name, count(*) OVER camera AS n_calls, count(*) FILTER (boxes IS NULL) OVER camera AS n_failed,
       detected_at AS last_seen, m.frame_id AS last_frame_id, m.latency_ms AS last_latency_ms,
       n_detections AS last_detections
FROM model_outputs m LEFT JOIN ({FRAME_STATS}) USING (call_id) WHERE stream_name IS NOT NULL
WINDOW camera AS (PARTITION BY stream_name)
QUALIFY row_number() OVER (camera ORDER BY detected_at DESC, call_id DESC) = 1
"""

UNIQUE_FRAMES = f"""
SELECT sent_frame_id AS frame_id, msg_partition, msg_offset, appended_at, stream_name
FROM {MESSAGES} WHERE sent_frame_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sent_frame_id ORDER BY appended_at, msg_partition, msg_offset) = 1
"""

UNSCORED_FRAMES = f"""
SELECT msg_partition, msg_offset, sent_frame_id AS frame_id, appended_at
FROM {MESSAGES} m WHERE sent_frame_id IS NOT NULL AND NOT EXISTS (
    FROM model_outputs c WHERE c.frame_id = m.sent_frame_id AND boxes IS NOT NULL
     AND scored_at BETWEEN appended_at AND appended_at + INTERVAL 10 MINUTE
)
"""
