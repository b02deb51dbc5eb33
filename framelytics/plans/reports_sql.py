"""DuckDB SQL equivalents of the queries in ``plans.reports``. Assumes a UTC session time zone."""

NAMED_FACTS = "(SELECT f.*, class_name, category FROM detection_events f JOIN dim_class USING (class_id))"

_CONFIDENCE_UNITS = "sum((confidence::DECIMAL(12, 4) * 10000)::BIGINT)"
UNROUNDED_MEAN_CONFIDENCE = f"{_CONFIDENCE_UNITS} / (10000 * count(*))"
EXACT_MEAN_CONFIDENCE = (
    f"((2 * {_CONFIDENCE_UNITS} + count(*)) // (2 * count(*)))::DOUBLE / 10000"
)

HOURLY_TOTALS = f"""
SELECT date_trunc('hour', detected_at) AS hour_bucket, class_name, count(*) AS total_count,
       {EXACT_MEAN_CONFIDENCE} AS avg_confidence
FROM {NAMED_FACTS} GROUP BY 1, 2
"""

HOURLY_CLASS_SUMMARY = f"""
SELECT *, (row_number() OVER (PARTITION BY hour_bucket ORDER BY total_count DESC, class_name))::INT AS place
FROM ({HOURLY_TOTALS}) ORDER BY hour_bucket, place
"""

CLASS_LEADERBOARD = f"""
SELECT class_name, count(*) AS total,
       ((2 * {_CONFIDENCE_UNITS} + 10 * count(*)) // (20 * count(*)))::DOUBLE / 1000 AS avg_conf,
       (row_number() OVER (ORDER BY count(*) DESC, class_name))::INT AS place
FROM {NAMED_FACTS} GROUP BY class_name ORDER BY place
"""

PREVIEW_DETECTIONS = "SELECT * FROM detection_events ORDER BY detection_id LIMIT 5"

COUNT_IN_RANGE = """
SELECT hour_bucket::DATE AS summary_date,
       coalesce(sum(total_count) FILTER (class_name = 'person' AND hour(hour_bucket) = 14), 0)::BIGINT AS total
FROM detection_summary GROUP BY 1
"""

DAILY_CLASS_TREND = f"""
WITH facts AS (SELECT class_name, detected_at::DATE AS event_date FROM {NAMED_FACTS}),
dates AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM facts
),
daily AS (
    SELECT c.class_name, d.event_date, count(f.class_name) AS total
    FROM (SELECT DISTINCT class_name FROM facts) c JOIN dates d ON true
    LEFT JOIN facts f ON f.class_name = c.class_name AND f.event_date = d.event_date
    GROUP BY 1, 2
)
SELECT *, total - lag(total) OVER days AS day_change, avg(total) OVER (days ROWS 6 PRECEDING) AS week_avg
FROM daily WINDOW days AS (PARTITION BY class_name ORDER BY event_date)
"""

CATEGORY_SOURCE_CUBE = f"""
SELECT grouping(event_date, stream_name, category)::INT AS subtotal_level, event_date, stream_name, category,
       count(*) AS total, count(DISTINCT frame_id) AS n_frames, {UNROUNDED_MEAN_CONFIDENCE} AS avg_confidence
FROM (SELECT *, detected_at::DATE AS event_date FROM detection_events)
LEFT JOIN dim_class USING (class_id) LEFT JOIN dim_source USING (source_id)
GROUP BY CUBE (event_date, stream_name, category) HAVING count(*) > 0
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT class_name, dayname(detected_at) AS day_of_week, hour(detected_at)::INT AS hour, count(*) AS total,
       count(DISTINCT detected_at::DATE) AS active_days,
       count(*) / sum(count(*)) OVER (PARTITION BY class_name) AS class_share
FROM {NAMED_FACTS} GROUP BY 1, 2, 3
"""

TOP_CLASSES_PER_SOURCE = f"""
WITH counted AS (
    SELECT source_id, detected_at::DATE AS event_date, stream_name, class_name, count(*) AS total
    FROM {NAMED_FACTS} JOIN dim_source USING (source_id) GROUP BY ALL
)
SELECT source_id, event_date, (row_number() OVER (one_day ORDER BY total DESC, class_name))::INT AS place,
       stream_name, class_name, total, total / sum(total) OVER one_day AS day_share
FROM counted WINDOW one_day AS (PARTITION BY source_id, event_date) QUALIFY place <= 3
"""

HOURLY_COUNT_ANOMALIES = f"""
WITH hourly AS ({HOURLY_TOTALS}),
baseline AS (
    SELECT h.hour_bucket, h.class_name, h.total_count, coalesce(sum(e.total_count), 0) AS total,
           coalesce(sum(e.total_count * e.total_count), 0) AS squares
    FROM hourly h LEFT JOIN hourly e
      ON e.class_name = h.class_name AND hour(e.hour_bucket) = hour(h.hour_bucket)
     AND e.hour_bucket >= h.hour_bucket - INTERVAL 7 DAY AND e.hour_bucket < h.hour_bucket
    WHERE h.hour_bucket >= (SELECT min(hour_bucket) FROM hourly) + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT hour_bucket, class_name, total_count, total / 7 AS baseline_mean,
       (7 * total_count - total) / greatest(sqrt(7 * squares - total * total), 7) AS z_score
FROM baseline WHERE z_score > 3
"""

CONFIDENCE_DRIFT = f"""
WITH facts AS (
    SELECT source_id, confidence, detected_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AS recent
    FROM detection_events WHERE source_id IS NOT NULL
),
steps AS (
    SELECT *, abs(count(*) FILTER (recent) OVER up_to / count(*) FILTER (recent) OVER camera
                - count(*) FILTER (NOT recent) OVER up_to / count(*) FILTER (NOT recent) OVER camera) AS distance
    FROM facts WINDOW camera AS (PARTITION BY source_id), up_to AS (PARTITION BY source_id ORDER BY confidence)
)
SELECT source_id, count(*) FILTER (NOT recent) AS n_baseline, count(*) FILTER (recent) AS n_recent,
       {_CONFIDENCE_UNITS} FILTER (NOT recent) / (10000 * n_baseline) AS mean_baseline,
       {_CONFIDENCE_UNITS} FILTER (recent) / (10000 * n_recent) AS mean_recent,
       max(distance) AS ks_distance
FROM steps GROUP BY source_id HAVING n_baseline > 0 AND n_recent > 0
"""

CAMERA_GAPS = """
WITH times AS (
    SELECT DISTINCT source_id, detected_at AS gap_start, TIMESTAMPTZ '2025-03-17 17:05:00+00' AS as_of
    FROM detection_events WHERE detected_at <= as_of
),
pauses AS (SELECT *, lead(gap_start) OVER (PARTITION BY source_id ORDER BY gap_start) AS gap_end FROM times)
SELECT source_id, gap_start, stream_name, gap_end,
       (epoch_us(coalesce(gap_end, as_of)) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM dim_source LEFT JOIN pauses USING (source_id) WHERE gap_start IS NULL OR gap_seconds > 3600
"""

EXACT_DISTINCT_FRAMES = f"""
SELECT class_name, grain, CASE grain WHEN 'day' THEN detected_at::DATE
                                     WHEN 'week' THEN date_trunc('week', detected_at)::DATE END AS period_start,
       count(DISTINCT frame_id) AS n_frames
FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM {NAMED_FACTS}) GROUP BY ALL
"""
