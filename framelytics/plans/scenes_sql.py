"""DuckDB SQL equivalents of the queries in ``plans.scenes``. Assumes a UTC session time zone."""

from framelytics.plans.reports_sql import NAMED_FACTS

EXACT_BOXES = """(
    SELECT *, x1 + w AS x2, y1 + h AS y2,
           least(greatest((2 * x1 + w) // 6400, 0), 19)::INT AS cell_x,
           least(greatest((2 * y1 + h) // 6400, 0), 19)::INT AS cell_y
    FROM (SELECT *, round(bbox_x * 100)::BIGINT AS x1, round(bbox_y * 100)::BIGINT AS y1,
                    round(bbox_w * 100)::BIGINT AS w, round(bbox_h * 100)::BIGINT AS h FROM detection_events)
    WHERE x1 + y1 + w + h IS NOT NULL
)"""

_INTERSECTION_AREA = """greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
                * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0)"""

PEAK_OCCUPANCY = """
WITH frames AS (
    SELECT source_id, class_id, frame_id, detected_at, count(*) AS objects
    FROM (SELECT DISTINCT * EXCLUDE (detection_id) FROM detection_events)
    WHERE source_id IS NOT NULL AND class_id IS NOT NULL GROUP BY ALL
)
SELECT source_id, class_id, date_trunc('hour', detected_at) AS hour_bucket, count(*) AS n_frames,
       max(objects) AS peak_count, first(detected_at ORDER BY objects DESC, detected_at) AS peak_at,
       avg(objects) AS avg_count
FROM frames GROUP BY 1, 2, 3
"""

CLASS_COOCCURRENCE = f"""
WITH seen AS (SELECT DISTINCT frame_id, class_name FROM {NAMED_FACTS}),
counted AS (SELECT *, count(*) OVER (PARTITION BY class_name) AS frames FROM seen)
SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS frames_both, a.frames AS frames_a,
       b.frames AS frames_b, count(*) * (SELECT count(DISTINCT frame_id) FROM seen) / (a.frames * b.frames) AS lift
FROM counted a JOIN counted b ON a.frame_id = b.frame_id AND a.class_name < b.class_name
GROUP BY 1, 2, 4, 5
"""

FREQUENT_CLASS_SETS = f"""
WITH RECURSIVE seen AS (SELECT DISTINCT frame_id, class_name FROM {NAMED_FACTS}),
subsets AS (
    SELECT frame_id, class_name AS class_names, class_name AS last_name, 1 AS set_size FROM seen
    UNION ALL
    SELECT s.frame_id, class_names || '|' || class_name, class_name, set_size + 1
    FROM subsets s JOIN seen ON seen.frame_id = s.frame_id AND class_name > last_name
)
SELECT class_names, set_size, count(*) AS n_frames,
       count(*) / (SELECT count(DISTINCT frame_id) FROM seen) AS frame_share
FROM subsets GROUP BY 1, 2 HAVING 200 * count(*) >= (SELECT count(DISTINCT frame_id) FROM seen)
"""

PERSON_VEHICLE_OVERLAPS = f"""
WITH boxes AS (SELECT * FROM {EXACT_BOXES} JOIN dim_class USING (class_id) WHERE w > 0 AND h > 0)
SELECT a.detection_id AS person_id, b.detection_id AS vehicle_id, frame_id, detected_at, a.source_id,
       b.class_name AS vehicle_class, {_INTERSECTION_AREA} / (a.w * a.h) AS overlap
FROM boxes a JOIN boxes b USING (frame_id, detected_at)
WHERE a.category = 'human' AND b.category = 'vehicle' AND 2 * {_INTERSECTION_AREA} >= a.w * a.h
"""

BOX_HEATMAP = f"""
SELECT source_id, class_id, cell_x, cell_y, count(*) AS total, sum(w * h) / (10000 * count(*)) AS avg_area
FROM {EXACT_BOXES} WHERE source_id IS NOT NULL AND class_id IS NOT NULL GROUP BY ALL
"""

ACTIVITY_ZONES = f"""
WITH RECURSIVE cells AS (
    SELECT source_id, cell_x, cell_y, count(*) AS total FROM {EXACT_BOXES} WHERE source_id IS NOT NULL GROUP BY ALL
),
busy AS (SELECT * FROM cells QUALIFY total >= 2 * avg(total) OVER (PARTITION BY source_id)),
reached AS (
    SELECT *, 20 * cell_y + cell_x AS origin FROM busy
    UNION
    SELECT b.*, r.origin FROM reached r JOIN busy b
      ON b.source_id = r.source_id AND abs(b.cell_x - r.cell_x) + abs(b.cell_y - r.cell_y) = 1
),
zoned AS (SELECT source_id, cell_x, cell_y, total, min(origin) AS zone_id FROM reached GROUP BY ALL)
SELECT source_id, zone_id, count(*)::INT AS n_cells, sum(total)::BIGINT AS n_detections,
       min(cell_x) AS min_x, max(cell_x) AS max_x, min(cell_y) AS min_y, max(cell_y) AS max_y
FROM zoned GROUP BY ALL
"""

OBJECT_TRACKS = f"""
WITH RECURSIVE boxes AS (SELECT * FROM {EXACT_BOXES} WHERE source_id IS NOT NULL AND class_id IS NOT NULL),
links AS (
    SELECT a.detection_id AS one, b.detection_id AS other
    FROM boxes a JOIN boxes b USING (source_id, class_id)
    WHERE abs(epoch_us(a.detected_at) - epoch_us(b.detected_at)) BETWEEN 1 AND 2000000
      AND 100 * {_INTERSECTION_AREA} > 45 * (a.w * a.h + b.w * b.h - {_INTERSECTION_AREA})
),
reached AS (
    SELECT detection_id, detection_id AS origin FROM boxes ANTI JOIN links ON one = detection_id AND other < one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = detection_id WHERE origin < other
)
SELECT detection_id, min(origin) AS track_id FROM reached GROUP BY 1
"""

HOURLY_OBJECT_COUNTS = f"""
WITH tracks AS (
    SELECT source_id, class_id, track_id, min(detected_at) AS began, count(*) AS facts,
           epoch_us(max(detected_at)) - epoch_us(min(detected_at)) AS dwell
    FROM ({OBJECT_TRACKS}) JOIN detection_events USING (detection_id) GROUP BY ALL
)
SELECT source_id, class_id, date_trunc('hour', began) AS hour_bucket, count(*) AS n_objects,
       sum(facts)::BIGINT AS n_detections, sum(dwell) / (1e6 * count(*)) AS avg_dwell_seconds,
       max(dwell) / 1e6 AS max_dwell_seconds
FROM tracks GROUP BY ALL
"""

LINE_CROSSINGS = f"""
WITH ends AS (
    SELECT source_id, class_id, track_id, min(detected_at) AS began,
           first(x1 + x2 ORDER BY detected_at, x1 + x2) >= 64000 AS from_right,
           last(x1 + x2 ORDER BY detected_at, x1 + x2) >= 64000 AS to_right
    FROM ({OBJECT_TRACKS}) JOIN {EXACT_BOXES} USING (detection_id) GROUP BY 1, 2, 3
)
SELECT source_id, class_id, date_trunc('hour', began) AS hour_bucket,
       count(*) FILTER (to_right) AS n_rightward, count(*) FILTER (from_right) AS n_leftward
FROM ends WHERE from_right <> to_right GROUP BY ALL
"""
