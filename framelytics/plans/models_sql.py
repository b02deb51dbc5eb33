"""DuckDB SQL equivalents of the ``plans.models`` queries. Assumes a UTC session."""


def _iou(a: str, b: str) -> str:
    intersection = f"""greatest(least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1), 0)
               * greatest(least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1), 0)"""
    area_sum = " + ".join(
        f"({box}.x2 - {box}.x1) * ({box}.y2 - {box}.y1)" for box in (a, b)
    )
    return f"coalesce({intersection} / nullif({area_sum} - {intersection}, 0), 0)"


def _nms_query(conf_pct: int = 40, iou_pct: int = 45) -> str:
    """Build a recursive CTE query that applies non-maximum suppression per call and class."""
    return f"""
    WITH RECURSIVE candidates AS (
        SELECT call_id, (generate_subscripts(boxes, 1) - 1)::INT AS box_index, unnest(boxes) AS box FROM model_outputs
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY call_id, box.cls ORDER BY box.conf DESC, box_index) AS turn
        FROM candidates WHERE box.conf >= {conf_pct} / 100
    ),
    walk AS (
        SELECT *, true AS is_kept, [box] AS kept FROM ranked WHERE turn = 1
        UNION ALL
        SELECT * EXCLUDE (kept), if(is_kept, list_append(kept, box), kept) FROM (
            SELECT r.*, len(list_filter(w.kept, lambda k: {_iou("k", "r.box")} > {iou_pct} / 100)) = 0 AS is_kept,
                   w.kept
            FROM walk w JOIN ranked r ON r.call_id = w.call_id AND r.box.cls = w.box.cls AND r.turn = w.turn + 1
        )
    )
    SELECT call_id, box_index, box.cls, box.conf, box.x1, box.y1, box.x2, box.y2 FROM walk WHERE is_kept
    """


SUPPRESS_OVERLAPS = _nms_query()

FRAME_STATS = f"""
SELECT call_id, batch_id, frame_id, len(boxes) AS n_candidates, coalesce(kept, 0) AS n_detections, latency_ms
FROM model_outputs LEFT JOIN (SELECT call_id, count(*) AS kept FROM ({SUPPRESS_OVERLAPS}) GROUP BY 1) USING (call_id)
WHERE boxes IS NOT NULL
"""

VALID_BOXES = f"""
SELECT k.*, class_name, batch_id, frame_id, detected_at, stream_name
FROM ({SUPPRESS_OVERLAPS}) k JOIN model_outputs m USING (call_id) LEFT JOIN model_classes USING (cls)
WHERE length(frame_id) <= 100 AND (SELECT count(*) FROM dim_source s WHERE s.stream_name = m.stream_name) < 2
QUALIFY bool_and(class_name IS NOT NULL) OVER (PARTITION BY call_id)
"""

BATCH_METRICS = f"""
WITH batches AS (
    SELECT batch_id, count(*) AS n_calls, count(latency_ms) AS frames_timed,
           sum(latency_ms::DECIMAL(24, 9))::DOUBLE AS total_ms
    FROM model_outputs GROUP BY 1
)
SELECT batch_id, 'batch_' || batch_id AS run_name, n_calls, frames_timed, coalesce(facts, 0) AS rows_written,
       CASE WHEN facts > 0 THEN total_ms / frames_timed END AS avg_latency_ms,
       CASE WHEN facts > 0 THEN total_ms / (batch_id + 1) END AS legacy_latency_ms
FROM batches LEFT JOIN (SELECT batch_id, count(*) AS facts FROM ({VALID_BOXES}) GROUP BY 1) USING (batch_id)
"""

UNREGISTERED_CLASSES = f"""
WITH per_class AS (
    SELECT cls, class_name, count(*) AS n_boxes, count(DISTINCT call_id) AS n_calls,
           count(*) / sum(count(*)) OVER () AS box_share, max(detected_at) AS last_seen
    FROM ({SUPPRESS_OVERLAPS}) JOIN model_outputs USING (call_id) LEFT JOIN model_classes USING (cls)
    GROUP BY cls, class_name
)
SELECT * FROM per_class ANTI JOIN dim_class USING (class_name)
"""

THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT model_name, {conf_pct} AS conf_pct, {iou_pct} AS iou_pct, count(DISTINCT m.call_id) AS n_calls,
           count(DISTINCT k.call_id) AS calls_with_boxes, count(k.call_id) AS n_boxes, avg(conf) AS avg_conf
    FROM model_outputs m LEFT JOIN ({_nms_query(conf_pct, iou_pct)}) k ON k.call_id = m.call_id
    WHERE boxes IS NOT NULL GROUP BY model_name
    """ for conf_pct in (25, 40, 55, 70) for iou_pct in (30, 45, 60))

COMPARE_MODELS = f"""
WITH firsts AS (
    SELECT call_id, frame_id, model_name FROM model_outputs WHERE frame_id IS NOT NULL AND boxes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY frame_id, model_name ORDER BY scored_at, call_id) = 1
),
found AS ({SUPPRESS_OVERLAPS}),
opinions AS (
    SELECT least(own.model_name, other.model_name) AS model_a, greatest(own.model_name, other.model_name) AS model_b,
           own.model_name < other.model_name AS is_a, own.frame_id, a.cls,
           EXISTS (FROM found b WHERE b.call_id = other.call_id AND b.cls = a.cls AND {_iou("a", "b")} >= 0.5) AS agreed
    FROM firsts own JOIN firsts other ON own.frame_id = other.frame_id AND own.model_name <> other.model_name
    JOIN found a ON a.call_id = own.call_id
)
SELECT model_a, model_b, cls, count(DISTINCT frame_id) AS n_frames,
       count(*) FILTER (is_a) AS boxes_a, count(*) FILTER (NOT is_a) AS boxes_b,
       count(*) FILTER (is_a AND agreed) AS agreed_a, count(*) FILTER (NOT is_a AND agreed) AS agreed_b
FROM opinions GROUP BY ALL
"""

LATENCY_REGRESSION = """
WITH calls AS (
    SELECT model_name, latency_ms AS y, len(boxes) AS x FROM model_outputs WHERE y IS NOT NULL AND x IS NOT NULL
),
lines AS (
    SELECT model_name, CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS base_ms,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS ms_per_candidate
    FROM calls GROUP BY 1
)
SELECT model_name, count(*) AS n_calls, base_ms, ms_per_candidate,
       sqrt(avg(pow(y - base_ms - ms_per_candidate * x, 2))) AS rmse_ms
FROM calls JOIN lines USING (model_name) GROUP BY ALL
"""

ANNOTATIONS = r"""
WITH files AS (
    SELECT file_path[:-5] || '.jpg' AS filename, regexp_split_to_array(content, '\r?\n') AS lines
    FROM label_files WHERE file_path LIKE '%.txt'
),
split AS (
    SELECT filename, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_extract_all(unnest(lines), '[^ \t]+') AS fields
    FROM files
),
numbers AS (
    SELECT filename, line_no, try_cast(fields AS DOUBLE[]) AS n FROM split
    WHERE len(fields) = 5 AND regexp_full_match(fields[1], '[0-9]{1,9}')
      AND list_bool_and([regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') FOR f IN fields])
)
SELECT filename, line_no, n[1]::BIGINT AS cls, 640 * (n[2] - n[4] / 2) AS bbox_x, 640 * (n[3] - n[5] / 2) AS bbox_y,
       640 * n[4] AS bbox_w, 640 * n[5] AS bbox_h
FROM numbers WHERE least(n[2], n[3]) >= 0 AND least(n[4], n[5]) > 0 AND list_max(n[2:]) <= 1
"""

SCAN_ANNOTATIONS = f"""
SELECT filename, line_no, cls, class_name, bbox_x, bbox_y, bbox_w, bbox_h
FROM ({ANNOTATIONS}) LEFT JOIN model_classes USING (cls)
"""


def _match_outcomes_query(conf_pct: int = 40, same_class: bool = True) -> str:
    """Build a recursive CTE query that greedily matches final boxes to annotations for each call on a labelled image."""
    return f"""
    WITH RECURSIVE judged AS (
        SELECT call_id, model_name, filename FROM model_outputs
        WHERE boxes IS NOT NULL AND filename LIKE '%.jpg'
          AND filename[:-5] || '.txt' IN (SELECT file_path FROM label_files)
    ),
    notes AS (
        SELECT call_id, line_no, cls, bbox_x AS x1, bbox_y AS y1, bbox_x + bbox_w AS x2, bbox_y + bbox_h AS y2
        FROM ({ANNOTATIONS}) JOIN judged USING (filename)
    ),
    found AS (
        SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY conf DESC, box_index) AS turn
        FROM ({_nms_query(conf_pct)}) SEMI JOIN judged USING (call_id)
    ),
    choices AS (
        SELECT b.call_id, turn,
               list({{line_no: line_no, iou: {_iou("b", "n")}}} ORDER BY {_iou("b", "n")} DESC, line_no)
               FILTER (line_no IS NOT NULL) AS options
        FROM found b LEFT JOIN notes n
          ON n.call_id = b.call_id AND {_iou("b", "n")} >= 0.5 AND (n.cls = b.cls OR NOT {same_class})
        GROUP BY 1, 2
    ),
    matching AS (
        SELECT call_id, 0::BIGINT AS turn, NULL::STRUCT(line_no INT, iou DOUBLE) AS pick, []::INT[] AS taken FROM judged
        UNION ALL
        SELECT call_id, turn, pick, list_append(taken, coalesce(pick.line_no, 0)) FROM (
            SELECT c.call_id, c.turn, list_filter(options, lambda o: o.line_no NOT IN taken)[1] AS pick, taken
            FROM matching m JOIN choices c ON c.call_id = m.call_id AND c.turn = m.turn + 1
        )
    ),
    picks AS (SELECT found.*, pick.line_no, pick.iou FROM found JOIN matching USING (call_id, turn))
    SELECT call_id, model_name, box_index, line_no, coalesce(p.cls, n.cls) AS cls, conf,
           CASE WHEN box_index IS NULL THEN 'miss' WHEN line_no IS NULL THEN 'false_alarm' ELSE 'hit' END AS outcome,
           iou, n.cls AS true_cls, p.cls AS predicted_cls
    FROM picks p FULL JOIN notes n USING (call_id, line_no) JOIN judged USING (call_id)
    """


MATCH_ANNOTATIONS = f"SELECT call_id, box_index, line_no, cls, conf, outcome, iou FROM ({_match_outcomes_query()})"

PRECISION_RECALL = f"""
WITH counted AS (
    SELECT model_name, cls, threshold_pct,
           count(*) FILTER (outcome = 'hit' AND conf >= threshold_pct / 100) AS hits,
           count(*) FILTER (outcome = 'false_alarm' AND conf >= threshold_pct / 100) AS false_alarms,
           count(*) FILTER (outcome = 'miss' OR outcome = 'hit' AND conf < threshold_pct / 100) AS misses
    FROM (SELECT *, unnest([40, 50, 60, 70, 80, 90]) AS threshold_pct FROM ({_match_outcomes_query()})) GROUP BY 1, 2, 3
)
SELECT *, hits / nullif(hits + false_alarms, 0) AS box_precision, hits / nullif(hits + misses, 0) AS box_recall
FROM counted
"""

AVERAGE_PRECISION = f"""
WITH points AS (
    SELECT *, count(iou) OVER downwards / nullif(count(box_index) OVER downwards, 0) AS share
    FROM ({_match_outcomes_query(conf_pct=0)}) WINDOW downwards AS (PARTITION BY model_name, cls ORDER BY conf DESC NULLS LAST)
),
envelope AS (SELECT *, max(share) OVER (PARTITION BY model_name, cls ORDER BY conf NULLS LAST) AS best FROM points),
classes AS (
    SELECT model_name, cls, count(line_no) AS n_annotations, count(box_index) AS n_boxes,
           coalesce(sum(best) FILTER (outcome = 'hit'), 0) / count(line_no) AS avg_precision
    FROM envelope GROUP BY 1, 2 HAVING count(line_no) > 0
)
SELECT *, avg(avg_precision) OVER (PARTITION BY model_name) AS mean_avg_precision FROM classes
"""

CLASS_CONFUSION = f"""
SELECT model_name, true_cls, predicted_cls, count(*) AS total FROM ({_match_outcomes_query(same_class=False)}) GROUP BY ALL
"""
