"""DuckDB SQL equivalents of the ``plans.frames`` queries that need no image decoding. Assumes a UTC session."""

MESSAGES = """(
    SELECT *, message ->> '$.frame_id' AS sent_frame_id, message ->> '$.filename' AS filename,
           if(json_exists(message, '$.stream'), message ->> '$.stream', 'unknown') AS stream_name,
           CASE WHEN seconds >= -62135596800 AND seconds < 253402300800
                THEN floor(seconds)::BIGINT * 1000000 + round_even((seconds - floor(seconds)) * 1e6, 0)::BIGINT
           END AS sent_micros
    FROM (
        SELECT *, CASE WHEN json_type(message, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN try_cast(message ->> '$.timestamp' AS DOUBLE) END AS seconds
        FROM (
            SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS message
            FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS parsed FROM raw_frames)
        )
    )
)"""

SCAN_IMAGES = """
SELECT file_path AS filename, octet_length(content) AS size_bytes, sha256(content) AS content_sha256
FROM image_files WHERE file_path LIKE '%.jpg' AND file_path NOT LIKE '%/%' AND octet_length(content) > 0
"""

PARSE_FRAME_MESSAGES = f"""
SELECT msg_partition, msg_offset, sent_frame_id,
       if(json_exists(message, '$.frame_id'), sent_frame_id,
          concat_ws('-', id[1:8], id[9:12], '3' || id[14:16], 'a' || id[18:20], id[21:32])) AS frame_id,
       filename, stream_name,
       if(json_exists(message, '$.timestamp'), make_timestamptz(sent_micros),
          TIMESTAMPTZ '2025-03-17 17:05:00+00') AS detected_at,
       if(json_exists(message, '$.image_b64'), length(message ->> '$.image_b64'), 0) AS image_chars
FROM (SELECT *, md5(concat_ws('/', topic, msg_partition, msg_offset)) AS id FROM {MESSAGES})
WHERE message IS NOT NULL
"""

TOPIC_LAG = f"""
SELECT msg_partition, appended_at::DATE AS append_date, count(*) AS n_messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, count(lag) AS n_timed,
       count(*) FILTER (lag > 3600000000) AS n_late, count(*) FILTER (lag < 0) AS n_early, max(lag) AS max_lag_micros
FROM (SELECT *, epoch_us(appended_at) - sent_micros AS lag FROM {MESSAGES}) GROUP BY ALL
"""

FROZEN_CAMERAS = f"""
WITH frames AS (
    SELECT DISTINCT stream_name, make_timestamptz(sent_micros) AS sent_at, message ->> '$.image_b64' AS picture
    FROM {MESSAGES} WHERE stream_name IS NOT NULL AND sent_micros IS NOT NULL
)
SELECT stream_name, date_trunc('hour', sent_at) AS hour_bucket, md5(picture) AS picture_md5, count(*) AS n_frames,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM frames WHERE picture <> '' GROUP BY stream_name, hour_bucket, picture HAVING count(*) >= 3
"""
