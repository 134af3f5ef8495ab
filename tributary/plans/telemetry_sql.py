"""Reference SQL (DuckDB dialect) for the telemetry jobs, used by the tests.

The views are the input tables under their own names. ``SENSOR_RECORDS``
decodes the sensor topic by the same rules as the Spark jobs: sensor ids as
text from strings or numbers, readings and times only from JSON numbers.
"""

SENSOR_RECORDS = """
WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS message_key,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM topic_log WHERE topic = 'sensor_ingestion'
), checked AS (
  SELECT * EXCLUDE (v), CASE WHEN json_valid(v) THEN v END AS v FROM raw
), env AS (
  SELECT *, COALESCE(json_type(v) = 'OBJECT', false) AS is_object FROM checked
), pay AS (
  SELECT *,
    CASE WHEN is_object THEN
      CASE json_type(v, '$.payload') WHEN 'VARCHAR' THEN json_extract_string(v, '$.payload')
                                     WHEN 'OBJECT' THEN json_extract(v, '$.payload')::VARCHAR END
    END AS payload,
    CASE WHEN is_object AND json_type(v, '$.created_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(v, '$.created_at')::DOUBLE END AS created_at,
    CASE WHEN is_object AND json_type(v, '$.correlation_id') = 'VARCHAR'
         THEN json_extract_string(v, '$.correlation_id') END AS correlation_id
  FROM env
), pay_checked AS (
  SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload END AS payload FROM pay
), rec AS (
  SELECT *, COALESCE(json_type(payload) = 'OBJECT', false) AS payload_is_object FROM pay_checked
)
SELECT "partition", "offset", "timestamp", message_key, is_object, payload_is_object, created_at,
  correlation_id,
  CASE WHEN payload_is_object THEN
    CASE WHEN json_type(payload, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(payload, '$.sensor_id')
         WHEN json_type(payload, '$.sensor_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(payload, '$.sensor_id')::VARCHAR END END AS sensor_id,
  CASE WHEN payload_is_object AND json_type(payload, '$.modality') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract(payload, '$.modality')::DOUBLE END AS modality,
  CASE WHEN payload_is_object AND json_type(payload, '$.unit') = 'VARCHAR'
       THEN json_extract_string(payload, '$.unit') END AS unit,
  CASE WHEN payload_is_object AND json_type(payload, '$.temporal_aspect') = 'VARCHAR'
       THEN json_extract_string(payload, '$.temporal_aspect') END AS temporal_aspect
FROM rec
"""

VALID = """sensor_id IN ('1','2','3','4','5','6') AND modality BETWEEN -600 AND 600
  AND unit IS NOT NULL AND temporal_aspect IN ('real_time','edge_prediction')"""

SENSOR_AVERAGES = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT sensor_id, avg(modality) AS avg_modality FROM r WHERE is_object GROUP BY sensor_id
"""

SENSOR_ASPECT_MEANS = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT sensor_id, temporal_aspect, count(*) AS readings, avg(modality) AS avg_modality,
       min(modality) AS min_modality, max(modality) AS max_modality
FROM r WHERE {VALID} GROUP BY ALL
"""

SENSOR_DAILY_MEANS = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT CAST(make_timestamp(CAST(created_at * 1000000 AS BIGINT)) AS DATE) AS day, sensor_id,
       temporal_aspect, count(*) AS readings, avg(modality) AS avg_modality
FROM r WHERE {VALID} AND created_at IS NOT NULL GROUP BY ALL
"""

LATE_RECORD_COUNTS = f"""
WITH r AS ({SENSOR_RECORDS}), d AS (
  SELECT sensor_id, epoch_us("timestamp") / 1000000.0 - created_at AS delay
  FROM r WHERE created_at IS NOT NULL)
SELECT sensor_id, count(*) AS records, count(*) FILTER (WHERE delay > 60) AS late,
       max(delay) AS max_delay_seconds
FROM d GROUP BY sensor_id
"""

FILTER_SENSOR_FIELD = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT "partition", "offset", sensor_id FROM r WHERE sensor_id = '6'
"""

VIOLATION_COUNTS = f"""
WITH r AS ({SENSOR_RECORDS}), c AS (
  SELECT CASE WHEN NOT (is_object AND payload_is_object) THEN ['unparseable']
    ELSE list_filter([
      CASE WHEN sensor_id IS NULL OR sensor_id NOT IN ('1','2','3','4','5','6') THEN 'sensor_id' END,
      CASE WHEN modality IS NULL OR modality NOT BETWEEN -600 AND 600 THEN 'modality' END,
      CASE WHEN unit IS NULL THEN 'unit' END,
      CASE WHEN temporal_aspect IS NULL
                OR temporal_aspect NOT IN ('real_time','edge_prediction') THEN 'temporal_aspect' END],
      lambda x: x IS NOT NULL) END AS v
  FROM r)
SELECT violation, count(*) AS records FROM (
  SELECT unnest(CASE WHEN len(v) = 0 THEN ['none'] ELSE v END) AS violation FROM c)
GROUP BY violation
"""

LOG_END_OFFSETS = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") + 1 AS end_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_log GROUP BY ALL
"""

CONSUMER_LAG = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_log GROUP BY ALL),
groups AS (SELECT DISTINCT consumer_group, topic FROM group_offsets)
SELECT g.consumer_group, g.topic,
       CAST(COALESCE(sum(greatest(e.end_offset - COALESCE(o.next_offset, 0), 0)), 0) AS BIGINT) AS lag
FROM groups g LEFT JOIN ends e ON e.topic = g.topic
LEFT JOIN group_offsets o ON o.consumer_group = g.consumer_group AND o.topic = e.topic
     AND o."partition" = e."partition"
GROUP BY ALL
"""

SENSOR_GAP_REPORT = f"""
WITH r AS ({SENSOR_RECORDS}), t AS (
  SELECT sensor_id, created_at,
         created_at - lag(created_at) OVER (PARTITION BY sensor_id ORDER BY created_at) AS gap
  FROM r WHERE is_object AND created_at IS NOT NULL)
SELECT sensor_id, count(*) AS readings,
       make_timestamp(CAST(min(created_at) * 1000000 AS BIGINT)) AS first_created,
       make_timestamp(CAST(max(created_at) * 1000000 AS BIGINT)) AS last_created,
       max(gap) AS max_gap_seconds
FROM t GROUP BY sensor_id
"""

SENSOR_UNIT_REPORT = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT sensor_id, unit, count(*) AS readings, avg(modality) AS avg_modality,
       avg(modality * CASE unit WHEN 'W' THEN 1e-6 WHEN 'kW' THEN 1e-3 WHEN 'MW' THEN 1.0
                                WHEN 'GW' THEN 1e3 END) AS avg_megawatts
FROM r WHERE is_object AND sensor_id IS NOT NULL AND unit IS NOT NULL GROUP BY ALL
"""

REDELIVERY_REPORT = """
WITH c AS (SELECT topic, "partition", key, value, count(*) AS copies FROM topic_log
           WHERE value IS NOT NULL GROUP BY ALL)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS records, count(*) AS distinct_messages,
       CAST(sum(copies - 1) AS BIGINT) AS redelivered
FROM c GROUP BY ALL
"""

LAG_HISTORY = """
WITH moments AS (SELECT DISTINCT consumer_group, topic, committed_at FROM offset_commits),
  parts AS (SELECT DISTINCT topic, "partition" FROM topic_log),
  ends AS (SELECT m.topic, p."partition", m.committed_at, max(l."offset") + 1 AS end_offset
           FROM (SELECT DISTINCT topic, committed_at FROM moments) m JOIN parts p USING (topic)
           JOIN topic_log l ON l.topic = m.topic AND l."partition" = p."partition" AND l."timestamp" <= m.committed_at
           GROUP BY ALL),
  positions AS (SELECT m.consumer_group, m.topic, m.committed_at, c."partition", arg_max(c.next_offset, c.committed_at) AS position
                FROM moments m JOIN offset_commits c ON c.consumer_group = m.consumer_group AND c.topic = m.topic
                  AND c.committed_at <= m.committed_at GROUP BY ALL)
SELECT m.consumer_group, m.topic, m.committed_at,
       CAST(coalesce(sum(greatest(coalesce(e.end_offset, 0) - coalesce(s.position, 0), 0)), 0) AS BIGINT) AS lag
FROM moments m LEFT JOIN ends e USING (topic, committed_at)
LEFT JOIN positions s ON s.consumer_group = m.consumer_group AND s.topic = m.topic
  AND s.committed_at = m.committed_at AND s."partition" = e."partition"
GROUP BY ALL
"""

PREDICTION_ERRORS = f"""
WITH r AS (SELECT row_number() OVER () AS n, * FROM ({SENSOR_RECORDS}) WHERE {VALID} AND unit = 'MW' AND created_at IS NOT NULL),
  matches AS (SELECT p.n, p.sensor_id, any_value(p.modality) AS predicted,
                     arg_min(a.modality, (a.created_at, a."partition", a."offset")) AS reading
              FROM (SELECT * FROM r WHERE temporal_aspect = 'edge_prediction') p
              LEFT JOIN (SELECT * FROM r WHERE temporal_aspect = 'real_time') a
                ON a.sensor_id = p.sensor_id AND a.created_at >= p.created_at
              GROUP BY ALL)
SELECT sensor_id, count(*) AS predictions, count(reading) AS matched,
       avg(predicted - reading) AS mean_error, avg(abs(predicted - reading)) AS mean_absolute_error
FROM matches GROUP BY sensor_id
"""

#: Without the id and time of a published message, which may be new ones.
CLEAN_SENSOR_TOPIC = f"""
WITH firsts AS (SELECT "partition", min("offset") AS "offset" FROM topic_log
                WHERE topic = 'sensor_ingestion' GROUP BY "partition", key, value),
  r AS (SELECT * REPLACE (CASE unit WHEN 'W' THEN modality / 1e6 WHEN 'kW' THEN modality / 1e3
                          WHEN 'MW' THEN modality WHEN 'GW' THEN modality * 1e3 END AS modality)
        FROM ({SENSOR_RECORDS}) JOIN firsts USING ("partition", "offset"))
SELECT "partition", "offset", 1 AS schema_version, sensor_id, modality, 'MW' AS unit, temporal_aspect FROM r WHERE {VALID}
"""
