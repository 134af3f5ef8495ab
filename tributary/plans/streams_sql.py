"""Reference SQL (DuckDB dialect) for the streaming jobs' final results, used by the tests."""

from tributary.plans.telemetry_sql import SENSOR_AVERAGES, SENSOR_RECORDS

SENSOR_RUNNING_MEANS = SENSOR_AVERAGES

SENSOR_WINDOWED_MEANS = f"""
WITH r AS ({SENSOR_RECORDS}), t AS (
  SELECT sensor_id, modality, CAST(created_at * 1000000 AS BIGINT) AS us
  FROM r WHERE is_object AND created_at IS NOT NULL)
SELECT make_timestamp(us - us % 10000000) AS window_start,
       make_timestamp(us - us % 10000000 + 10000000) AS window_end,
       sensor_id, avg(modality) AS mean_modality
FROM t GROUP BY ALL
"""

SENSOR_STREAM_ROUTING = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT 'SENSOR_ID_' || r.sensor_id AS route, r."partition", r."offset", r.message_key, decode(l.value) AS value
FROM r JOIN topic_log l ON l.topic = 'sensor_ingestion' AND l."partition" = r."partition"
     AND l."offset" = r."offset"
WHERE r.sensor_id IN ('1','2','3','4','5','6')
"""

LAKE_SLICE_AVERAGE = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT sensor_id, count(*) AS readings, avg(modality) AS avg_modality FROM r
WHERE sensor_id IS NOT NULL AND created_at IS NOT NULL AND temporal_aspect = 'real_time'
  AND CAST(make_timestamp(CAST(created_at * 1000000 AS BIGINT)) AS DATE)
      BETWEEN DATE '2024-03-05' AND DATE '2024-03-06'
GROUP BY sensor_id
"""

SINK_COUNT_RECONCILIATION = f"""
WITH r AS ({SENSOR_RECORDS})
SELECT count(*) FILTER (WHERE is_object) AS log_records, count(*) FILTER (WHERE is_object) AS documents,
       true AS matched
FROM r
"""

LATEST_BY_KEY_STREAM = """
SELECT key, arg_max(value, seq) AS value, max(seq) AS seq FROM kv_changes GROUP BY key
"""

LIVE_EXPERIMENT_RESULTS = """
SELECT m.id, m.experiment_id, e.created_date, m.measured_at, m.value, m.valid
FROM measurements m LEFT JOIN experiments e ON e.id = m.experiment_id
  AND e.created_date BETWEEN m.measured_at - INTERVAL 24 HOURS AND m.measured_at + INTERVAL 24 HOURS
"""

TEXTS_FROM_STREAM = """
WITH timed AS (SELECT *, min(received_at) OVER (PARTITION BY text_id, pieces) AS first
               FROM sentence_messages WHERE piece_no BETWEEN 1 AND pieces),
  kept AS (SELECT text_id, pieces, piece_no, arg_min(sentence, (received_at, sentence)) AS sentence
           FROM timed WHERE received_at <= first + INTERVAL 6 HOURS GROUP BY ALL)
SELECT text_id, pieces, count(*) AS received, count(*) = pieces AS complete,
  CASE WHEN count(*) = pieces THEN string_agg(sentence, '.' ORDER BY piece_no) END AS text
FROM kept GROUP BY text_id, pieces
"""

#: The sensor topic without redeliveries, however late they come.
FIRST_DELIVERIES = """
SELECT "partition", "offset", key, value, "timestamp" FROM topic_log WHERE topic = 'sensor_ingestion'
QUALIFY row_number() OVER (PARTITION BY "partition", key, value ORDER BY "offset") = 1
"""
