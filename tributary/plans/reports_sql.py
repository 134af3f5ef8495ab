"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests."""

_DAY_GROUPS = """
  SELECT model, capacity_bytes, count(*) AS cnt,
         CASE WHEN regexp_full_match(capacity_bytes, '-?[0-9]+')
              THEN CAST(floor(TRY_CAST(capacity_bytes AS BIGINT) / 1e9) AS BIGINT) END AS gb
  FROM drive_days WHERE date = '2023-06-30' GROUP BY ALL
"""

FLEET_CAPACITY = f"""
SELECT model, capacity_bytes, gb AS capacity_gigabytes, gb * cnt / 1000.0 AS total_capacity_terabytes,
       cnt AS count
FROM ({_DAY_GROUPS})
"""

MODEL_TOTALS = f"""
SELECT model, sum(cnt) AS count, sum(gb * cnt / 1000.0) AS total_capacity_terabytes
FROM ({_DAY_GROUPS}) GROUP BY model
"""

EXPERIMENT_ANALYSIS = """
SELECT r.experiment_id, e.created_date, r.valid, avg(r.value) AS avg_value
FROM results r JOIN experiments e ON r.experiment_id = e.id GROUP BY ALL
"""

LATEST_BY_KEY = """
SELECT key, arg_max(value, seq) AS value, max(seq) AS seq FROM kv_changes GROUP BY key
"""

KEY_LOOKUP = f"""
WITH wanted(key) AS (VALUES ('feature:flags'), ('session:00000000'), ('Session:00000005'), ('missing:key')),
latest AS ({LATEST_BY_KEY})
SELECT w.key, l.value, l.key IS NOT NULL AS found FROM wanted w LEFT JOIN latest l ON l.key = w.key
"""

GROUP_MEMBERS = """
SELECT printf('group-%02d', id) AS group_id, lower(replace(mail, '@students.example.edu', '')) AS member
FROM (UNPIVOT group_forms ON student_mail_1, student_mail_2, student_mail_3, student_mail_4
      INTO NAME slot VALUE mail)
WHERE mail IS NOT NULL
"""

_ENROLLED = r"""
SELECT DISTINCT split_part(replace(replace(
         regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{a0}\x{1680}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}\x{85}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{a0}\x{1680}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}\x{85}]+$', '', 'g'),
         chr(9) || 'Student', ''), '@students.example.edu', ''), chr(9), -1) AS member
FROM enrolments WHERE contains(line, '@')
"""

ENROLLED_MEMBERS = _ENROLLED

_CREATED = """
SELECT DISTINCT left(f, length(f) - 16) AS member FROM (
  SELECT substr(path, 21) AS f FROM account_files
  WHERE starts_with(path, 'k8sconfigs/students/') AND ends_with(path, '-kubeconfig.yaml'))
WHERE NOT contains(f, '/')
"""

ENROLLED_WITHOUT_ACCOUNT = f"""
SELECT member FROM ({_ENROLLED}) WHERE member NOT IN (SELECT member FROM ({_CREATED}))
"""

ACCOUNTS_WITHOUT_GROUP = f"""
SELECT member FROM ({_CREATED}) WHERE member NOT IN (SELECT member FROM ({GROUP_MEMBERS}))
"""

GROUP_MAIL_ASSIGNMENT = f"""
WITH g AS (SELECT left(f, length(f) - 16) AS group_id, path FROM (
    SELECT substr(path, 19) AS f, path FROM account_files
    WHERE starts_with(path, 'k8sconfigs/groups/') AND ends_with(path, '-kubeconfig.yaml'))
  WHERE NOT contains(f, '/'))
SELECT m.group_id, m.member || '@students.example.edu' AS receiver, g.path AS config_file
FROM ({GROUP_MEMBERS}) m JOIN g ON g.group_id = m.group_id
"""

DIFF_SNAPSHOTS = """
WITH s AS (SELECT DISTINCT snapshot, dataset FROM assets),
n AS (SELECT DISTINCT snapshot FROM assets),
p AS (SELECT a.snapshot, max(b.snapshot) AS previous FROM n a JOIN n b ON b.snapshot < a.snapshot GROUP BY 1),
cur AS (SELECT p.snapshot, s.dataset FROM p JOIN s ON s.snapshot = p.snapshot),
prev AS (SELECT p.snapshot, s.dataset FROM p JOIN s ON s.snapshot = p.previous)
SELECT COALESCE(c.snapshot, v.snapshot) AS snapshot, COALESCE(c.dataset, v.dataset) AS dataset,
       CASE WHEN c.dataset IS NOT NULL AND v.dataset IS NOT NULL THEN 'kept'
            WHEN c.dataset IS NOT NULL THEN 'added' ELSE 'removed' END AS status
FROM cur c FULL OUTER JOIN prev v ON c.snapshot = v.snapshot AND c.dataset = v.dataset
"""

_CURRENT = "(SELECT * FROM assets WHERE snapshot = (SELECT max(snapshot) FROM assets))"

LINEAGE_UPSTREAMS = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT dataset, u AS upstream FROM (SELECT dataset, unnest(upstreams) AS u FROM {_CURRENT})
  WHERE u IS NOT NULL),
r(dataset, upstream, depth) AS (
  SELECT dataset, upstream, 1 FROM e
  UNION
  SELECT r.dataset, e.upstream, r.depth + 1 FROM r JOIN e ON e.dataset = r.upstream WHERE r.depth < 10)
SELECT dataset, upstream, min(depth) AS depth FROM r WHERE dataset <> upstream GROUP BY ALL
"""

COLUMN_UPSTREAMS = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT dataset, l."column" AS col, l.upstream, l.upstream_column
  FROM (SELECT dataset, unnest(column_lineage) AS l FROM {_CURRENT})),
r(dataset, col, upstream, upstream_column, depth) AS (
  SELECT dataset, col, upstream, upstream_column, 1 FROM e
  UNION
  SELECT r.dataset, r.col, e.upstream, e.upstream_column, r.depth + 1 FROM r
  JOIN e ON e.dataset = r.upstream AND e.col = r.upstream_column WHERE r.depth < 10)
SELECT dataset, col AS "column", upstream, upstream_column, min(depth) AS depth FROM r
WHERE NOT (dataset = upstream AND col = upstream_column) GROUP BY ALL
"""

_VIEWS = """
(SELECT v ->> 'entityUrn' AS urn,
        CASE WHEN json_type(v, '$.section') = 'VARCHAR' THEN v ->> 'section' END AS section,
        CASE WHEN json_type(v, '$.actorUrn') = 'VARCHAR' THEN v ->> 'actorUrn' END AS actor,
        CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(v ->> 'timestamp' AS BIGINT) END AS ts
 FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
       FROM topic_log WHERE topic = 'usage_events')
 WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.entityUrn') = 'VARCHAR')
"""

USAGE_BY_DOMAIN = f"""
SELECT v.section, a.entity_type, count(*) AS views FROM {_VIEWS} v
JOIN {_CURRENT} a ON a.dataset = v.urn AND a.domain = 'Telemetry' GROUP BY ALL
"""

DATASET_VIEW_COUNTS = f"""
SELECT urn AS dataset, count(*) AS views, count(DISTINCT actor) AS viewers,
       make_timestamp(min(ts) * 1000) AS first_view, make_timestamp(max(ts) * 1000) AS last_view,
       urn IN (SELECT dataset FROM {_CURRENT}) AS known
FROM {_VIEWS} GROUP BY urn
"""

MODEL_FAILURE_RATES = """
WITH d AS (SELECT date, serial_number, first(model ORDER BY model NULLS LAST) AS model,
                  bool_or(failure = '1') AS failed
           FROM drive_days GROUP BY date, serial_number)
SELECT model, count(*) AS drive_days, count(DISTINCT serial_number) AS drives,
       count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) * 365.0 / count(*) AS annualized_failure_rate
FROM d GROUP BY model
"""

DRIVE_DAILY_FAILURES = """
WITH d AS (SELECT date, serial_number, first(datacenter ORDER BY datacenter NULLS LAST) AS datacenter,
                  bool_or(failure = '1') AS failed
           FROM drive_days GROUP BY date, serial_number)
SELECT date, datacenter, count(*) AS drives, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) / count(*) AS failure_rate
FROM d GROUP BY date, datacenter
"""

EXPERIMENT_RESULT_SPREAD = """
SELECT experiment_id, valid, count(*) AS results, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, stddev_samp(value) AS stddev_value
FROM results WHERE experiment_id IN (SELECT id FROM experiments) GROUP BY ALL
"""

FAILURE_SIGNALS = """
WITH last AS (SELECT serial_number, coalesce(bool_or(failure = '1'), false) AS failed,
                     arg_max({'smart_5_raw': smart_5_raw, 'smart_9_raw': smart_9_raw,
                              'smart_194_raw': smart_194_raw, 'smart_197_raw': smart_197_raw}, date) AS l
              FROM drive_days GROUP BY serial_number),
  report AS (SELECT failed, l.* FROM (SELECT failed, unnest(l) FROM last) l),
  long AS (FROM report UNPIVOT INCLUDE NULLS (raw FOR attribute IN (smart_5_raw, smart_9_raw, smart_194_raw, smart_197_raw))),
  read AS (SELECT attribute, failed, CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END AS value FROM long)
SELECT attribute, failed, count(value) AS drives, avg(value) AS mean_value,
       avg(CASE WHEN value > 0 THEN 1.0 WHEN value IS NOT NULL THEN 0.0 END) AS above_zero
FROM read GROUP BY attribute, failed
"""

KEY_HISTORY = """
WITH changes AS (SELECT DISTINCT key, value, seq FROM kv_changes),
  starts AS (SELECT * FROM (SELECT *, lag(value) OVER w AS held, row_number() OVER w AS n
                            FROM changes WINDOW w AS (PARTITION BY key ORDER BY seq))
             WHERE n = 1 OR held IS DISTINCT FROM value)
SELECT key, value, seq AS from_seq, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS to_seq FROM starts
"""

TAG_EXPOSURE = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT dataset, unnest(upstreams) AS upstream FROM {_CURRENT}),
  tagged AS (SELECT dataset FROM {_CURRENT} WHERE list_contains(tags, 'pii')),
  reach AS (SELECT dataset, upstream, 1 AS hops FROM edges
            UNION SELECT r.dataset, e.upstream, r.hops + 1 FROM reach r JOIN edges e ON e.dataset = r.upstream WHERE r.hops < 20),
  nearest AS (SELECT dataset, upstream, min(hops) AS hops FROM reach WHERE upstream IN (FROM tagged) GROUP BY ALL)
SELECT dataset, count(*) AS tagged_upstreams, min(hops) AS nearest
FROM nearest WHERE dataset NOT IN (FROM tagged) GROUP BY dataset
"""

DRIVE_SURVIVAL = """
WITH seen AS (SELECT model, TRY_CAST(smart_9_raw AS BIGINT) // 24 AS age_days, serial_number, failure = '1' AS failed
              FROM drive_days WHERE regexp_full_match(smart_9_raw, '[0-9]+') AND TRY_CAST(smart_9_raw AS BIGINT) IS NOT NULL),
  ages AS (SELECT model, age_days, count(DISTINCT serial_number) AS at_risk,
             count(DISTINCT serial_number) FILTER (WHERE failed) AS failures FROM seen GROUP BY ALL)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY age_days) AS survival FROM ages
"""

_CURRENT = "current AS (SELECT * FROM assets WHERE snapshot = (SELECT max(snapshot) FROM assets))"

CHANGE_IMPACT = f"""
WITH RECURSIVE {_CURRENT},
  edges AS (SELECT DISTINCT unnest(upstreams) AS changed, dataset FROM current),
  reached AS (SELECT changed, dataset FROM edges WHERE changed IS NOT NULL UNION
              SELECT r.changed, e.dataset FROM reached r JOIN edges e ON e.changed = r.dataset),
  circle AS (SELECT changed, dataset FROM reached UNION SELECT dataset, dataset FROM current),
  events AS (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM topic_log
             WHERE topic = 'usage_events' AND value IS NOT NULL),
  views AS (SELECT v->>'$.entityUrn' AS dataset, v->>'$.actorUrn' AS person FROM events
            WHERE json_type(v, '$.entityUrn') = 'VARCHAR' AND json_type(v, '$.actorUrn') = 'VARCHAR'),
  owners AS (SELECT changed, count(DISTINCT person) AS n FROM circle
             JOIN (SELECT dataset, unnest(owners) AS person FROM current) USING (dataset) GROUP BY 1),
  viewers AS (SELECT changed, count(DISTINCT person) AS n FROM circle JOIN views USING (dataset) GROUP BY 1)
SELECT c.changed AS dataset, count(*) - 1 AS downstream, coalesce(any_value(o.n), 0) AS owners, coalesce(any_value(v.n), 0) AS viewers
FROM circle c LEFT JOIN owners o USING (changed) LEFT JOIN viewers v USING (changed)
WHERE c.changed IN (SELECT dataset FROM current) GROUP BY 1
"""

CATALOG_CHANGES = """
WITH steps AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM assets)),
  compared AS (SELECT DISTINCT a.snapshot, before, a.dataset FROM assets a JOIN steps USING (snapshot)
               JOIN assets b ON b.snapshot = before AND b.dataset = a.dataset),
  links AS (SELECT snapshot, dataset, unnest(column_lineage) AS e FROM assets),
  facts AS (
    SELECT snapshot, dataset, 'platform' AS field, platform AS value FROM assets UNION
    SELECT snapshot, dataset, 'entity_type', entity_type FROM assets UNION SELECT snapshot, dataset, 'domain', "domain" FROM assets UNION
    SELECT snapshot, dataset, 'owners', unnest(owners) FROM assets UNION SELECT snapshot, dataset, 'tags', unnest(tags) FROM assets UNION
    SELECT snapshot, dataset, 'terms', unnest(terms) FROM assets UNION SELECT snapshot, dataset, 'upstreams', unnest(upstreams) FROM assets UNION
    SELECT snapshot, dataset, 'column_lineage', coalesce(e."column", '') || chr(9) || coalesce(e.upstream, '') || chr(9) || coalesce(e.upstream_column, '')
    FROM links WHERE e IS NOT NULL),
  now AS (SELECT c.snapshot, c.dataset, field, value FROM compared c JOIN facts f ON f.snapshot = c.snapshot AND f.dataset = c.dataset WHERE value IS NOT NULL),
  past AS (SELECT c.snapshot, c.dataset, field, value FROM compared c JOIN facts f ON f.snapshot = c.before AND f.dataset = c.dataset WHERE value IS NOT NULL)
SELECT *, 'added' AS change FROM (FROM now EXCEPT FROM past) UNION ALL SELECT *, 'removed' FROM (FROM past EXCEPT FROM now)
"""

SCHEMA_CHANGES = """
WITH RECURSIVE steps AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM dataset_schemas)),
  compared AS (SELECT DISTINCT a.snapshot, before, a.dataset FROM dataset_schemas a JOIN steps USING (snapshot)
               JOIN dataset_schemas b ON b.snapshot = before AND b.dataset = a.dataset),
  now AS (SELECT DISTINCT c.snapshot, c.dataset, "column", type FROM compared c JOIN dataset_schemas d ON d.snapshot = c.snapshot AND d.dataset = c.dataset),
  past AS (SELECT DISTINCT c.snapshot, c.dataset, "column", type FROM compared c JOIN dataset_schemas d ON d.snapshot = c.before AND d.dataset = c.dataset),
  links AS (SELECT snapshot, dataset, unnest(column_lineage) AS e FROM assets),
  edges AS (SELECT DISTINCT snapshot, e.upstream AS dataset, e.upstream_column AS "column", dataset AS drawer, e."column" AS drawn_as FROM links
            WHERE e.upstream IS NOT NULL AND e.upstream_column IS NOT NULL AND e."column" IS NOT NULL),
  reached AS (FROM edges UNION SELECT r.snapshot, r.dataset, r."column", e.drawer, e.drawn_as FROM reached r
              JOIN edges e ON e.snapshot = r.snapshot AND e.dataset = r.drawer AND e."column" = r.drawn_as),
  drawn AS (SELECT snapshot, dataset, "column", count(*) AS affected FROM reached WHERE (dataset, "column") <> (drawer, drawn_as) GROUP BY ALL)
SELECT snapshot, dataset, "column", CASE WHEN p.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
  p.type AS old_type, n.type AS new_type, coalesce(affected, 0) AS affected
FROM now n FULL JOIN past p USING (snapshot, dataset, "column") LEFT JOIN drawn USING (snapshot, dataset, "column")
WHERE n.type IS DISTINCT FROM p.type
"""

SNAPSHOT_ROW_CHANGES = """
WITH numbers AS (SELECT DISTINCT snapshot FROM assets WHERE snapshot IS NOT NULL),
steps AS (SELECT snapshot, LEAD(snapshot) OVER (ORDER BY snapshot) AS next FROM numbers),
entries AS (SELECT snapshot, dataset, LIST_SORT(LIST(CAST(ROW(platform, entity_type, domain, owners, tags, terms, upstreams, column_lineage) AS VARCHAR))) AS content
            FROM assets GROUP BY snapshot, dataset),
sides AS (SELECT snapshot, dataset, content AS now, NULL AS before FROM entries WHERE snapshot > (SELECT MIN(snapshot) FROM numbers)
          UNION ALL SELECT next, dataset, NULL, content FROM entries JOIN steps USING (snapshot) WHERE next IS NOT NULL),
pairs AS (SELECT snapshot, dataset, MAX(now) AS now, MAX(before) AS before FROM sides GROUP BY snapshot, dataset)
SELECT snapshot, dataset, CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM pairs WHERE now IS DISTINCT FROM before
"""
