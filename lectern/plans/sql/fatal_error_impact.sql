-- Views and viewers in the hour before and after each time of a fatal log record.
WITH usable AS (
  SELECT level, make_timestamptz(CAST(m[1] AS INT), CAST(m[2] AS INT), CAST(m[3] AS INT), CAST(m[4] AS INT), CAST(m[5] AS INT), CAST(m[6] AS INT), 'UTC') AS logged_at
  FROM (SELECT level, regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', ['y','mo','d','h','mi','s']) AS s, datetime FROM app_logs
        WHERE NOT (coalesce(level = 'level' AND datetime = 'datetime', false)))
  CROSS JOIN LATERAL (SELECT [s.y, s.mo, s.d, s.h, s.mi, s.s] AS m)
  WHERE level IS NOT NULL AND s.y <> '' AND CAST(s.h AS INT) < 24
    AND TRY_CAST(s.y || '-' || lpad(s.mo, 2, '0') || '-' || lpad(s.d, 2, '0') AS DATE) IS NOT NULL
    AND CAST(s.mo AS INT) BETWEEN 1 AND 12),
failures AS (SELECT logged_at AS t, count(*) AS fatal_records FROM usable WHERE level = 'FATAL' GROUP BY 1),
v AS (SELECT DISTINCT * FROM chapter_views),
near AS (SELECT t, user_id, viewed_at < t AS before FROM failures JOIN v ON viewed_at >= t - INTERVAL 1 HOUR AND viewed_at < t + INTERVAL 1 HOUR),
people AS (SELECT t, user_id, bool_or(before) AS b, bool_or(NOT before) AS a FROM near WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT timezone('UTC', t) AS failed_at, fatal_records,
  (SELECT count(*) FROM near n WHERE n.t = f.t AND before) AS views_before,
  (SELECT count(*) FROM near n WHERE n.t = f.t AND NOT before) AS views_after,
  (SELECT count(*) FROM people p WHERE p.t = f.t AND b) AS viewers_before,
  (SELECT count(*) FROM people p WHERE p.t = f.t AND b AND a) AS viewers_kept
FROM failures f
