-- Level by month counts, month columns in name order, empty cells null.
WITH usable AS (
  SELECT level, make_timestamptz(CAST(m[1] AS INT), CAST(m[2] AS INT), CAST(m[3] AS INT), CAST(m[4] AS INT), CAST(m[5] AS INT), CAST(m[6] AS INT), 'UTC') AS logged_at
  FROM (SELECT level, regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', ['y','mo','d','h','mi','s']) AS s, datetime FROM app_logs
        WHERE NOT (coalesce(level = 'level' AND datetime = 'datetime', false)))
  CROSS JOIN LATERAL (SELECT [s.y, s.mo, s.d, s.h, s.mi, s.s] AS m)
  WHERE level IS NOT NULL AND s.y <> '' AND CAST(s.h AS INT) < 24
    AND TRY_CAST(s.y || '-' || lpad(s.mo, 2, '0') || '-' || lpad(s.d, 2, '0') AS DATE) IS NOT NULL
    AND CAST(s.mo AS INT) BETWEEN 1 AND 12)
SELECT level,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'April'), 0) AS April,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'August'), 0) AS August,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'December'), 0) AS December,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'February'), 0) AS February,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'January'), 0) AS January,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'July'), 0) AS July,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'June'), 0) AS June,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'March'), 0) AS March,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'May'), 0) AS May,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'November'), 0) AS November,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'October'), 0) AS October,
  nullif(count(*) FILTER (WHERE monthname(logged_at) = 'September'), 0) AS September
FROM usable GROUP BY level
