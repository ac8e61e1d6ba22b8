-- Per-level counts in two-minute windows sliding every 15 s, by the event time in each valid line. Times are UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM (
SELECT make_timestamptz(CAST((floor(epoch_us(event_at) / 15000000) - k) * 15000000 AS BIGINT)) AS window_start, make_timestamptz(CAST((floor(epoch_us(event_at) / 15000000) - k) * 15000000 + 120000000 AS BIGINT)) AS window_end, level, count(*) AS lines
FROM (SELECT * FROM (SELECT arrived_at, value, split_part(value, ',', 1) AS level, substr(value, strpos(value, ',') + 1) AS rest,
        CASE WHEN regexp_full_match(value, '(FATAL|ERROR|WARN|INFO|DEBUG),(Sun|Mon|Tue|Wed|Thu|Fri|Sat) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] UTC [0-9]{4}')
             THEN try_strptime(substr(value, strpos(value, ',') + 1) || '+00', '%a %b %d %H:%M:%S UTC %Y%z') END AS event_at
 FROM log_lines) WHERE event_at IS NOT NULL AND strftime(event_at AT TIME ZONE 'UTC', '%a') = left(rest, 3)) CROSS JOIN range(0, 8) AS k(k) GROUP BY 1, 2, 3
)
