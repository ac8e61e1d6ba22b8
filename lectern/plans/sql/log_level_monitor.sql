-- Per-level line counts in two-minute windows sliding every 15 s, by arrival time. Times are UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM (
SELECT make_timestamptz(CAST((floor(epoch_us(arrived_at) / 15000000) - k) * 15000000 AS BIGINT)) AS window_start, make_timestamptz(CAST((floor(epoch_us(arrived_at) / 15000000) - k) * 15000000 + 120000000 AS BIGINT)) AS window_end, split_part(value, ',', 1) AS level, count(*) AS lines
FROM log_lines CROSS JOIN range(0, 8) AS k(k) GROUP BY 1, 2, 3
)
