-- Weighted view totals ranked within each window. Times are UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM (
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, record_value) AS INTEGER) AS rank,
       record_value, total
FROM (SELECT make_timestamptz(CAST((floor(epoch_us(record_ts) / 30000000) - k) * 30000000 AS BIGINT)) AS window_start, make_timestamptz(CAST((floor(epoch_us(record_ts) / 30000000) - k) * 30000000 + 60000000 AS BIGINT)) AS window_end, record_value, CAST(15 * count(*) AS BIGINT) AS total
FROM view_records CROSS JOIN range(0, 2) AS k(k) WHERE record_value IS NOT NULL GROUP BY 1, 2, 3)
)
