-- Every topic record exactly once. Times are UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', record_ts) AS record_ts) FROM (
SELECT topic, kafka_partition, kafka_offset, record_key, record_value, record_ts FROM view_records
)
