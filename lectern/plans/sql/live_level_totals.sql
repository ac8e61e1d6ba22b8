-- Lines per level over the whole stream.
SELECT split_part(value, ',', 1) AS level, count(*) AS lines FROM log_lines GROUP BY 1
