-- Rows, repeated rows, rows missing an id and late rows per delivery file.
WITH files AS (
  SELECT *, CASE WHEN regexp_full_match(source_file, 'views-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
                 THEN TRY_CAST(substr(source_file, 7, 10) AS DATE) END AS file_date
  FROM chapter_views)
SELECT source_file, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, chapter_id, viewed_at, source_file
                                         FROM chapter_views v WHERE v.source_file = f.source_file)) AS repeated_rows,
       count(*) FILTER (WHERE user_id IS NULL OR chapter_id IS NULL) AS null_id_rows,
       CASE WHEN max(file_date) IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE CAST(viewed_at AS DATE) < file_date) END AS late_rows
FROM files f GROUP BY source_file
