-- Score range and per-year mean and sample stddev per subject, rounded to 2 places.
WITH t AS (SELECT student_id, subject, (CASE WHEN regexp_matches(year, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS year, (CASE WHEN regexp_matches(score, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END) AS score, grade FROM exam_results)
SELECT subject, max(score) AS max_score, min(score) AS min_score,
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2003) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2003_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2003) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2003_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2004) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2004_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2004) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2004_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2005) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2005_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2005) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2005_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2006) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2006_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2006) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2006_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2007) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2007_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2007) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2007_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2008) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2008_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2008) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2008_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2009) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2009_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2009) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2009_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2010) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2010_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2010) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2010_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2011) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2011_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2011) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2011_std_dev",
       CAST(round(CAST(CAST(avg(score) FILTER (WHERE year = 2012) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2012_average", CAST(round(CAST(CAST(stddev_samp(score) FILTER (WHERE year = 2012) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS "2012_std_dev"
FROM t WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject
