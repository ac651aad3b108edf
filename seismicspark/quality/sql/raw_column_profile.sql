WITH kinds AS (SELECT column_name, column_type FROM (DESCRIBE raw_earthquakes)),
frequencies AS (
    SELECT column_name, column_type,
           CASE WHEN column_type = 'DOUBLE' AND text = '-0.0' THEN '0.0' ELSE text END AS value,
           count(*) AS n
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_earthquakes) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN kinds USING (column_name)
    GROUP BY ALL
)
SELECT column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(try_cast(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS min_value,
       max(try_cast(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS max_value,
       max(length(value)::INT) FILTER (column_type = 'VARCHAR') AS max_length
FROM frequencies GROUP BY column_name
