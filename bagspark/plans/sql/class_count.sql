-- Reference result of class_count, in DuckDB SQL over the input tables.
WITH kk AS (SELECT CAST(max(prediction) + 1 AS INTEGER) AS k FROM instance_classes WHERE cohort = 'trainset')
SELECT kk.k,
       CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND (prediction < 0 OR prediction >= kk.k)) AS BIGINT) AS n_out_of_range,
       CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS n_null
FROM instance_classes, kk GROUP BY kk.k
