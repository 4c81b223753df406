-- Reference result of bag_sizes, in DuckDB SQL over the input tables.
WITH kk AS (SELECT max(prediction) + 1 AS k FROM instance_classes WHERE cohort = 'trainset')
SELECT cohort, id AS bag_id, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction IS NOT NULL AND prediction >= 0 AND prediction < kk.k) AS n_valid
FROM instance_classes, kk GROUP BY cohort, id
