-- Reference result of read_class_assignments, in DuckDB SQL over the input tables.
WITH kk AS (SELECT CAST(max(prediction) + 1 AS INTEGER) AS k FROM instance_classes WHERE cohort = 'trainset')
SELECT id AS bag_id, cohort, prediction AS class_id, kk.k
FROM instance_classes, kk WHERE prediction IS NOT NULL AND prediction >= 0 AND prediction < kk.k
