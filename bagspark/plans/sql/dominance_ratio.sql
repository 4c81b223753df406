-- Reference result of dominance_ratio, in DuckDB SQL over the input tables.
WITH kk AS (SELECT max(prediction) + 1 AS k FROM instance_classes WHERE cohort = 'trainset'),
valid AS (
  SELECT id AS bag_id, cohort, prediction AS class_id
  FROM instance_classes, kk WHERE prediction IS NOT NULL AND prediction >= 0 AND prediction < kk.k),
counts AS (
  SELECT cohort, bag_id, count(*) AS n,
         count(*) FILTER (WHERE class_id = 0) AS c_0,
         count(*) FILTER (WHERE class_id = 1) AS c_1,
         count(*) FILTER (WHERE class_id = 2) AS c_2,
         count(*) FILTER (WHERE class_id = 3) AS c_3,
         count(*) FILTER (WHERE class_id = 4) AS c_4,
         count(*) FILTER (WHERE class_id = 5) AS c_5,
         count(*) FILTER (WHERE class_id = 6) AS c_6,
         count(*) FILTER (WHERE class_id = 7) AS c_7,
         count(*) FILTER (WHERE class_id = 8) AS c_8,
         count(*) FILTER (WHERE class_id = 9) AS c_9,
         count(*) FILTER (WHERE class_id = 10) AS c_10,
         count(*) FILTER (WHERE class_id = 11) AS c_11,
         count(*) FILTER (WHERE class_id = 12) AS c_12,
         count(*) FILTER (WHERE class_id = 13) AS c_13,
         count(*) FILTER (WHERE class_id = 14) AS c_14
  FROM valid GROUP BY cohort, bag_id)
SELECT cohort, bag_id, CAST(greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) AS DOUBLE) / greatest(CASE WHEN c_0 > 0 AND c_0 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_0 END, CASE WHEN c_1 > 0 AND c_1 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_1 END, CASE WHEN c_2 > 0 AND c_2 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_2 END, CASE WHEN c_3 > 0 AND c_3 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_3 END, CASE WHEN c_4 > 0 AND c_4 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_4 END, CASE WHEN c_5 > 0 AND c_5 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_5 END, CASE WHEN c_6 > 0 AND c_6 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_6 END, CASE WHEN c_7 > 0 AND c_7 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_7 END, CASE WHEN c_8 > 0 AND c_8 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_8 END, CASE WHEN c_9 > 0 AND c_9 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_9 END, CASE WHEN c_10 > 0 AND c_10 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_10 END, CASE WHEN c_11 > 0 AND c_11 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_11 END, CASE WHEN c_12 > 0 AND c_12 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_12 END, CASE WHEN c_13 > 0 AND c_13 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_13 END, CASE WHEN c_14 > 0 AND c_14 < greatest(c_0, c_1, c_2, c_3, c_4, c_5, c_6, c_7, c_8, c_9, c_10, c_11, c_12, c_13, c_14) THEN c_14 END) AS ratio FROM counts
