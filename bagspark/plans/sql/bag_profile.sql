-- Reference result of bag_profile, in DuckDB SQL over the input tables.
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
SELECT cohort, bag_id, [(c_0::DOUBLE / n), (c_1::DOUBLE / n), (c_2::DOUBLE / n), (c_3::DOUBLE / n), (c_4::DOUBLE / n), (c_5::DOUBLE / n), (c_6::DOUBLE / n), (c_7::DOUBLE / n), (c_8::DOUBLE / n), (c_9::DOUBLE / n), (c_10::DOUBLE / n), (c_11::DOUBLE / n), (c_12::DOUBLE / n), (c_13::DOUBLE / n), (c_14::DOUBLE / n), -((c_0::DOUBLE / n) * ln((c_0::DOUBLE / n) + 0.001) + (c_1::DOUBLE / n) * ln((c_1::DOUBLE / n) + 0.001) + (c_2::DOUBLE / n) * ln((c_2::DOUBLE / n) + 0.001) + (c_3::DOUBLE / n) * ln((c_3::DOUBLE / n) + 0.001) + (c_4::DOUBLE / n) * ln((c_4::DOUBLE / n) + 0.001) + (c_5::DOUBLE / n) * ln((c_5::DOUBLE / n) + 0.001) + (c_6::DOUBLE / n) * ln((c_6::DOUBLE / n) + 0.001) + (c_7::DOUBLE / n) * ln((c_7::DOUBLE / n) + 0.001) + (c_8::DOUBLE / n) * ln((c_8::DOUBLE / n) + 0.001) + (c_9::DOUBLE / n) * ln((c_9::DOUBLE / n) + 0.001) + (c_10::DOUBLE / n) * ln((c_10::DOUBLE / n) + 0.001) + (c_11::DOUBLE / n) * ln((c_11::DOUBLE / n) + 0.001) + (c_12::DOUBLE / n) * ln((c_12::DOUBLE / n) + 0.001) + (c_13::DOUBLE / n) * ln((c_13::DOUBLE / n) + 0.001) + (c_14::DOUBLE / n) * ln((c_14::DOUBLE / n) + 0.001)), CAST(CAST(CASE WHEN c_0 > 0 THEN 1 ELSE 0 END + CASE WHEN c_1 > 0 THEN 1 ELSE 0 END + CASE WHEN c_2 > 0 THEN 1 ELSE 0 END + CASE WHEN c_3 > 0 THEN 1 ELSE 0 END + CASE WHEN c_4 > 0 THEN 1 ELSE 0 END + CASE WHEN c_5 > 0 THEN 1 ELSE 0 END + CASE WHEN c_6 > 0 THEN 1 ELSE 0 END + CASE WHEN c_7 > 0 THEN 1 ELSE 0 END + CASE WHEN c_8 > 0 THEN 1 ELSE 0 END + CASE WHEN c_9 > 0 THEN 1 ELSE 0 END + CASE WHEN c_10 > 0 THEN 1 ELSE 0 END + CASE WHEN c_11 > 0 THEN 1 ELSE 0 END + CASE WHEN c_12 > 0 THEN 1 ELSE 0 END + CASE WHEN c_13 > 0 THEN 1 ELSE 0 END + CASE WHEN c_14 > 0 THEN 1 ELSE 0 END AS INTEGER) AS DOUBLE)] AS features FROM counts
