-- Reference result of bag_feature_table, in DuckDB SQL over the input tables.
WITH dedup AS (SELECT DISTINCT id, label, gender, dob, lymph_count, cohort FROM patients),
clean AS (SELECT * FROM dedup WHERE id IN (SELECT id FROM dedup GROUP BY id HAVING count(*) = 1)),
bags AS (
  SELECT id AS bag_id, cohort, label, gender_f, lymph_count, age,
         (age - 24.97) / (103.15 - 24.97) AS age_scaled,
         (lymph_count - 2.28) / (295.0 - 2.28) AS count_scaled
  FROM (SELECT *, CASE WHEN gender IS NULL THEN NULL WHEN gender = 'F' OR contains(gender, 'f') THEN 1 ELSE 0 END AS gender_f, date_diff('day', CASE WHEN contains(dob, '/') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END WHEN contains(dob, '-') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(dob, '%d-%m-%Y')::DATE END END, DATE '2024-03-01') / 365.25 AS age FROM clean)),
kk AS (SELECT max(prediction) + 1 AS k FROM instance_classes WHERE cohort = 'trainset'),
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
  FROM valid GROUP BY cohort, bag_id),
profile AS (
  SELECT cohort, bag_id, n, (c_0::DOUBLE / n) AS p_0, (c_1::DOUBLE / n) AS p_1, (c_2::DOUBLE / n) AS p_2, (c_3::DOUBLE / n) AS p_3, (c_4::DOUBLE / n) AS p_4, (c_5::DOUBLE / n) AS p_5, (c_6::DOUBLE / n) AS p_6, (c_7::DOUBLE / n) AS p_7, (c_8::DOUBLE / n) AS p_8, (c_9::DOUBLE / n) AS p_9, (c_10::DOUBLE / n) AS p_10, (c_11::DOUBLE / n) AS p_11, (c_12::DOUBLE / n) AS p_12, (c_13::DOUBLE / n) AS p_13, (c_14::DOUBLE / n) AS p_14,
         -((c_0::DOUBLE / n) * ln((c_0::DOUBLE / n) + 0.001) + (c_1::DOUBLE / n) * ln((c_1::DOUBLE / n) + 0.001) + (c_2::DOUBLE / n) * ln((c_2::DOUBLE / n) + 0.001) + (c_3::DOUBLE / n) * ln((c_3::DOUBLE / n) + 0.001) + (c_4::DOUBLE / n) * ln((c_4::DOUBLE / n) + 0.001) + (c_5::DOUBLE / n) * ln((c_5::DOUBLE / n) + 0.001) + (c_6::DOUBLE / n) * ln((c_6::DOUBLE / n) + 0.001) + (c_7::DOUBLE / n) * ln((c_7::DOUBLE / n) + 0.001) + (c_8::DOUBLE / n) * ln((c_8::DOUBLE / n) + 0.001) + (c_9::DOUBLE / n) * ln((c_9::DOUBLE / n) + 0.001) + (c_10::DOUBLE / n) * ln((c_10::DOUBLE / n) + 0.001) + (c_11::DOUBLE / n) * ln((c_11::DOUBLE / n) + 0.001) + (c_12::DOUBLE / n) * ln((c_12::DOUBLE / n) + 0.001) + (c_13::DOUBLE / n) * ln((c_13::DOUBLE / n) + 0.001) + (c_14::DOUBLE / n) * ln((c_14::DOUBLE / n) + 0.001)) AS entropy, CAST(CASE WHEN c_0 > 0 THEN 1 ELSE 0 END + CASE WHEN c_1 > 0 THEN 1 ELSE 0 END + CASE WHEN c_2 > 0 THEN 1 ELSE 0 END + CASE WHEN c_3 > 0 THEN 1 ELSE 0 END + CASE WHEN c_4 > 0 THEN 1 ELSE 0 END + CASE WHEN c_5 > 0 THEN 1 ELSE 0 END + CASE WHEN c_6 > 0 THEN 1 ELSE 0 END + CASE WHEN c_7 > 0 THEN 1 ELSE 0 END + CASE WHEN c_8 > 0 THEN 1 ELSE 0 END + CASE WHEN c_9 > 0 THEN 1 ELSE 0 END + CASE WHEN c_10 > 0 THEN 1 ELSE 0 END + CASE WHEN c_11 > 0 THEN 1 ELSE 0 END + CASE WHEN c_12 > 0 THEN 1 ELSE 0 END + CASE WHEN c_13 > 0 THEN 1 ELSE 0 END + CASE WHEN c_14 > 0 THEN 1 ELSE 0 END AS INTEGER) AS variety
  FROM counts),
feats AS (
  SELECT b.bag_id, b.cohort, b.label, b.gender_f, b.lymph_count, b.age, pr.p_0, pr.p_1, pr.p_2, pr.p_3, pr.p_4, pr.p_5, pr.p_6, pr.p_7, pr.p_8, pr.p_9, pr.p_10, pr.p_11, pr.p_12, pr.p_13, pr.p_14, pr.entropy, pr.variety
  FROM bags b LEFT JOIN profile pr ON pr.bag_id = b.bag_id AND pr.cohort = b.cohort),
long AS (
  UNPIVOT (SELECT CAST(gender_f AS DOUBLE) AS gender_f, CAST(lymph_count AS DOUBLE) AS lymph_count, CAST(age AS DOUBLE) AS age, CAST(p_0 AS DOUBLE) AS p_0, CAST(p_1 AS DOUBLE) AS p_1, CAST(p_2 AS DOUBLE) AS p_2, CAST(p_3 AS DOUBLE) AS p_3, CAST(p_4 AS DOUBLE) AS p_4, CAST(p_5 AS DOUBLE) AS p_5, CAST(p_6 AS DOUBLE) AS p_6, CAST(p_7 AS DOUBLE) AS p_7, CAST(p_8 AS DOUBLE) AS p_8, CAST(p_9 AS DOUBLE) AS p_9, CAST(p_10 AS DOUBLE) AS p_10, CAST(p_11 AS DOUBLE) AS p_11, CAST(p_12 AS DOUBLE) AS p_12, CAST(p_13 AS DOUBLE) AS p_13, CAST(p_14 AS DOUBLE) AS p_14, CAST(entropy AS DOUBLE) AS entropy, CAST(variety AS DOUBLE) AS variety FROM feats WHERE cohort = 'trainset')
  ON gender_f, lymph_count, age, p_0, p_1, p_2, p_3, p_4, p_5, p_6, p_7, p_8, p_9, p_10, p_11, p_12, p_13, p_14, entropy, variety INTO NAME feature VALUE value),
thr AS (SELECT feature, quantile_cont(value, 0.9) AS threshold, count(value) AS n FROM long GROUP BY feature),
thr_row AS (SELECT max(threshold) FILTER (WHERE feature = 'gender_f') AS t_gender_f, max(threshold) FILTER (WHERE feature = 'lymph_count') AS t_lymph_count, max(threshold) FILTER (WHERE feature = 'age') AS t_age, max(threshold) FILTER (WHERE feature = 'p_0') AS t_p_0, max(threshold) FILTER (WHERE feature = 'p_1') AS t_p_1, max(threshold) FILTER (WHERE feature = 'p_2') AS t_p_2, max(threshold) FILTER (WHERE feature = 'p_3') AS t_p_3, max(threshold) FILTER (WHERE feature = 'p_4') AS t_p_4, max(threshold) FILTER (WHERE feature = 'p_5') AS t_p_5, max(threshold) FILTER (WHERE feature = 'p_6') AS t_p_6, max(threshold) FILTER (WHERE feature = 'p_7') AS t_p_7, max(threshold) FILTER (WHERE feature = 'p_8') AS t_p_8, max(threshold) FILTER (WHERE feature = 'p_9') AS t_p_9, max(threshold) FILTER (WHERE feature = 'p_10') AS t_p_10, max(threshold) FILTER (WHERE feature = 'p_11') AS t_p_11, max(threshold) FILTER (WHERE feature = 'p_12') AS t_p_12, max(threshold) FILTER (WHERE feature = 'p_13') AS t_p_13, max(threshold) FILTER (WHERE feature = 'p_14') AS t_p_14, max(threshold) FILTER (WHERE feature = 'entropy') AS t_entropy, max(threshold) FILTER (WHERE feature = 'variety') AS t_variety FROM thr),
full_feats AS (SELECT f.*, CAST(CASE WHEN f.gender_f > t.t_gender_f THEN 1 ELSE 0 END + CASE WHEN f.lymph_count > t.t_lymph_count THEN 1 ELSE 0 END + CASE WHEN f.age > t.t_age THEN 1 ELSE 0 END + CASE WHEN f.p_0 > t.t_p_0 THEN 1 ELSE 0 END + CASE WHEN f.p_1 > t.t_p_1 THEN 1 ELSE 0 END + CASE WHEN f.p_2 > t.t_p_2 THEN 1 ELSE 0 END + CASE WHEN f.p_3 > t.t_p_3 THEN 1 ELSE 0 END + CASE WHEN f.p_4 > t.t_p_4 THEN 1 ELSE 0 END + CASE WHEN f.p_5 > t.t_p_5 THEN 1 ELSE 0 END + CASE WHEN f.p_6 > t.t_p_6 THEN 1 ELSE 0 END + CASE WHEN f.p_7 > t.t_p_7 THEN 1 ELSE 0 END + CASE WHEN f.p_8 > t.t_p_8 THEN 1 ELSE 0 END + CASE WHEN f.p_9 > t.t_p_9 THEN 1 ELSE 0 END + CASE WHEN f.p_10 > t.t_p_10 THEN 1 ELSE 0 END + CASE WHEN f.p_11 > t.t_p_11 THEN 1 ELSE 0 END + CASE WHEN f.p_12 > t.t_p_12 THEN 1 ELSE 0 END + CASE WHEN f.p_13 > t.t_p_13 THEN 1 ELSE 0 END + CASE WHEN f.p_14 > t.t_p_14 THEN 1 ELSE 0 END + CASE WHEN f.entropy > t.t_entropy THEN 1 ELSE 0 END + CASE WHEN f.variety > t.t_variety THEN 1 ELSE 0 END AS INTEGER) AS outliers FROM feats f, thr_row t)
SELECT bag_id, cohort, label, gender_f, lymph_count, age, p_0, p_1, p_2, p_3, p_4, p_5, p_6, p_7, p_8, p_9, p_10, p_11, p_12, p_13, p_14, entropy, variety, outliers FROM full_feats
