-- Reference result of accuracy, in DuckDB SQL over the input tables.
WITH cur AS (
  SELECT run_id, image_id, arg_max(bag_id, (scored_at, s1)) AS bag_id,
         arg_max(s0, (scored_at, s1)) AS s0, arg_max(s1, (scored_at, s1)) AS s1,
         max(scored_at) AS scored_at, count(*) AS n_versions
  FROM instance_logits GROUP BY run_id, image_id),
dedup AS (SELECT DISTINCT id, label, gender, dob, lymph_count, cohort FROM patients),
clean AS (SELECT * FROM dedup WHERE id IN (SELECT id FROM dedup GROUP BY id HAVING count(*) = 1)),
bags AS (
  SELECT id AS bag_id, cohort, label, gender_f, lymph_count, age,
         (age - 24.97) / (103.15 - 24.97) AS age_scaled,
         (lymph_count - 2.28) / (295.0 - 2.28) AS count_scaled
  FROM (SELECT *, CASE WHEN gender IS NULL THEN NULL WHEN gender = 'F' OR contains(gender, 'f') THEN 1 ELSE 0 END AS gender_f, date_diff('day', CASE WHEN contains(dob, '/') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END WHEN contains(dob, '-') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(dob, '%d-%m-%Y')::DATE END END, DATE '2024-03-01') / 365.25 AS age FROM clean)),
lab AS (SELECT bag_id, label AS y FROM bags WHERE cohort = 'trainset' AND label IN (0, 1)),
img AS (SELECT c.run_id, c.bag_id, CASE WHEN c.s1 > c.s0 THEN 1 ELSE 0 END AS pred, l.y FROM cur c JOIN lab l ON l.bag_id = c.bag_id),
bagv AS (SELECT run_id, bag_id, CASE WHEN 2 * sum(pred) > count(*) THEN 1 ELSE 0 END AS pred, any_value(y) AS y FROM img GROUP BY run_id, bag_id),
ev AS (SELECT run_id, 'image' AS level, pred, y FROM img UNION ALL SELECT run_id, 'bag' AS level, pred, y FROM bagv),
cm AS (SELECT run_id, level,
              CAST(count(*) FILTER (WHERE pred = 1 AND y = 1) AS BIGINT) AS tp,
              CAST(count(*) FILTER (WHERE pred = 1 AND y = 0) AS BIGINT) AS fp,
              CAST(count(*) FILTER (WHERE pred = 0 AND y = 0) AS BIGINT) AS tn,
              CAST(count(*) FILTER (WHERE pred = 0 AND y = 1) AS BIGINT) AS fn
       FROM ev GROUP BY run_id, level),
rt AS (SELECT *, CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS tpr,
                 CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS tnr FROM cm)
SELECT run_id, level, tp + fp + tn + fn AS n, (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy FROM cm
