-- Reference result of predict_bags_by_vote, in DuckDB SQL over the input tables.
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
test AS (SELECT bag_id FROM bags WHERE cohort = 'testset')
SELECT run_id, bag_id AS Id, CAST(CASE WHEN 2 * count(*) FILTER (WHERE s1 > s0) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS Predicted
FROM cur WHERE bag_id IN (SELECT bag_id FROM test) GROUP BY run_id, bag_id
