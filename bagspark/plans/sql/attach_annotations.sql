-- Reference result of attach_annotations, in DuckDB SQL over the input tables.
WITH imgs AS (
  SELECT image_id, path, height, width, n_channels, data, string_split(path, '/')[-2] AS bag_id,
         nullif(regexp_extract(path, '/data/([^/]+)/', 1), '') AS cohort
  FROM image_files WHERE path LIKE '%.jpg' AND starts_with(string_split(path, '/')[-2], 'P')),
usable AS (SELECT * FROM imgs WHERE n_channels = 3 AND height > 0),
dedup AS (SELECT DISTINCT id, label, gender, dob, lymph_count, cohort FROM patients),
clean AS (SELECT * FROM dedup WHERE id IN (SELECT id FROM dedup GROUP BY id HAVING count(*) = 1)),
bags AS (
  SELECT id AS bag_id, cohort, label, gender_f, lymph_count, age,
         (age - 24.97) / (103.15 - 24.97) AS age_scaled,
         (lymph_count - 2.28) / (295.0 - 2.28) AS count_scaled
  FROM (SELECT *, CASE WHEN gender IS NULL THEN NULL WHEN gender = 'F' OR contains(gender, 'f') THEN 1 ELSE 0 END AS gender_f, date_diff('day', CASE WHEN contains(dob, '/') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END WHEN contains(dob, '-') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(dob, '%d-%m-%Y')::DATE END END, DATE '2024-03-01') / 365.25 AS age FROM clean))
SELECT u.image_id, u.bag_id, b.cohort, b.label, b.gender_f, b.count_scaled, b.age_scaled
FROM usable u JOIN bags b ON b.bag_id = u.bag_id
