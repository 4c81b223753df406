-- Reference result of density_histogram, in DuckDB SQL over the input tables.
WITH dedup AS (SELECT DISTINCT id, label, gender, dob, lymph_count, cohort FROM patients),
clean AS (SELECT * FROM dedup WHERE id IN (SELECT id FROM dedup GROUP BY id HAVING count(*) = 1)),
bags AS (
  SELECT id AS bag_id, cohort, label, gender_f, lymph_count, age,
         (age - 24.97) / (103.15 - 24.97) AS age_scaled,
         (lymph_count - 2.28) / (295.0 - 2.28) AS count_scaled
  FROM (SELECT *, CASE WHEN gender IS NULL THEN NULL WHEN gender = 'F' OR contains(gender, 'f') THEN 1 ELSE 0 END AS gender_f, date_diff('day', CASE WHEN contains(dob, '/') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END WHEN contains(dob, '-') THEN CASE WHEN regexp_full_match(dob, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(dob, '%d-%m-%Y')::DATE END END, DATE '2024-03-01') / 365.25 AS age FROM clean)),
long AS (SELECT cohort, 'lymph_count' AS feature, lymph_count AS value FROM bags WHERE lymph_count IS NOT NULL
         UNION ALL SELECT cohort, 'age', age FROM bags WHERE age IS NOT NULL),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long WHERE cohort = 'trainset' GROUP BY feature),
inr AS (SELECT l.feature, l.cohort, least(CAST(floor((l.value - r.lo) / ((r.hi - r.lo) / 19)) AS INTEGER) + 1, 19) AS bin
        FROM long l JOIN rng r ON r.feature = l.feature WHERE l.value >= r.lo AND l.value <= r.hi),
cnt AS (SELECT feature, cohort, bin, count(*) AS n FROM inr GROUP BY ALL),
tot AS (SELECT feature, cohort, count(*) AS t FROM inr GROUP BY ALL),
grid AS (SELECT r.feature, c.cohort, r.lo, r.hi, b.bin FROM rng r, (SELECT DISTINCT cohort FROM bags) c, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 20)) b)
SELECT g.feature, g.cohort, g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n / (t.t * ((g.hi - g.lo) / 19)), 0.0) AS density
FROM grid g LEFT JOIN cnt c ON c.feature = g.feature AND c.cohort = g.cohort AND c.bin = g.bin
LEFT JOIN tot t ON t.feature = g.feature AND t.cohort = g.cohort
