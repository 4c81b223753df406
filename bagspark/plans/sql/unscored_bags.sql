-- Reference result of unscored_bags, in DuckDB SQL over the input tables.
WITH dedup AS (SELECT DISTINCT id, label, gender, dob, lymph_count, cohort FROM patients),
test AS (SELECT id AS bag_id FROM dedup GROUP BY id HAVING count(*) = 1 AND max(cohort) = 'testset'),
runs AS (SELECT DISTINCT run_id FROM instance_logits)
SELECT run_id, bag_id FROM runs CROSS JOIN test
WHERE (run_id, bag_id) NOT IN (SELECT (run_id, bag_id) FROM instance_logits)
