-- Reference result of fold_summary, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch),
val AS (SELECT run_id, epoch, value FROM merged WHERE metric = 'val_accuracy' AND NOT isnan(value)),
sc AS (SELECT r.run_id, r.cv_group, r.model, max(v.value) AS score
       FROM training_runs r JOIN val v ON v.run_id = r.run_id WHERE r.cv_group IS NOT NULL GROUP BY r.run_id, r.cv_group, r.model)
SELECT cv_group, model, count(*) AS n_runs, avg(score) AS mean, stddev_pop(score) AS std, min(score) AS min, max(score) AS max
FROM sc GROUP BY cv_group, model
