-- Reference result of rank_models, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch),
sc AS (SELECT r.run_id, r.cv_group, r.model, max(CASE WHEN isnan(m.value) THEN 0.0 ELSE m.value END) AS score
       FROM training_runs r JOIN merged m ON m.run_id = r.run_id AND m.metric = 'val_accuracy'
       WHERE r.cv_group IS NOT NULL GROUP BY r.run_id, r.cv_group, r.model),
pm AS (SELECT cv_group, model, count(*) AS n_runs, min(score) AS worst FROM sc GROUP BY cv_group, model)
SELECT cv_group, model, n_runs, worst, CAST(row_number() OVER (PARTITION BY cv_group ORDER BY worst DESC, model ASC) AS INTEGER) AS rank FROM pm
