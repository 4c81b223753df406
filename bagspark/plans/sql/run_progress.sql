-- Reference result of run_progress, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch),
val AS (SELECT run_id, epoch, value FROM merged WHERE metric = 'val_accuracy' AND NOT isnan(value)),
last AS (SELECT run_id, max(epoch) AS last_epoch FROM run_metrics GROUP BY run_id),
best AS (SELECT run_id, max(value) AS best_value FROM val GROUP BY run_id)
SELECT r.run_id, r.status, CAST(coalesce(l.last_epoch, 0) AS INTEGER) AS last_epoch, b.best_value,
       CAST(coalesce(l.last_epoch, 0) + 1 AS INTEGER) AS resume_epoch
FROM training_runs r LEFT JOIN last l ON l.run_id = r.run_id LEFT JOIN best b ON b.run_id = r.run_id
