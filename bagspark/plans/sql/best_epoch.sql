-- Reference result of best_epoch, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch),
val AS (SELECT run_id, epoch, value FROM merged WHERE metric = 'val_accuracy' AND NOT isnan(value))
SELECT run_id, CAST(arg_max(epoch, (value, epoch)) AS INTEGER) AS best_epoch, max(value) AS best_value FROM val GROUP BY run_id
