-- Reference result of running_best, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch),
val AS (SELECT run_id, epoch, value FROM merged WHERE metric = 'val_accuracy' AND NOT isnan(value)),
e AS (SELECT *, greatest(0.0, coalesce(max(value) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS earlier FROM val)
SELECT run_id, epoch, value, greatest(earlier, value) AS best_so_far, value >= earlier AS is_best FROM e
