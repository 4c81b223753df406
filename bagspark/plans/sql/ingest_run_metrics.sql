-- Reference result of ingest_run_metrics, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch)
SELECT run_id, metric, epoch, value, logged_at, n_lines FROM merged
