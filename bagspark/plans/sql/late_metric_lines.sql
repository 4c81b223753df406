-- Reference result of late_metric_lines, in DuckDB SQL over the input tables.
WITH per_time AS (SELECT ingested_at, max(logged_at) AS m FROM run_metrics GROUP BY ingested_at),
marks AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM per_time),
lagged AS (SELECT l.*, (epoch_us(k.seen) - epoch_us(l.logged_at)) / 1e6 - 3600.0 AS lag_seconds
           FROM run_metrics l JOIN marks k ON k.ingested_at = l.ingested_at WHERE k.seen IS NOT NULL)
SELECT run_id, metric, epoch, logged_at, ingested_at, lag_seconds FROM lagged WHERE lag_seconds > 0
