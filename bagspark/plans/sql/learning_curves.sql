-- Reference result of learning_curves, in DuckDB SQL over the input tables.
WITH merged AS (
  SELECT run_id, metric, epoch, arg_max(value, (logged_at, value)) AS value, max(logged_at) AS logged_at, count(*) AS n_lines
  FROM run_metrics GROUP BY run_id, metric, epoch)
SELECT run_id, epoch, first(value) FILTER (WHERE metric = 'train_loss') AS train_loss, first(value) FILTER (WHERE metric = 'val_loss') AS val_loss, first(value) FILTER (WHERE metric = 'train_accuracy') AS train_accuracy, first(value) FILTER (WHERE metric = 'val_accuracy') AS val_accuracy, first(value) FILTER (WHERE metric = 'train_tpr') AS train_tpr, first(value) FILTER (WHERE metric = 'train_tnr') AS train_tnr, first(value) FILTER (WHERE metric = 'val_tpr') AS val_tpr, first(value) FILTER (WHERE metric = 'val_tnr') AS val_tnr, first(value) FILTER (WHERE metric = 'learning_rate') AS learning_rate
FROM merged WHERE metric IN ('train_loss', 'val_loss', 'train_accuracy', 'val_accuracy', 'train_tpr', 'train_tnr', 'val_tpr', 'val_tnr', 'learning_rate') GROUP BY run_id, epoch
