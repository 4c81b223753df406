-- Reference result of register_runs, in DuckDB SQL over the input tables.
SELECT run_id, model, started_at, status, cv_group, fold,
       TRY_CAST(list_filter(params, lambda p: p.name = 'lr')[-1].value AS DOUBLE) AS lr,
       TRY_CAST(list_filter(params, lambda p: p.name = 'weight_decay')[-1].value AS DOUBLE) AS weight_decay,
       TRY_CAST(list_filter(params, lambda p: p.name = 'ratio')[-1].value AS DOUBLE) AS ratio,
       TRY_CAST(list_filter(params, lambda p: p.name = 'batch_size')[-1].value AS INTEGER) AS batch_size,
       TRY_CAST(list_filter(params, lambda p: p.name = 'epochs')[-1].value AS INTEGER) AS epochs,
       CAST(len(list_distinct(list_transform(params, lambda p: p.name))) AS INTEGER) AS n_params
FROM training_runs
