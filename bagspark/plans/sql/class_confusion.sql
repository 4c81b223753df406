-- Reference result of class_confusion, in DuckDB SQL over the input tables.
WITH el AS (SELECT image_id, unnest(scores) AS s, generate_subscripts(scores, 1) - 1 AS pos FROM class_scores),
rk AS (SELECT image_id, pos, row_number() OVER (PARTITION BY image_id ORDER BY s DESC, pos ASC) AS r FROM el),
pr AS (SELECT image_id, max(pos) FILTER (WHERE r = 1) AS first_class, max(pos) FILTER (WHERE r = 2) AS second_class FROM rk GROUP BY image_id)
SELECT CAST(first_class AS INTEGER) AS first_class, CAST(second_class AS INTEGER) AS second_class, count(*) AS n_images
FROM pr GROUP BY first_class, second_class
