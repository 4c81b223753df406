-- Reference result of bag_coverage, in DuckDB SQL over the input tables.
WITH ann AS (SELECT id AS bag_id, count(*) AS n_annotation_rows FROM patients GROUP BY id),
dist AS (SELECT id AS bag_id, count(*) AS n_distinct_annotations FROM (SELECT DISTINCT * FROM patients) GROUP BY id),
files AS (
  SELECT string_split(path, '/')[-2] AS bag_id, count(*) AS n_files,
         count(*) FILTER (WHERE path LIKE '%.jpg' AND starts_with(string_split(path, '/')[-2], 'P') AND n_channels = 3 AND height > 0) AS n_usable
  FROM image_files GROUP BY 1)
SELECT coalesce(a.bag_id, f.bag_id) AS bag_id, CAST(coalesce(a.n_annotation_rows, 0) AS BIGINT) AS n_annotation_rows,
       CAST(coalesce(d.n_distinct_annotations, 0) AS BIGINT) AS n_distinct_annotations,
       CAST(coalesce(f.n_files, 0) AS BIGINT) AS n_files, CAST(coalesce(f.n_usable, 0) AS BIGINT) AS n_usable,
       CASE WHEN a.bag_id IS NOT NULL AND f.bag_id IS NOT NULL THEN 'both' WHEN a.bag_id IS NOT NULL THEN 'annotation_only' ELSE 'images_only' END AS status
FROM ann a JOIN dist d ON d.bag_id = a.bag_id FULL OUTER JOIN files f ON f.bag_id = a.bag_id
