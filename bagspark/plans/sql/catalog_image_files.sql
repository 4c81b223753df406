-- Reference result of catalog_image_files, in DuckDB SQL over the input tables.
WITH imgs AS (
  SELECT image_id, path, height, width, n_channels, data, string_split(path, '/')[-2] AS bag_id,
         nullif(regexp_extract(path, '/data/([^/]+)/', 1), '') AS cohort
  FROM image_files WHERE path LIKE '%.jpg' AND starts_with(string_split(path, '/')[-2], 'P')),
usable AS (SELECT * FROM imgs WHERE n_channels = 3 AND height > 0)
SELECT image_id, bag_id, cohort, path FROM imgs
