-- Reference result of labels_for_present_bags, in DuckDB SQL over the input tables.
WITH imgs AS (
  SELECT image_id, path, height, width, n_channels, data, string_split(path, '/')[-2] AS bag_id,
         nullif(regexp_extract(path, '/data/([^/]+)/', 1), '') AS cohort
  FROM image_files WHERE path LIKE '%.jpg' AND starts_with(string_split(path, '/')[-2], 'P')),
usable AS (SELECT * FROM imgs WHERE n_channels = 3 AND height > 0),
tr AS (SELECT id, min(label) AS lo, max(label) AS hi FROM patients WHERE cohort = 'trainset' GROUP BY id)
SELECT t.id AS bag_id, t.lo AS label, count(*) AS n_images
FROM tr t JOIN usable u ON u.bag_id = t.id WHERE t.lo = t.hi GROUP BY t.id, t.lo
