-- Reference result of flatten_bags, in DuckDB SQL over the input tables.
WITH r AS (SELECT bag_id, row_number() OVER (ORDER BY bag_id) - 1 AS r FROM (SELECT DISTINCT bag_id FROM instance_embeddings))
SELECT e.image_id, e.bag_id, CAST(floor(r.r / 8) AS INTEGER) AS batch_id, CAST(r.r % 8 AS INTEGER) AS bag_index
FROM instance_embeddings e JOIN r USING (bag_id)
