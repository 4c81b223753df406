-- Reference result of mean_pool_embeddings, in DuckDB SQL over the input tables.
WITH el AS (SELECT bag_id, image_id, unnest(embedding) AS v, generate_subscripts(embedding, 1) AS i
            FROM instance_embeddings WHERE embedding IS NOT NULL),
n AS (SELECT bag_id, count(*) AS n_pooled FROM instance_embeddings WHERE embedding IS NOT NULL GROUP BY bag_id),
s AS (SELECT bag_id, i, sum(CAST(v AS DOUBLE)) AS s FROM el GROUP BY bag_id, i)
SELECT s.bag_id, n.n_pooled, list(s.s / n.n_pooled ORDER BY s.i) AS pooled FROM s JOIN n USING (bag_id) GROUP BY s.bag_id, n.n_pooled
