-- Reference result of collect_bags, in DuckDB SQL over the input tables.
SELECT bag_id, count(*) AS n_instances, list({'image_id': image_id, 'embedding': embedding} ORDER BY image_id) AS instances
FROM instance_embeddings GROUP BY bag_id
