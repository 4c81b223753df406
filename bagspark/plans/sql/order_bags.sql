-- Reference result of order_bags, in DuckDB SQL over the input tables.
SELECT id AS bag_id, CASE WHEN regexp_full_match(id, 'P[0-9]+') THEN TRY_CAST(substr(id, 2) AS BIGINT) END AS bag_number,
       CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position
FROM (SELECT DISTINCT id FROM patients)
