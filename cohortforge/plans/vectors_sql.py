"""DuckDB reference queries for the exact customer vector jobs. The tests compare each job's output with its query."""

POINTS_CTE = """
points AS (
    SELECT * FROM shopper_vectors WHERE len(vector) = 20 AND len(list_filter(vector, lambda x: isfinite(x))) = 20
),
entries AS (SELECT persona, generate_subscripts(vector, 1)::INT - 1 AS dimension, unnest(vector) AS entry FROM points),
centres AS (
    SELECT persona AS cluster, list(mean ORDER BY dimension) AS centre
    FROM (SELECT persona, dimension, avg(entry) AS mean FROM entries WHERE persona >= 0 GROUP BY ALL) GROUP BY ALL
),
choices AS (SELECT customer_id, persona, cluster, list_distance(vector, centre) AS distance FROM points, centres)"""

COSINE_NEIGHBORS = f"""
WITH {POINTS_CTE},
directions AS MATERIALIZED (SELECT * FROM points WHERE list_max(vector) > 0 OR list_min(vector) < 0),
pairs AS (
    SELECT a.customer_id, b.customer_id AS neighbor_id, round(list_cosine_distance(a.vector, b.vector), 12) AS distance
    FROM directions a JOIN directions b ON a.customer_id <> b.customer_id
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY distance, neighbor_id))::INT AS rank,
    neighbor_id, distance
FROM pairs QUALIFY rank < 50"""

CORE_DISTANCES = f"""
WITH {POINTS_CTE}
SELECT a.customer_id, list_max(min(list_distance(a.vector, b.vector), 11)) AS core_distance
FROM points a, points b GROUP BY ALL"""

FILLED_PERSONAS = f"""
WITH {POINTS_CTE},
chosen AS (
    SELECT customer_id, cluster, persona IS DISTINCT FROM cluster AS assigned, distance FROM choices
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY assigned, distance, cluster) = 1
)
SELECT customer_id, coalesce(cluster, -1) AS cluster, coalesce(assigned, false) AS assigned, distance
FROM points LEFT JOIN chosen USING (customer_id)"""
