"""Reference DuckDB SQL for the scoring and profiling jobs. Tests compare each job's output with its query."""

from cohortforge.operators.profiles import RADAR_FEATURES, SUMMARY_FEATURES
from cohortforge.plans.preparation_sql import DEFAULT_INPUT_CTES
from cohortforge.plans.vectors_sql import POINTS_CTE

SILHOUETTES = f"""
WITH {POINTS_CTE},
reviewed AS MATERIALIZED (SELECT * FROM points WHERE persona IS NOT NULL),
means AS (
    SELECT p.customer_id, p.persona, q.persona AS other, avg(list_distance(p.vector, q.vector)) AS mean
    FROM reviewed p JOIN reviewed q ON p.customer_id <> q.customer_id GROUP BY ALL
),
parts AS (
    SELECT customer_id, persona, min(mean) FILTER (other = persona) AS own, min(mean) FILTER (other <> persona) AS b,
        first(other ORDER BY round(mean, 11), other) FILTER (other <> persona) AS nearest_persona
    FROM means GROUP BY ALL
)
SELECT customer_id, persona, coalesce(own, 0) AS a, b, nearest_persona,
    coalesce((b - own) / nullif(greatest(own, b), 0), 0) AS silhouette
FROM parts WHERE b IS NOT NULL AND (SELECT count(own) FROM parts) > 0"""

LABEL_AGREEMENT = """
WITH labels AS (
    UNPIVOT (
        SELECT persona, gender, payment_method, floor(age / 10)::INT::VARCHAR AS age_decade
        FROM shopper_vectors JOIN shoppers USING (customer_id) WHERE persona IS NOT NULL
    ) ON gender, payment_method, age_decade INTO NAME attribute VALUE label
),
peers AS (
    SELECT attribute, count(*) OVER (PARTITION BY attribute) AS n,
        count(*) OVER (PARTITION BY attribute, persona) AS x, count(*) OVER (PARTITION BY attribute, label) AS y,
        count(*) OVER (PARTITION BY attribute, persona, label) AS xy
    FROM labels
),
scores AS (
    SELECT attribute, n, bool_and(x = xy AND y = xy) AS same, sum(x - 1) * sum(y - 1) / sum(n - 1) AS chance,
        (sum(xy - 1) - chance) / (sum(x + y - 2) / 2 - chance) AS ari,
        sum(ln(n * xy / x / y)) / sum(ln(n / x) + ln(n / y)) * 2 AS nmi
    FROM peers GROUP BY attribute, n
)
SELECT attribute, coalesce(n, 0) AS customers, if(same, 1, ari) AS ari, if(same, 1, nmi) AS nmi
FROM (VALUES ('gender'), ('payment_method'), ('age_decade')) wanted(attribute) LEFT JOIN scores USING (attribute)"""

SEGMENT_CENTRES = f"""
WITH {POINTS_CTE}
SELECT persona, dimension, count(*) AS customers, avg(entry) AS centre, var_pop(entry) * count(*) AS sse,
    sum(sse) OVER () AS total_sse
FROM entries WHERE persona IS NOT NULL GROUP BY persona, dimension"""

_MEANS_CTES = f"""{DEFAULT_INPUT_CTES},
means AS (
    SELECT persona AS cluster, feature, count(*) AS customers, avg(value) AS mean
    FROM smoothed JOIN shopper_vectors USING (customer_id) WHERE persona IS NOT NULL GROUP BY ALL
)"""

_MEAN_COLUMNS = ", ".join(
    f"max(mean) FILTER (feature = '{name}') AS {name}_mean" for name in SUMMARY_FEATURES
)
SEGMENT_SUMMARY = f"WITH {_MEANS_CTES} SELECT cluster, customers, {_MEAN_COLUMNS} FROM means GROUP BY ALL"

RADAR_PROFILE = f"""
WITH {_MEANS_CTES}
SELECT cluster, feature, mean, (mean - min(mean) OVER peers) / (max(mean) OVER peers - min(mean) OVER peers + 1e-9)
    AS normalized
FROM means WHERE feature IN {RADAR_FEATURES} WINDOW peers AS (PARTITION BY feature)"""

SEGMENT_TRAITS = f"""
WITH {_MEANS_CTES},
overall AS (
    SELECT feature, position, avg(value) AS overall_mean, stddev_pop(value) AS spread FROM smoothed GROUP BY ALL
),
compared AS (
    SELECT *, coalesce((mean - overall_mean) / nullif(spread, 0), 0) AS deviations FROM means NATURAL JOIN overall
)
SELECT cluster, (row_number() OVER strength)::INT AS rank, feature, mean, overall_mean, deviations
FROM compared WINDOW strength AS (PARTITION BY cluster ORDER BY round(abs(deviations), 9) DESC, position)
QUALIFY rank <= 5"""
