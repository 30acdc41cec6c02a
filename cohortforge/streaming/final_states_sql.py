"""DuckDB reference queries for the streaming jobs. The tests compare each stream's final state with its query."""

from cohortforge.plans.cleaning_sql import CLEANING_CTES, explode_product_list_sql
from cohortforge.plans.vectors_sql import POINTS_CTE

CLEAN_INVOICES = f"WITH {CLEANING_CTES} SELECT * FROM clean"
INVALID_DATE_ROWS = (
    f"WITH {CLEANING_CTES} SELECT * EXCLUDE (day) FROM dated WHERE day IS NULL"
)

CUSTOMER_VALUES = f"""
WITH {CLEANING_CTES}
SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*) AS frequency,
    sum(invoice_amount) AS monetary
FROM visits GROUP BY ALL"""

RECENT_SPEND = f"""
WITH {CLEANING_CTES}
SELECT customer_id, reference_date, count(*) AS recent_frequency, sum(invoice_amount) AS recent_90d_monetary
FROM visits JOIN (SELECT max(invoice_date) AS reference_date FROM clean) ON invoice_date >= reference_date - 90
GROUP BY ALL"""

DAILY_ISSUES = f"""
WITH {CLEANING_CTES},
unpriced AS (
    SELECT row_seq, count(*) AS elements FROM ({explode_product_list_sql("dated")}) ANTI JOIN priced USING (product_id)
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_day, count(*) AS rows_received,
    count(*) - count(day) AS invalid_dates,
    count(day) FILTER (make_timestamp(epoch_us(received_at))::DATE - day > 1) AS late_rows,
    coalesce(sum(elements), 0)::BIGINT AS invalid_products, count(day) FILTER (gender IS NULL) AS missing_profiles
FROM dated LEFT JOIN unpriced USING (row_seq) LEFT JOIN profiles USING (customer_id) GROUP BY ALL"""

SEGMENT_SIZES = f"""
WITH {POINTS_CTE}
SELECT cluster, count(*) AS customers, avg(distance) AS mean_distance,
    count(*) FILTER (persona >= 0 AND persona <> cluster) AS moved
FROM (SELECT * FROM choices QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster) = 1)
GROUP BY ALL"""
