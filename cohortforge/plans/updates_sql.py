"""DuckDB reference queries for the update jobs. The tests compare each job's output with its query."""

from cohortforge.plans.cleaning_sql import (
    CLEANING_CTES,
    build_cleaning_ctes,
    parse_date_sql,
)
from cohortforge.plans.deliveries_sql import LOADED_CUSTOMERS, LOADED_SALES
from cohortforge.plans.features_sql import RFM_CTES

MERGED_INVOICES = f"""
WITH {CLEANING_CTES},
delivered AS (SELECT * REPLACE ({parse_date_sql("invoice_date")} AS invoice_date) FROM ({LOADED_SALES}))
SELECT invoice_no, customer_id, invoice_date, shopping_mall, product_id_list, source
FROM (
    SELECT *, 'stored' AS source FROM clean
    UNION ALL BY NAME
    SELECT *, 'delivery' AS source FROM delivered WHERE invoice_date IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY file_name NULLS FIRST, line_no) = 1"""

UPSERTED_PROFILES = f"""
WITH delivered AS (
    SELECT customer_id, gender, age, payment_method FROM ({LOADED_CUSTOMERS}) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM shoppers)
SELECT *, if(customer_id IN (SELECT customer_id FROM shoppers), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shoppers ANTI JOIN changed USING (customer_id)"""

_INVOICES_BEFORE_REFRESH = "(SELECT * FROM invoices WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2025-06-01'))"

REFRESHED_RFM = f"""
SELECT *
FROM (WITH {CLEANING_CTES}, {RFM_CTES} SELECT * FROM rfm)
LEFT JOIN (
    WITH {build_cleaning_ctes(_INVOICES_BEFORE_REFRESH)} SELECT customer_id, count(*) AS earlier_frequency FROM visits GROUP BY ALL
) USING (customer_id)"""
