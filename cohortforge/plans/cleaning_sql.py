"""DuckDB reference queries for the cleaning jobs. The tests compare each job's output with its query's result."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date_sql(expr: str) -> str:
    parsed_date = f"try_strptime({trim_sql(expr)}, '%d/%m/%Y')::DATE"
    matches_format = (
        f"regexp_full_match({trim_sql(expr)}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    )
    return f"CASE WHEN {matches_format} AND year({parsed_date}) BETWEEN 1678 AND 2261 THEN {parsed_date} END"


def explode_product_list_sql(source_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (element), {trim_sql("element")} AS product_id
    FROM (
        SELECT * EXCLUDE (parts), unnest(parts) AS element, generate_subscripts(parts, 1)::INT - 1 AS position
        FROM (
            SELECT *, coalesce(string_split(translate(product_id_list, '"''', ''), ','), [NULL]) AS parts FROM {source_table}
        )
    )"""


def build_cleaning_ctes(source_table: str = "invoices") -> str:
    """Build the CTEs that transform the raw feed into ``lines`` and ``visits`` (the counted invoices)."""
    return f"""
dated AS (SELECT *, {parse_date_sql("invoice_date")} AS day FROM {source_table}),
clean AS (
    SELECT row_seq, invoice_no, customer_id, day AS invoice_date, shopping_mall, product_id_list, received_at
    FROM dated WHERE day IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY invoice_no)
),
elements AS ({explode_product_list_sql("clean")}),
priced AS (SELECT * FROM products WHERE isfinite(price)),
profiles AS (SELECT * FROM shoppers WHERE gender IS NOT NULL AND age IS NOT NULL AND payment_method IS NOT NULL),
lines AS (SELECT * FROM elements JOIN priced USING (product_id) JOIN profiles USING (customer_id)),
visits AS (
    SELECT invoice_no, customer_id, invoice_date, shopping_mall, sum(price) AS invoice_amount, count(*) AS item_count
    FROM lines WHERE invoice_no IS NOT NULL AND shopping_mall IS NOT NULL GROUP BY ALL
)"""


CLEANING_CTES = build_cleaning_ctes()

CLEAN_INVOICES = f"WITH {CLEANING_CTES} SELECT * EXCLUDE (received_at) FROM clean"

REJECTED_INVOICES = f"""
WITH {CLEANING_CTES}
SELECT row_seq, invoice_no, invoice_date, 'invalid_date' AS reason,
    NULL::BIGINT AS kept_row_seq, NULL::BOOL AS conflicts
FROM dated WHERE day IS NULL
UNION ALL
SELECT d.row_seq, d.invoice_no, d.invoice_date, 'duplicate_invoice', c.row_seq,
    d.day <> c.invoice_date OR d.customer_id IS DISTINCT FROM c.customer_id
    OR d.shopping_mall IS DISTINCT FROM c.shopping_mall OR d.product_id_list IS DISTINCT FROM c.product_id_list
FROM dated d JOIN clean c ON d.invoice_no IS NOT DISTINCT FROM c.invoice_no
WHERE d.day IS NOT NULL AND d.row_seq <> c.row_seq"""

PRODUCT_LIST_ELEMENTS = f"WITH {CLEANING_CTES} SELECT row_seq, position, invoice_no, product_id FROM elements"

TRANSACTION_LINES = f"""
WITH {CLEANING_CTES}
SELECT row_seq, position, invoice_no, customer_id, invoice_date, shopping_mall, product_id, category, price,
    gender, age, payment_method
FROM lines"""

ISSUE_REPORT = f"""
WITH {CLEANING_CTES},
drops AS (
    SELECT 'invalid_date' AS rule, NULL AS id, row_seq, 0 AS position FROM dated WHERE day IS NULL
    UNION ALL
    SELECT 'duplicate_invoice', NULL, row_seq, 0 FROM dated ANTI JOIN clean USING (row_seq) WHERE day IS NOT NULL
    UNION ALL
    SELECT 'invalid_product', product_id, row_seq, position FROM elements ANTI JOIN priced USING (product_id)
    UNION ALL
    SELECT 'missing_profile', customer_id, row_seq, position
    FROM elements SEMI JOIN priced USING (product_id) ANTI JOIN profiles USING (customer_id)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY rule, id ORDER BY row_seq, position) AS sighting FROM drops)
SELECT rule, count(*) AS dropped,
    coalesce(list(id ORDER BY row_seq, position) FILTER (id IS NOT NULL AND sighting = 1), [])[:10] AS sample_ids
FROM numbered GROUP BY rule"""

UNMATCHED_IDS = f"""
WITH {CLEANING_CTES},
lost AS (
    SELECT 'product' AS kind, product_id AS id, product_id IN (SELECT product_id FROM products) AS listed, row_seq
    FROM elements ANTI JOIN priced USING (product_id)
    UNION ALL
    SELECT 'customer', customer_id, customer_id IN (SELECT customer_id FROM shoppers), row_seq
    FROM elements SEMI JOIN priced USING (product_id) ANTI JOIN profiles USING (customer_id)
)
SELECT kind, id, if(listed, 'incomplete', 'unknown') AS reason,
    count(*) AS lines, count(DISTINCT row_seq) AS invoices, min(row_seq) AS first_row_seq
FROM lost WHERE id IS NOT NULL GROUP BY ALL"""

INVOICE_TOTALS = f"WITH {CLEANING_CTES} SELECT * FROM visits"
