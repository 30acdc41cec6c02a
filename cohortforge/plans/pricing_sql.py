"""Reference DuckDB SQL for the price and product jobs. Tests compare each job's output with its query."""

from cohortforge.plans.cleaning_sql import CLEANING_CTES

PRICING_CTES = """
edges AS (
    SELECT q[1] AS e0, if(q[2] > e0, q[2], e0 + 1e-6) AS e1, if(q[3] > e1, q[3], e1 + 1e-6) AS e2,
        if(q[4] > e2, q[4], e2 + 1e-6) AS e3, if(q[5] > e3, q[5], e3 + 1e-6) AS e4
    FROM (SELECT quantile_cont(price, [0, 0.25, 0.5, 0.75, 1]) AS q FROM priced)
),
bands AS (
    SELECT customer_id, avg((price <= e1)::INT) AS price_bin_0, avg((price > e1 AND price <= e2)::INT) AS price_bin_1,
        avg((price > e2 AND price <= e3)::INT) AS price_bin_2, avg((price > e3)::INT) AS price_bin_3
    FROM lines, edges GROUP BY ALL
),
distribution AS (
    SELECT price, count(*) AS lines, (sum(count(*)) OVER (ORDER BY price))::BIGINT AS lines_at_or_below,
        lines_at_or_below / sum(count(*)) OVER () AS share_at_or_below
    FROM lines GROUP BY price
),
medians AS (
    SELECT invoice_no, customer_id, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price
    FROM (SELECT invoice_no, customer_id, list(price ORDER BY price) AS prices FROM lines GROUP BY ALL)
    WHERE invoice_no IS NOT NULL
),
invoice_ranks AS (
    SELECT medians.*, share_at_or_below AS price_rank FROM medians ASOF JOIN distribution ON median_price >= price
),
ranks AS (
    SELECT customer_id, quantile_cont(price_rank, 0.5) AS price_quantile_median,
        quantile_cont(price_rank, 0.75) - quantile_cont(price_rank, 0.25) AS price_quantile_iqr
    FROM invoice_ranks SEMI JOIN visits USING (invoice_no) GROUP BY ALL
)"""

_WITH_CLAUSE = f"WITH {CLEANING_CTES}, {PRICING_CTES}"

PRICE_EDGES = f"""{_WITH_CLAUSE}
SELECT unnest([0, 1, 2, 3, 4]) AS edge_no, unnest([e0, e1, e2, e3, e4]) AS edge FROM edges WHERE e0 IS NOT NULL"""
PRICE_BAND_SHARES = f"{_WITH_CLAUSE} SELECT * FROM bands"
LINE_PRICE_DISTRIBUTION = f"{_WITH_CLAUSE} SELECT * FROM distribution"
INVOICE_PRICE_RANKS = f"{_WITH_CLAUSE} SELECT * FROM invoice_ranks"
PRICE_RANK_FEATURES = f"{_WITH_CLAUSE} SELECT * FROM ranks"

PRODUCT_AFFINITIES = f"""
WITH {CLEANING_CTES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM (SELECT DISTINCT row_seq, product_id FROM lines)
),
shared AS (
    SELECT a.product_id, b.product_id AS partner_id, a.own * b.own AS by_chance, count(*) AS baskets
    FROM members a JOIN members b ON a.row_seq = b.row_seq AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, partner_id))::INT AS rank,
    partner_id, baskets, baskets * (SELECT count(DISTINCT row_seq) FROM lines) / by_chance AS lift
FROM shared QUALIFY rank <= 5"""
