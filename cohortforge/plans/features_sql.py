"""Reference DuckDB SQL for the feature jobs. Tests compare each job's output with its query."""

from cohortforge.operators.features import LEADING_FEATURES
from cohortforge.plans.cleaning_sql import CLEANING_CTES
from cohortforge.plans.pricing_sql import PRICING_CTES

RFM_CTES = """
aged AS (SELECT *, ((SELECT max(invoice_date) FROM clean) - invoice_date)::INT AS days_ago FROM visits),
rfm AS (
    SELECT customer_id, min(days_ago) AS recency_days, max(days_ago) AS tenure_days, count(*) AS frequency,
        sum(invoice_amount) AS monetary
    FROM aged GROUP BY ALL
)"""

_FEATURE_GROUP_CTES = """
sizes AS (
    SELECT customer_id, avg(invoice_amount) AS avg_ticket,
        coalesce(stddev_samp(invoice_amount), 0) AS invoice_amount_std, invoice_amount_std AS avg_ticket_std,
        avg(item_count) AS avg_items, coalesce(stddev_samp(item_count), 0) AS avg_items_std
    FROM visits GROUP BY customer_id
),
gaps AS (
    SELECT customer_id, coalesce(avg(gap), 0) AS mean_gap_days, coalesce(stddev_pop(gap), 0) AS std_gap_days,
        std_gap_days / (mean_gap_days + 1e-9) AS cv_gap
    FROM (
        SELECT customer_id,
            invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap
        FROM (SELECT DISTINCT customer_id, invoice_date FROM visits)
    ) GROUP BY customer_id
),
recent AS (
    SELECT customer_id, sum(if(days_ago <= 90, invoice_amount, 0)) AS recent_90d_monetary,
        recent_90d_monetary / (sum(invoice_amount) + 1e-9) AS monetary_recent_ratio,
        count(*) FILTER (days_ago <= 90) / (count(*) + 1e-9) AS freq_recent_ratio
    FROM aged GROUP BY customer_id
),
malls AS (
    SELECT customer_id,
        coalesce(avg((mall = 'MK')::INT), 0) AS mk_share, coalesce(avg((mall = 'TKO')::INT), 0) AS tko_share,
        coalesce(avg((mall = 'ST')::INT), 0) AS st_share, coalesce(avg((mall = 'CYB')::INT), 0) AS cyb_share
    FROM (SELECT *, if(shopping_mall IN ('MK', 'TKO', 'ST', 'CYB'), shopping_mall, NULL) AS mall FROM visits)
    GROUP BY ALL
),
listed(name, place) AS (VALUES ('Electronics', 1), ('Clothing', 2), ('Groceries', 3), ('Books', 4), ('Toys', 5)),
category_shares AS (
    SELECT customer_id, name, place,
        coalesce(avg((category = name)::INT) FILTER (category IN (SELECT name FROM listed)), 0) AS share
    FROM lines, listed GROUP BY ALL
),
categories AS (
    SELECT customer_id, sum(share) FILTER (name IN ('Electronics', 'Toys')) AS durable_share,
        sum(share) FILTER (name IN ('Groceries', 'Books')) AS fmcg_share,
        sum(share) FILTER (name = 'Clothing') AS clothing_share,
        first(name ORDER BY share DESC, place) AS top_category, max(share) AS top_category_share,
        sum(CASE WHEN share > 0 THEN -share * ln(share) ELSE 0 END) AS category_entropy
    FROM category_shares GROUP BY ALL
),
common AS (
    SELECT top_category AS name FROM categories GROUP BY ALL ORDER BY count(*) DESC, min(customer_id) LIMIT 3
),
favourites AS (
    SELECT customer_id, 'topcat_' || name AS feature, (top_category = name)::DOUBLE AS value FROM categories, common
    UNION ALL
    SELECT customer_id, 'topcat_other', (top_category NOT IN (SELECT name FROM common))::DOUBLE FROM categories
),
payments AS (
    SELECT customer_id, coalesce(avg((method = 'Cash')::INT), 0) AS pay_cash_share,
        coalesce(avg((method = 'Credit Card')::INT), 0) AS pay_credit_share, 1 - pay_cash_share AS noncash_share
    FROM (
        SELECT *, if(payment_method IN ('Mobile Payment', 'Credit Card', 'Cash'), payment_method, NULL) AS method
        FROM lines
    ) GROUP BY customer_id
),
demographics AS (
    SELECT customer_id, 'age' AS feature, age::DOUBLE AS value FROM buyers
    UNION ALL
    SELECT customer_id, 'gender_' || flag, (gender = flag)::DOUBLE
    FROM buyers, (SELECT DISTINCT gender AS flag FROM buyers)
)"""

# Output feature order. The "topcat_" and "gender_" prefixes are placeholders for their one-hot columns.
_FEATURE_ORDER = [
    *LEADING_FEATURES,
    *(
        "MK",
        "TKO",
        "ST",
        "CYB",
        "topcat_",
        "topcat_other",
        "price_quantile_median",
        "price_quantile_iqr",
        "gender_",
    ),
    *(f"price_bin_{band}" for band in range(4)),
]

_ASSEMBLY_CTES = f"""
wide AS (
    SELECT customer_id, coalesce(COLUMNS(* EXCLUDE (customer_id, top_category)), 0)::DOUBLE
    FROM categories JOIN payments USING (customer_id) JOIN bands USING (customer_id)
    LEFT JOIN rfm USING (customer_id) LEFT JOIN sizes USING (customer_id) LEFT JOIN gaps USING (customer_id)
    LEFT JOIN recent USING (customer_id) LEFT JOIN ranks USING (customer_id)
    LEFT JOIN malls m(customer_id, MK, TKO, ST, CYB) USING (customer_id)
),
features AS (
    SELECT customer_id, feature, (dense_rank() OVER (ORDER BY place, feature))::INT - 1 AS position, value
    FROM (
        SELECT *, coalesce(list_position({_FEATURE_ORDER}, feature), list_position({_FEATURE_ORDER}, feature[:7])) AS place
        FROM (
            SELECT * FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE value)
            UNION ALL SELECT * FROM favourites UNION ALL SELECT * FROM demographics
        )
    )
)"""


def build_feature_ctes(
    buyers_sql: str = "SELECT DISTINCT customer_id, gender, age FROM lines",
) -> str:
    """Build the CTEs from the raw tables to ``features``. ``buyers_sql`` selects each customer's gender and age."""
    return f"{CLEANING_CTES}, buyers AS ({buyers_sql}), {PRICING_CTES}, {RFM_CTES}, {_FEATURE_GROUP_CTES}, {_ASSEMBLY_CTES}"


FEATURE_CTES = build_feature_ctes()

RFM_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM rfm"
BASKET_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM sizes"
PURCHASE_GAP_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM gaps"
RECENT_ACTIVITY_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM recent"
MALL_SHARES = f"WITH {FEATURE_CTES} SELECT * FROM malls"
CATEGORY_PREFERENCES = f"WITH {FEATURE_CTES} SELECT * FROM categories"
TOP_CATEGORY_FLAGS = f"WITH {FEATURE_CTES} SELECT * FROM favourites"
PAYMENT_SHARES = f"WITH {FEATURE_CTES} SELECT * FROM payments"
DEMOGRAPHIC_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM demographics"
CUSTOMER_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM features"

SEASONALITY_FEATURES = f"""
WITH {CLEANING_CTES}
SELECT customer_id, 'month_' || m AS feature, avg((month(invoice_date) = m)::INT) AS value
FROM visits, range(1, 13) months(m) GROUP BY ALL
UNION ALL
SELECT customer_id, 'weekday_' || d, avg((isodow(invoice_date) = d)::INT) FROM visits, range(1, 8) days(d) GROUP BY ALL
UNION ALL
SELECT customer_id, 'weekend', avg((isodow(invoice_date) >= 6)::INT) FROM visits GROUP BY ALL"""

MONTHLY_RFM_SNAPSHOTS = f"""
WITH {CLEANING_CTES},
month_ends AS (
    SELECT last_day((SELECT max(invoice_date) FROM clean) - to_months(back::INT)) AS snapshot_date
    FROM range(12) months(back)
)
SELECT snapshot_date, customer_id, (snapshot_date - max(invoice_date))::INT AS recency_days, count(*) AS frequency,
    sum(invoice_amount) AS monetary,
    sum(if(snapshot_date - invoice_date <= 90, invoice_amount, 0)) AS recent_90d_monetary
FROM visits JOIN month_ends ON invoice_date <= snapshot_date GROUP BY snapshot_date, customer_id"""
