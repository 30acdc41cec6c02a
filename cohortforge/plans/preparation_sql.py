"""Reference DuckDB SQL for the preparation jobs. Tests compare each job's output with its query."""

from cohortforge.operators.preparation import SPREAD_FEATURES
from cohortforge.plans.deliveries_sql import (
    LOADED_CUSTOMERS,
    LOADED_PRODUCTS,
    LOADED_SALES,
)
from cohortforge.plans.features_sql import FEATURE_CTES, build_feature_ctes

_SPEND_CTES = """
spend AS (SELECT customer_id, frequency::BIGINT AS frequency, monetary, avg_ticket FROM wide),
verdicts AS (
    SELECT customer_id, frequency, monetary, quantile_cont(monetary, 0.1) OVER () AS threshold,
        frequency < 2 AS too_rare, monetary < threshold - 1e-9 AS too_small, NOT (too_rare OR too_small) AS kept
    FROM spend
),
kept_features AS (SELECT * FROM features WHERE customer_id IN (SELECT customer_id FROM verdicts WHERE kept))"""


def build_smoothing_ctes(
    source: str, cap_features: list[str], cap_quantile: float, log_features: list[str]
) -> str:
    """Build the CTEs for ``caps`` and ``smoothed``, the capped and log-transformed features in long format."""
    return f"""
caps AS (
    SELECT feature, quantile_cont(value, {cap_quantile}) AS cap FROM {source} WHERE feature IN {cap_features} GROUP BY ALL
),
smoothed AS (
    SELECT customer_id, feature, position,
        if(feature IN {[*SPREAD_FEATURES, *log_features]}, ln(1 + greatest(least(value, cap), 0)), least(value, cap)) AS value
    FROM {source} LEFT JOIN caps USING (feature)
)"""


DEFAULT_SMOOTHING_CTES = build_smoothing_ctes("features", ["monetary"], 0.995, [])
DEFAULT_INPUT_CTES = f"{FEATURE_CTES}, {DEFAULT_SMOOTHING_CTES}"

_SPEND_COLUMNS = ["monetary", "avg_ticket"]
_FILTERED_INPUT_CTES = f"{FEATURE_CTES}, {_SPEND_CTES}, {build_smoothing_ctes('kept_features', _SPEND_COLUMNS, 0.985, _SPEND_COLUMNS)}"

_CORRELATIONS_CTE = """
correlations AS (
    SELECT t.feature AS target, f.feature, corr(f.value, t.value) AS r,
        (row_number() OVER (PARTITION BY target ORDER BY round(abs(r), 9) DESC, f.position))::INT AS rank,
        rank <= 6 AS selected
    FROM smoothed f JOIN smoothed t USING (customer_id)
    WHERE t.feature IN ('monetary_recent_ratio', 'recent_90d_monetary')
        AND (f.feature = 'topcat_other' OR f.feature[:7] NOT IN ('gender_', 'topcat_'))
    GROUP BY t.feature, f.feature, f.position HAVING stddev_pop(f.value) > 1e-8 AND stddev_pop(t.value) > 1e-8
)"""

CUSTOMER_FILTER_FLAGS = f"WITH {FEATURE_CTES}, {_SPEND_CTES} SELECT * FROM verdicts"

CAPPED_SPEND = f"""
WITH {FEATURE_CTES}, {_SPEND_CTES}
SELECT customer_id, monetary, avg_ticket, least(monetary, quantile_cont(monetary, 0.995) OVER ()) AS monetary_capped,
    ln(1 + greatest(least(monetary, quantile_cont(monetary, 0.985) OVER ()), 0)) AS monetary_log,
    ln(1 + greatest(least(avg_ticket, quantile_cont(avg_ticket, 0.985) OVER ()), 0)) AS avg_ticket_log
FROM spend"""

DEFAULT_FEATURES = (
    f"WITH {DEFAULT_INPUT_CTES} SELECT customer_id, feature, value FROM smoothed"
)

_DEDUPLICATED_PROFILES = """
    SELECT customer_id, first(gender ORDER BY listing) AS gender, first(age ORDER BY listing) AS age
    FROM lines GROUP BY ALL"""

DELIVERED_FEATURES = f"""
WITH invoices AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_seq, NULL AS received_at, *
    FROM ({LOADED_SALES}) WHERE status = 'ok'
),
shoppers AS (
    SELECT customer_id, gender, age, payment_method, (file_name, line_no) AS listing FROM ({LOADED_CUSTOMERS})
),
products AS (SELECT product_id, category, price FROM ({LOADED_PRODUCTS})),
{build_feature_ctes(_DEDUPLICATED_PROFILES)}, {DEFAULT_SMOOTHING_CTES}
SELECT customer_id, feature, value FROM smoothed"""

LOG_SMOOTHED_FEATURES = (
    f"WITH {_FILTERED_INPUT_CTES} SELECT customer_id, feature, value FROM smoothed"
)

_LOG_SPEND_ARGS = (["monetary"], 0.985, ["monetary"])
LOG_SPEND_FEATURES = f"WITH {FEATURE_CTES}, {build_smoothing_ctes('features', *_LOG_SPEND_ARGS)} SELECT * FROM smoothed"
KEPT_LOG_SPEND_FEATURES = f"WITH {FEATURE_CTES}, {_SPEND_CTES}, {build_smoothing_ctes('kept_features', *_LOG_SPEND_ARGS)} SELECT * FROM smoothed"

TARGET_CORRELATIONS = (
    f"WITH {DEFAULT_INPUT_CTES}, {_CORRELATIONS_CTE} SELECT * FROM correlations"
)

WEIGHTED_FEATURES = f"""
WITH {FEATURE_CTES}, {build_smoothing_ctes("features", ["monetary"], 0.985, ["monetary"])}, {_CORRELATIONS_CTE},
boosted AS (SELECT feature, 1.3::DOUBLE AS boost FROM correlations WHERE selected AND target = 'monetary_recent_ratio')
SELECT customer_id, feature, coalesce(boost, 1) AS multiplier, value * coalesce(boost, 1) AS value
FROM smoothed LEFT JOIN boosted USING (feature)"""

STANDARD_SCALED_FEATURES = f"""
WITH {DEFAULT_INPUT_CTES}
SELECT customer_id, feature, value,
    coalesce((value - avg(value) OVER everyone) / nullif(stddev_pop(value) OVER everyone, 0), 0) AS scaled
FROM smoothed WINDOW everyone AS (PARTITION BY feature)"""

ROBUST_SCALED_FEATURES = f"""
WITH {DEFAULT_INPUT_CTES},
quartiles AS (SELECT feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM smoothed GROUP BY ALL)
SELECT customer_id, feature, q[2] AS center, if(q[3] - q[1] < 1e-12, 1, q[3] - q[1]) AS scale,
    (value - center) / scale AS scaled
FROM smoothed JOIN quartiles USING (feature)"""

FEATURE_CONFIG = f"""
WITH {_FILTERED_INPUT_CTES}
SELECT feature, position, avg(value) AS scaler_center,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scaler_scale,
    (SELECT max(invoice_date) FROM clean) AS reference_date, count(*) AS kept_customers,
    (SELECT count(*) FROM verdicts WHERE NOT kept) AS filtered_out_count,
    (SELECT cap FROM caps WHERE feature = 'monetary') AS monetary_cap,
    (SELECT cap FROM caps WHERE feature = 'avg_ticket') AS avg_ticket_cap
FROM smoothed GROUP BY feature, position"""
