"""Point-in-time RFM snapshots of customers at past month ends."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from cohortforge.session import create_local_df

SNAPSHOT_SCHEMA = (
    "snapshot_date date, customer_id string, recency_days int, frequency bigint, monetary double, "
    "recent_90d_monetary double"
)


def month_ends(latest_date: date | None, num_months: int) -> list[date]:
    """Return the last ``num_months`` month-end dates through the month of ``latest_date``, in ascending order."""
    if latest_date is None:
        return []
    last_month = latest_date.year * 12 + latest_date.month - 1
    years_and_months = (
        divmod(month, 12)
        for month in range(last_month - num_months + 1, last_month + 1)
    )
    return [
        date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in years_and_months
    ]


def rfm_snapshots(
    baskets: DataFrame, snapshot_dates: Sequence[date], recent_days: int
) -> DataFrame:
    """Return one RFM row per snapshot date and customer with a counted invoice on or before that date.

    All snapshots are computed as conditional aggregates in a single pass, which avoids duplicating invoices per
    snapshot or joining them to a calendar table.
    """
    if not snapshot_dates:
        return create_local_df(baskets.sparkSession, [], SNAPSHOT_SCHEMA)

    def build_snapshot_sql(snapshot_date: date) -> str:
        age = f"datediff(DATE'{snapshot_date}', invoice_date)"
        return f"""struct(
            DATE'{snapshot_date}' AS snapshot_date,
            customer_id,
            min({age}) FILTER (WHERE {age} >= 0) AS recency_days,
            count_if({age} >= 0) AS frequency,
            sum(invoice_amount) FILTER (WHERE {age} >= 0) AS monetary,
            sum(IF({age} BETWEEN 0 AND {recent_days}, invoice_amount, 0D)) AS recent_90d_monetary)"""

    history_expr = expr(
        f"array({', '.join(map(build_snapshot_sql, snapshot_dates))}) AS history"
    )
    history_df = baskets.where("counted").groupBy("customer_id").agg(history_expr)
    return history_df.select(inline("history")).where("frequency > 0")
