"""Data quality monitoring for deliveries: volume, null ids, unparseable months and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.months import month_diff, month_key, parse_month
from blotter.sources.store import TableStore
from blotter.streaming.inbox import Inbox

DELIVERY_HEALTH = "delivery_health"

# Each month's rows are due in the following month.
DUE_WITHIN_MONTHS = 1


def delivery_health(df: DataFrame) -> DataFrame:
    """Compute quality counts and maximum lag in months per table and delivery day, for batch or streaming input."""
    return (
        df.withColumn("date_key", parse_month("month_text"))
        .withColumn("lag", month_diff("date_key", month_key("delivered_on")))
        .groupBy("table_name", "delivered_on")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("crime_id")).alias("null_id_rows"),
            count_if(isnull("date_key")).alias("bad_month_rows"),
            count_if(col("lag") > DUE_WITHIN_MONTHS).alias("late_rows"),
            F.max("lag").alias("max_lag"),
        )
    )


def start_delivery_monitor(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Start the ``delivery_health`` query. The output has one row per table and day, so each batch overwrites it."""
    return inbox.start(
        DELIVERY_HEALTH,
        delivery_health(inbox.rows()),
        "complete",
        store,
        lambda transaction, health_df: transaction.replace(DELIVERY_HEALTH, health_df),
    )
