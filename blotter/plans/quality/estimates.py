"""Low-cost estimates of feed cardinality, overlap and skew that shuffle compact summaries instead of ids."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    lpad,
    map_from_entries,
    pmod,
    struct,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from blotter.functions.months import parse_month
from blotter.operators.reshape import explode_variants, add_group_placeholders
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES, STREET, feed_tables

# Sketches of 2^14 entries have a relative standard error of about 0.8 percent.
_SKETCH_BITS = 14

# Number of hash buckets per feed, used to pre-filter keys before counting them individually.
_BUCKETS = 2**14


def _id_hash() -> Column:
    """Hash non-null ids, because sketches would otherwise skip empty strings."""
    return when(isnotnull("crime_id"), xxhash64("crime_id"))


def approx_distinct_incidents(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Return each feed's exact row count and approximate distinct id count by month, by year and overall (``all``).

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    month = lpad(col("date_key").cast("string"), 6, "0")
    periods = array(coalesce(month, lit("unknown")), substring(month, 1, 4), lit("all"))
    return (
        Feeds(spark, folder, forces)
        .rows()
        .groupBy("table_name", parse_month("month_text").alias("date_key"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_id_hash(), _SKETCH_BITS).alias("ids"),
        )
        .withColumn("period", explode(array_compact(periods)))
        .groupBy("table_name", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
        )
    )


def approx_feed_overlap(
    spark: SparkSession, folder: str, forces: Sequence[str] = DEFAULT_FORCES
) -> DataFrame:
    """Estimate the id union and intersection sizes for each pair of feeds, using one theta sketch per feed."""
    feeds = Feeds(spark, folder, forces)
    tables = sorted(feed_tables(feeds.forces))
    left_sketch = element_at("sketches", col("left_table"))
    right_sketch = element_at("sketches", col("right_table"))
    union_size = theta_sketch_estimate(
        theta_union(left_sketch, right_sketch, _SKETCH_BITS)
    )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection(left_sketch, right_sketch)), union_size
    )
    return (
        add_group_placeholders(
            feeds.rows(), [{"table_name": table} for table in tables]
        )
        .groupBy("table_name")
        .agg(theta_sketch_agg(_id_hash(), _SKETCH_BITS).alias("ids"))
        .agg(
            map_from_entries(collect_list(struct("table_name", "ids"))).alias(
                "sketches"
            )
        )
        .select(
            "sketches",
            explode_variants(
                {"left_table": left, "right_table": right}
                for left, right in combinations(tables, 2)
            ),
        )
        .select(
            "left_table",
            "right_table",
            union_size.alias("union_ids"),
            intersection_size.alias("shared_ids"),
        )
    )


def approx_heavy_keys(
    spark: SparkSession,
    folder: str,
    forces: Sequence[str] = DEFAULT_FORCES,
    min_share: float = 0.005,
) -> DataFrame:
    """Find street feed areas and outcome feed ids that make up at least ``min_share`` of their feed's non-null keys.

    The first pass counts rows per hash bucket. A heavy hitter must fall in a heavy bucket, so the second
    pass counts only the keys in those buckets. This shuffles few keys and produces exact counts.
    """
    keys_df = (
        Feeds(spark, folder, forces)
        .rows()
        .selectExpr(
            "table_name", f"IF(feed = '{STREET}', lsoa_code, crime_id) AS key_value"
        )
        .filter("key_value IS NOT NULL")
        .withColumn("bucket", pmod(xxhash64("key_value"), lit(_BUCKETS)))
    )
    is_heavy = col("count") / col("all_values") >= min_share
    heavy_buckets_df = (
        keys_df.groupBy("table_name", "bucket")
        .count()
        .withColumn("all_values", F.sum("count").over(Window.partitionBy("table_name")))
        .filter(is_heavy)
        .drop("count")
    )
    # Safe to broadcast: at most _BUCKETS narrow rows per feed, regardless of the data.
    return (
        keys_df.join(broadcast(heavy_buckets_df), ["table_name", "bucket"])
        .groupBy("table_name", "key_value", "all_values")
        .count()
        .filter(is_heavy)
        .selectExpr("table_name", "key_value", "count AS estimated_rows")
    )
