"""Named views that analysts and dashboards query with SQL."""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.filesystem import Location


def quote_identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parquet_source_sql(spark: SparkSession, path: str) -> str:
    """Return a SQL table reference to the Parquet files at ``path``, resolved at query time."""
    return f"parquet.{quote_identifier(Location(spark, path).qualified())}"


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return it. The view is pinned to the files that ``df`` reads."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_view(
    spark: SparkSession, name: str, query: str, database: str | None = None
) -> str:
    """Create or replace a view in ``database``, or a temporary view if none is given, and return its full name.

    The view is stored as SQL text, so its files are resolved again on every query.
    """
    full_name = (
        f"{quote_identifier(database)}.{quote_identifier(name)}"
        if database
        else quote_identifier(name)
    )
    spark.sql(
        f"CREATE OR REPLACE {'VIEW' if database else 'TEMPORARY VIEW'} {full_name} AS {query}"
    )
    return full_name
