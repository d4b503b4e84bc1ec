"""Line-by-line parsing of raw CSV text into street records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)

STREET_FIELDS = (
    "crime_id",
    "crime_month",
    "lsoa_code",
    "crime_type",
    "last_outcome",
    "context_note",
)
WELL_FORMED, MALFORMED = "ok", "malformed"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching at linear time and constant stack space regardless of note length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(STREET_FIELDS) - 1}}}\z"
)
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_street_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest, adding a ``status`` column and the six street fields.

    Spark's built-in CSV parser silently repairs stray and unclosed quotes, which would let corrupt
    records into the warehouse. This parser marks such lines as malformed and sets all their fields to null.
    """
    text = col("line_text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    fields = regexp_extract_all(concat("record", lit(",")), lit(_NEXT_FIELD_PATTERN), 1)
    return (
        lines_df.filter("line_no != 1")
        .withColumn("record", record)
        .withColumn("fields", when(col("record").rlike(_RECORD_PATTERN), fields))
        .withColumn("status", when(isnull("fields"), MALFORMED).otherwise(WELL_FORMED))
        .withColumns(
            {
                name: _unquote(get("fields", index))
                for index, name in enumerate(STREET_FIELDS)
            }
        )
        .drop("record", "fields")
    )
