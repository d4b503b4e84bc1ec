"""Typed content parts of a chat turn, and visitors that convert each part type to a column expression."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"
OTHER = "file"

# Schema of a content part. ``type`` determines which of the other fields apply.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_parts(turns: DataFrame, content: str) -> Column:
    """Normalise plain text, or an array of structs with any subset of ``PART_FIELDS``, to an array of full-schema parts."""

    def build_part(fields: dict[str, Column]) -> Column:
        return struct(
            *(
                lit(fields.get(name)).try_cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )

    input_type = turns.select(content).schema[0].dataType
    if not isinstance(input_type, ArrayType):
        return array(build_part({"text": col(content)}))
    parts = transform(
        content,
        lambda x: build_part(
            {name.lower(): x[name] for name in input_type.elementType.names}
        ),
    )
    return coalesce(parts, array())


class PartVisitor(ABC):
    """Visitor with one method per part type. All must return the same data type, as ``visit`` dispatches per row."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``, which is case-insensitive and defaults to text."""
        part_type = lower(coalesce(part["type"], lit(TEXT)))
        return (
            when(part_type == TEXT, self.text(part))
            .when(part_type == IMAGE, self.image(part))
            .when(part_type == AUDIO, self.audio(part))
            .when(part_type == DOCUMENT, self.document(part))
            .otherwise(self.other(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...

    @abstractmethod
    def other(self, part: Column) -> Column: ...


def flat_part(
    kind: str,
    text: Column | str = "",
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build the flattened struct for a visited part. The ``tokens`` count is set only for attachments."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


def _positive_or_default(value: Column, default: float) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default)


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Passes text through and computes how many tokens a model's encoder produces for each attachment.

    Images are downscaled to fit ``max_side`` pixels and use one token per ``patch`` x ``patch`` pixels. Sizes that are
    null, non-positive or at least 2**31 fall back to ``default_side``, ``default_seconds`` or one page. Parts of
    unknown type become a one-token ``file``.
    """

    patch: int = 28
    max_side: int = 1344
    default_side: int = 448
    tokens_per_second: float = 25
    default_seconds: float = 30
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return flat_part(TEXT, coalesce(make_valid_utf8(part["text"]), lit("")))

    def image(self, part: Column) -> Column:
        sides = [
            _positive_or_default(part[side], self.default_side).cast("long")
            for side in ("width", "height")
        ]
        longest = greatest(*sides, lit(self.max_side))
        patch_cols, patch_rows = (
            ceil(side * self.max_side / (longest * self.patch)) for side in sides
        )
        return flat_part(IMAGE, uri=part["uri"], tokens=patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        seconds = _positive_or_default(part["seconds"], self.default_seconds)
        return flat_part(
            AUDIO, uri=part["uri"], tokens=ceil(seconds * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        pages = _positive_or_default(part["pages"], 1).cast("long")
        return flat_part(DOCUMENT, uri=part["uri"], tokens=pages * self.tokens_per_page)

    def other(self, part: Column) -> Column:
        return flat_part(OTHER, uri=part["uri"], tokens=lit(1))
