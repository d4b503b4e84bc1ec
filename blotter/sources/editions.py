"""Versioned exports at stable paths, for consumers that do not read the table store's commits.

Each edition is written to its own numbered folder under ``editions/`` and sealed with a manifest of its table sizes.
Publishing renames the latest sealed folder to ``exports``, so all its tables appear together. The previous edition
is moved back to its own folder; none is deleted. Publishing depends only on these files, so rerunning it completes
a publish that was interrupted at any point, and replaces a damaged or retracted edition.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.filesystem import Location
from blotter.sources.store import READ_OPTIONS, WRITE_OPTIONS

_CURRENT, _ALL = "exports", "editions"
_NAME_FILE = "_EDITION"
_SEAL_FILE = "_SEALED"
_RETRACTION_FILE = "_RETRACTED"
_LAYOUT_FILE = "_LAYOUT"

COMPLETE = "complete"
UNFINISHED = "unfinished"
DAMAGED = "damaged"
RETRACTED = "retracted"


def export_path(folder: str, name: str) -> str:
    """Return the path of an export in the currently published edition."""
    return f"{str(folder).rstrip('/')}/{_CURRENT}/{name}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export by path. A hidden metadata file supplies the schema, since CSV does not store types."""
    layout = json.loads((Location(spark, path) / _LAYOUT_FILE).read_text())
    return spark.read.load(
        path, layout["format"], layout["schema"], **READ_OPTIONS[layout["format"]]
    )


def write_export(
    edition: Location, name: str, table: DataFrame, file_format: str
) -> None:
    """Write one table to an unpublished edition."""
    table.write.options(**WRITE_OPTIONS[file_format]).save(
        (edition / name).path, file_format
    )
    (edition / name).create_file(
        _LAYOUT_FILE,
        json.dumps({"format": file_format, "schema": table.schema.toDDL()}),
    )


def _parse_edition_number(name: str) -> int:
    digits, separator, _ = name.partition("-")
    return int(digits) if separator and digits.isdecimal() else 0


def _get_table_sizes(edition: Location) -> dict[str, int]:
    return {
        name: (edition / name).total_bytes()
        for name in edition.children()
        if not name.startswith(("_", "."))
    }


def _get_edition_state(edition: Location) -> str:
    manifest = edition / _SEAL_FILE
    if (edition / _RETRACTION_FILE).exists():
        return RETRACTED
    if not manifest.exists():
        return UNFINISHED
    return (
        COMPLETE
        if json.loads(manifest.read_text()) == _get_table_sizes(edition)
        else DAMAGED
    )


class EditionStore:
    """Manages the editions in a publishing folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._address = Location(spark, folder) / _CURRENT
        self._shelf = Location(spark, folder) / _ALL

    def published(self) -> str | None:
        """Return the name of the published edition, or ``None`` if there is none."""
        if not self._address.exists():
            return None
        if not (self._address / _NAME_FILE).exists():
            raise FileExistsError(
                f"{self._address.path} holds something other than an edition."
            )
        return (self._address / _NAME_FILE).read_text()

    def states(self) -> dict[str, str]:
        """Map each edition name to its state: complete, unfinished, damaged or retracted."""
        folders = {
            name: self._shelf / name
            for name in self._shelf.children()
            if _parse_edition_number(name)
        }
        if name := self.published():
            folders[name] = self._address
        return {name: _get_edition_state(folder) for name, folder in folders.items()}

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a new edition folder, and seal it with a manifest if the block exits without an error."""
        number = (
            max(
                map(
                    _parse_edition_number,
                    [self.published() or "", *self._shelf.children()],
                )
            )
            + 1
        )
        name = f"{number:06d}-{uuid4().hex}"
        edition = self._shelf / name
        edition.create_file(_NAME_FILE, name)
        yield edition
        edition.create_file(_SEAL_FILE, json.dumps(_get_table_sizes(edition)))

    def unpublish(self) -> None:
        """Move the published edition back to its own folder, leaving nothing at the export path."""
        if name := self.published():
            self._address.move_to(self._shelf / name)

    def retract(self, reason: str) -> None:
        """Permanently retract the published edition and replace it with the latest remaining complete one."""
        if not (self.published() and self._newest_complete()):
            raise LookupError(
                f"{self._shelf.path} holds no complete edition to go back to."
            )
        if _get_edition_state(self._address) != RETRACTED:
            self._address.create_file(_RETRACTION_FILE, reason)
        self.publish()

    def publish(self) -> None:
        """Move the latest complete edition to the export path, unless it is already published.

        The path is briefly missing between the two renames, but never contains a mix of editions.
        """
        previous = self.published()
        if latest := self._newest_complete(
            _parse_edition_number(previous)
            if previous and _get_edition_state(self._address) == COMPLETE
            else 0
        ):
            self.unpublish()
            try:
                (self._shelf / latest).move_to(self._address)
            except BaseException:
                if previous:
                    (self._shelf / previous).move_to(self._address)
                raise

    def _newest_complete(self, after: int = 0) -> str | None:
        candidates = sorted(
            (
                name
                for name in self._shelf.children()
                if _parse_edition_number(name) > after
            ),
            key=_parse_edition_number,
            reverse=True,
        )
        return next(
            (
                name
                for name in candidates
                if _get_edition_state(self._shelf / name) == COMPLETE
            ),
            None,
        )
