"""Atomic, versioned output: each write goes to a new numbered folder and a manifest commits it.

Readers use the highest version that has a manifest. A job that is interrupted or fails validation
therefore leaves the previous version current, and a rerun supersedes it without modifying existing
files. Old versions remain until the storage retention policy removes them. Each output supports
only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from footfall.functions.sql import quoted
from footfall.sources.bucketing import Bucketing
from footfall.sources.files import Folder

MANIFEST = "_manifest.json"
VERSION_NAME = re.compile(r"v\d{8}")


class DataValidationError(RuntimeError):
    """Written data failed validation and was not published."""


@dataclass(frozen=True)
class Version:
    """A completed write: its folder and its manifest metadata (``facts``)."""

    folder: Folder
    facts: dict[str, Any]

    @property
    def bucketing(self) -> Bucketing | None:
        return (
            Bucketing(*self.facts["bucketing"]) if "bucketing" in self.facts else None
        )

    @cached_property
    def table(self) -> DataFrame:
        """The version's table, read from the folders that its manifest lists as ``parts``."""
        schema = StructType.fromJson(self.facts["schema"])
        paths = [f"{self.folder.parent_path}/{part}" for part in self.facts["parts"]]
        if self.bucketing:
            return self.bucketing.read(schema, Folder(self.folder.spark, *paths))
        df = self.folder.spark.read.schema(schema).parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names))


def allocate_version_folder(output: Folder) -> Folder:
    """Return the next version folder, numbered after all committed and abandoned versions."""
    max_version = max(
        (int(name[1:]) for name in _list_version_names(output)), default=0
    )
    return output / f"v{max_version + 1:08d}"


def publish(folder: Folder, **facts: Any) -> None:
    """Commit a version by writing its manifest."""
    folder.write_text(MANIFEST, json.dumps(facts))


def find_latest_version(output: Folder, **filters: Any) -> Version | None:
    """Return the latest committed version whose metadata matches ``filters``, or None."""
    for name in reversed(_list_version_names(output)):
        folder = output / name
        if (manifest := folder.read_text(MANIFEST)) is not None:
            metadata = json.loads(manifest)
            if all(metadata.get(key) == value for key, value in filters.items()):
                return Version(folder, metadata)
    return None


def get_current_version(output: Folder) -> Version:
    """Return the current version, or raise ``FileNotFoundError`` if none has been published."""
    version = find_latest_version(output)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {output.path}")
    return version


def write_table(
    df: DataFrame,
    output: Folder,
    *,
    partition_by: Sequence[str] = (),
    bucketing: Bucketing | None = None,
    check: Callable[[DataFrame], None] | None = None,
    **facts: Any,
) -> Version:
    """Write a Parquet table, validate the written data with ``check``, and publish it."""
    folder = allocate_version_folder(output)
    facts["schema"] = df.schema.jsonValue()
    facts["parts"] = [folder.name]
    if bucketing:
        facts["bucketing"] = bucketing
        bucketing.write(df, folder)
    else:
        df.write.partitionBy(*partition_by).parquet(folder.path)
    version = Version(folder, facts)
    if check:
        check(version.table)
    publish(folder, **facts)
    return version


def restore_table(version: Version, output: Folder) -> None:
    """Restore a table to the given version, unless that version is already current."""
    if get_current_version(output).facts != version.facts:
        publish(allocate_version_folder(output), **version.facts)


def read_table(output: Folder) -> DataFrame:
    """Read the current version of a table."""
    return get_current_version(output).table


def make_unique_key_check(
    key: Sequence[str], expected_count: int
) -> Callable[[DataFrame], None]:
    """Build a check that a table has exactly ``expected_count`` rows, each with a unique key."""

    def check(df: DataFrame) -> None:
        row_count, key_count = df.select(count("*"), count_distinct(*key)).first()
        if not row_count == key_count == expected_count:
            raise DataValidationError(
                f"expected one row for each of {expected_count} values of {', '.join(key)}, "
                f"found {row_count} rows with {key_count} values"
            )

    return check


def _list_version_names(output: Folder) -> list[str]:
    return [name for name in output.names() if VERSION_NAME.fullmatch(name)]
