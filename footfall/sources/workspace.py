"""The folder where jobs store their stage outputs, predictions, score files and reports."""

import json
import logging
import threading
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

import footfall
from footfall.runtime import new_scratch_path
from footfall.sources import versions
from footfall.sources.bucketing import Bucketing
from footfall.sources.files import Folder
from footfall.sources.inputs import Table, compute_fingerprint
from footfall.sources.scores import RunStore

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"


class Workspace:
    """Persists stage outputs so that a job can resume where an earlier attempt stopped.

    With ``force``, each stage is rebuilt the first time it is requested. Threads may share a
    workspace: a stage requested by several threads is built only once.
    """

    def __init__(self, spark: SparkSession, path: str, *, force: bool = False) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.runs = RunStore(self.root / "predictions")
        self._force = force
        self._built: set[str] = set()
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def stage(
        self,
        name: str,
        build: Callable[..., DataFrame | tuple[DataFrame, dict[str, Any]]],
        inputs: Sequence[Table],
        *,
        settings: Any = None,
        partition_by: Sequence[str] = (),
        bucketing: Bucketing | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> Table:
        """Call ``build`` on the input DataFrames and store the resulting table under ``name``.

        A stored table is reused if it was fully written, passed validation, and was built from the
        same inputs, settings and library version. ``build`` may also return a metadata dict, which
        is stored as the table's ``notes``.
        """

        def write_version(cache_key: str) -> versions.Version:
            result = build(*[table.frame for table in inputs])
            df, notes = result if isinstance(result, tuple) else (result, {})
            layout = {"partition_by": partition_by, "bucketing": bucketing}
            metadata = {"recipe": cache_key, "notes": notes}
            return versions.write_table(
                df, self.root / name, check=check, **layout, **metadata
            )

        version = self._reuse_or_write(
            name, inputs, [settings, bucketing], write_version
        )
        # Include the data folders in the fingerprint so a rebuild invalidates downstream stages.
        fingerprint = compute_fingerprint(
            version.facts["recipe"], version.facts["parts"]
        )
        return Table(
            version.table, fingerprint, version.facts["notes"], version.bucketing
        )

    def bundle(
        self,
        name: str,
        write_files: Callable[..., None],
        inputs: Sequence[Table],
        *,
        settings: Any = None,
    ) -> Folder:
        """Like ``stage``, for related files. ``write_files`` gets a new folder, then the inputs."""

        def write_version(cache_key: str) -> versions.Version:
            folder = versions.allocate_version_folder(self.root / name)
            write_files(folder, *[table.frame for table in inputs])
            versions.publish(folder, recipe=cache_key, parts=[folder.name])
            return versions.get_current_version(self.root / name)

        self._reuse_or_write(name, inputs, settings, write_version)
        return self.read_bundle(name)

    def read_bundle(self, name: str) -> Folder:
        """Return the folder of the latest bundle published under ``name``."""
        (part,) = versions.get_current_version(self.root / name).facts["parts"]
        return self.root / name / part

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a table under ``name``, replacing the previous version, and read it back."""
        with self._lock(name):
            return versions.write_table(
                df, self.root / name, partition_by=partition_by
            ).table

    def read(self, name: str) -> DataFrame:
        """Read the latest table published under ``name``."""
        return versions.read_table(self.root / name)

    def write_report(self, name: str, report: dict[str, Any]) -> None:
        """Publish a job's report as a single JSON document."""
        with self._lock(f"reports/{name}"):
            folder = versions.allocate_version_folder(self.root / f"reports/{name}")
            folder.write_text(REPORT_FILE, json.dumps(report, indent=2))
            versions.publish(folder)
        summary = {
            key: value
            for key, value in report.items()
            if not isinstance(value, dict | list)
        }
        logger.info("report %s/%s: %s", folder.path, REPORT_FILE, summary)

    def read_report(self, name: str) -> dict[str, Any]:
        return json.loads(self._report_folder(name).read_text(REPORT_FILE))

    def reports(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read several reports into one DataFrame with the fields declared in ``schema``."""
        paths = [f"{self._report_folder(name).path}/{REPORT_FILE}" for name in names]
        return self.spark.read.json(
            paths, schema=schema, multiLine=True, mode="FAILFAST"
        )

    def _reuse_or_write(
        self,
        name: str,
        inputs: Sequence[Table],
        settings: Any,
        write_version: Callable[[str], versions.Version],
    ) -> versions.Version:
        input_fingerprints = [table.fingerprint for table in inputs]
        cache_key = compute_fingerprint(
            footfall.__version__, name, settings, input_fingerprints
        )
        output = self.root / name
        with self._lock(name):
            version = versions.find_latest_version(output, recipe=cache_key)
            if version and (cache_key in self._built or not self._force):
                logger.info("reusing %s", version.folder.path)
                versions.restore_table(version, output)
            else:
                logger.info("building %s", output.path)
                version = write_version(cache_key)
                self._built.add(cache_key)
        return version

    def _report_folder(self, name: str) -> Folder:
        return versions.get_current_version(self.root / f"reports/{name}").folder

    def _lock(self, name: str) -> threading.Lock:
        return self._locks.setdefault(name, threading.Lock())
