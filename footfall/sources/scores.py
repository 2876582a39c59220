"""Export visitor scores as CSV, and store them per run for comparison and blending."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from footfall.functions.measures import is_test
from footfall.operators.reshape import union_by_name
from footfall.runtime import map_concurrently, create_local_df
from footfall.schema import VISITOR_KEY
from footfall.sources import versions
from footfall.sources.files import Folder

# The score file header that downstream consumers expect.
SCORE_HEADER = ("fullVisitorId", "PredictedLogRevenue")
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_score_file(
    scores_df: DataFrame, sessions_df: DataFrame, output: Folder
) -> DataFrame:
    """Publish the test visitors' ``pred_log`` as CSV, and read it back.

    The output replaces the previous version only if it contains every test visitor in
    ``sessions_df`` exactly once. It is written as part files, each with a header.
    """
    folder = versions.allocate_version_folder(output)
    export_df = (
        scores_df.filter(is_test()).select("visitor_id", "pred_log").toDF(*SCORE_HEADER)
    )
    export_df.write.csv(folder.path, **CSV_OPTIONS)
    written_df = _read_scores(folder)

    expected_df = sessions_df.filter(is_test()).select(
        "visitor_id", lit(True).alias("is_expected")
    )
    invalid_count = (
        union_by_name([written_df, expected_df])
        .groupBy("visitor_id")
        .agg(
            count("predicted_log_revenue").alias("lines"),
            count("is_expected").alias("sessions"),
        )
        .filter("lines != 1 OR sessions = 0")
        .count()
    )
    if invalid_count:
        raise versions.DataValidationError(
            f"{invalid_count} visitors are missing, repeated or unknown in {folder.path}"
        )
    versions.publish(folder)
    return written_df


def read_score_file(output: Folder) -> DataFrame:
    """Read the current score file, with visitor ids as strings."""
    return _read_scores(versions.get_current_version(output).folder)


def _read_scores(folder: Folder) -> DataFrame:
    schema = f"{SCORE_HEADER[0]} STRING, {SCORE_HEADER[1]} DOUBLE"
    df = folder.spark.read.csv(folder.path, schema=schema, **CSV_OPTIONS)
    # The CSV reader parses an empty id as null, but ids are never null.
    return df.toDF("visitor_id", "predicted_log_revenue").fillna("", ["visitor_id"])


class RunStore:
    """Stores visitor predictions in one folder per run."""

    SCHEMA = "split STRING, visitor_id STRING, run_name STRING, saved_score DOUBLE"

    def __init__(self, root: Folder) -> None:
        self._root = root

    def save(
        self,
        run_name: str,
        predictions_df: DataFrame,
        score_column: str = "saved_score",
    ) -> None:
        """Save or overwrite one run, dropping duplicate rows. Other runs are unaffected."""
        run_df = predictions_df.select(
            *VISITOR_KEY,
            lit(run_name).alias("run_name"),
            col(score_column).alias("saved_score"),
        )
        versions.write_table(run_df.distinct(), self._folder(run_name))

    def save_all(self, runs_df: DataFrame) -> None:
        """Save or overwrite one run for each distinct ``run_name`` in ``runs_df``."""
        run_names = [
            row.run_name for row in runs_df.select("run_name").distinct().collect()
        ]
        map_concurrently(
            self._root.spark,
            lambda name: self.save(name, runs_df.filter(col("run_name") == name)),
            run_names,
        )

    def read(self, run_names: Sequence[str]) -> DataFrame:
        """Read the predictions of the given runs, skipping runs that were never saved."""
        latest_versions = [
            versions.find_latest_version(self._folder(name)) for name in run_names
        ]
        empty_df = create_local_df(self._root.spark, [], self.SCHEMA)
        return union_by_name(
            [empty_df, *[version.table for version in latest_versions if version]]
        )

    def _folder(self, run_name: str) -> Folder:
        return self._root / f"run-{quote(run_name, safe='')}"
