"""Streaming jobs over flattened sessions, which arrive once but may be late or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from footfall.functions.clock import SECONDS_PER_DAY
from footfall.functions.measures import is_train, log_target, total_revenue
from footfall.operators import activity, encoders
from footfall.operators.joins import Lookup
from footfall.operators.reshape import union_by_name
from footfall.operators.timezones import Localizer
from footfall.runtime import materialize
from footfall.schema import SESSION_KEY, TARGET_ENCODED_COLUMNS, VISITOR_KEY
from footfall.sources import versions
from footfall.sources.files import Folder
from footfall.sources.sections import Layout, touched_by
from footfall.streaming.jobs import StreamJob
from footfall.streaming.tables import MicroBatchTable


class VisitorTotals(StreamJob):
    """Maintains per-visitor totals and labels using a streaming aggregation with no state eviction."""

    READS = (
        "session_key",
        *VISITOR_KEY,
        "visit_start_time",
        "hits",
        "pageviews",
        "bounces",
        "transaction_revenue",
    )
    output_mode = "update"

    def __init__(self, folder: Folder, layout: Layout = Layout()) -> None:
        super().__init__(folder)
        self.totals = MicroBatchTable(
            folder / "totals", VISITOR_KEY, layout.by_visitor()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*VISITOR_KEY).agg(
            count("*").alias("sessions"),
            count("bounces").alias("bounces"),
            F.min("visit_start_time").alias("first_start"),
            F.max("visit_start_time").alias("last_start"),
            F.sum("hits").alias("hits_sum"),
            F.max("hits").alias("hits_max"),
            avg("hits").alias("hits_mean"),
            F.sum("pageviews").alias("pageviews_sum"),
            log_target(total_revenue()).alias("target"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when the batch is consumed, so materialize replayed batches too.
        updates_df = materialize(batch_df)
        self.totals.commit(batch_id, lambda: updates_df)

    def result(self) -> DataFrame:
        return self.totals.read()


class PastActivity(StreamJob):
    """Maintains recent-activity and visit-gap features for each session.

    A late-arriving session updates the features of the sessions that follow it. Sessions are
    partitioned by visitor bucket and time period. A small index of each visitor's last visit per
    period determines which partitions a batch must read.
    """

    READS = ("session_key", "visitor_id", "visit_start_time", "hits", "pageviews")

    def __init__(
        self, folder: Folder, layout: Layout = Layout(), days: int = 7
    ) -> None:
        super().__init__(folder)
        self._bucket = layout.by_visitor()
        self._section = f"{self._bucket} || '-' || {layout.by_time()}"
        self.sessions = MicroBatchTable(folder / "sessions", SESSION_KEY, self._section)
        self.last_visits = MicroBatchTable(
            folder / "last_visits", ["visitor_id", "place"], self._bucket
        )
        self._days = days
        count_col, hits_col, pageviews_col, _ = activity.activity_column_names(
            "past", [days]
        )
        self._features = [count_col, hits_col, pageviews_col, "gap_previous"]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_visits = batch_df.groupBy(
            "visitor_id", expr(self._section).alias("place")
        )
        self.sessions.commit(
            batch_id, lambda: self._revisions(batch_df.select(*self.READS))
        )
        self.last_visits.commit(
            batch_id,
            lambda: grouped_visits.agg(F.max("visit_start_time").alias("last")),
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select("session_key", *self._features)

    def _revisions(self, incoming_df: DataFrame) -> DataFrame:
        """Return the rows to upsert: new sessions and stored sessions whose features changed."""
        null_features = {name: lit(None).cast("bigint") for name in self._features}
        dfs = [incoming_df.withColumns({**null_features, "may_change": lit(True)})]
        if self.sessions.exists():
            dfs.append(self._history(incoming_df))
        sessions_df = materialize(union_by_name(dfs))

        features = struct(*self._features)
        return (
            sessions_df.filter("may_change")
            .select(*self.READS, features.alias("before"))
            .join(
                activity.activity_windows(sessions_df, "past", [self._days]),
                "session_key",
            )
            .join(activity.visit_gaps(sessions_df).drop("visitor_id"), "session_key")
            .filter(col("before") != features)
            .select(*self.READS, *self._features)
        )

    def _history(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming visitors' stored sessions since the start of the lookback window.

        Also includes each visitor's last session before the window, which is needed to compute
        the visit gap regardless of its age.
        """
        start = col("visit_start_time")
        since = col("since")
        earliest_df = incoming_df.groupBy("visitor_id").agg(F.min(start).alias("since"))
        lookup = Lookup(earliest_df, ["visitor_id"])
        cutoff = since - self._days * SECONDS_PER_DAY
        partitions_df = (
            lookup.attach(
                self.last_visits.all_versions(touched_by(incoming_df, self._bucket))
            )
            .filter(isnotnull(since))
            .groupBy("visitor_id", when(col("last") > cutoff, col("place")))
            .agg(max_by("place", "last").alias("place"))
        )
        key_if_recent = when(start > cutoff, col("session_key"))
        row = struct(*self.READS, *self._features, (start >= since).alias("may_change"))
        return (
            lookup.attach(
                self.sessions.all_versions(touched_by(partitions_df, "place"))
            )
            .filter(isnotnull(since))
            .groupBy("visitor_id", key_if_recent)
            .agg(max_by(row, struct(start, "_batch_id")).alias("latest"))
            .select("latest.*")
        )


class SessionEnrichmentJob(StreamJob):
    """Appends incoming sessions enriched with local time and target-encoded categories.

    The encodings are fitted on the training rows of ``history_df`` when the job is first created,
    then persisted so that restarts reuse them.
    """

    READS = ("session_key", "visit_start_time", *TARGET_ENCODED_COLUMNS)

    def __init__(
        self, folder: Folder, history_df: DataFrame, place_zones: DataFrame
    ) -> None:
        super().__init__(folder)
        self.sessions = MicroBatchTable(folder / "sessions")
        categories = encoders.single_categories(TARGET_ENCODED_COLUMNS)
        encodings_dir = folder / "encodings"
        if versions.find_latest_version(encodings_dir) is None:
            train_df = history_df.filter(is_train()).withColumn("target", log_target())
            versions.write_table(
                encoders.fit_target_means(train_df, categories), encodings_dir
            )
        self._encoder = encoders.TargetEncoder(
            versions.read_table(encodings_dir), categories
        )
        self._localizer = Localizer(place_zones)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def enrich_batch() -> DataFrame:
            return self._encoder.encode(
                self._localizer.localize(batch_df), keep=["local_time"]
            )

        self.sessions.commit(batch_id, enrich_batch)

    def result(self) -> DataFrame:
        return self.sessions.read()
