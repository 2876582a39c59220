"""Streaming jobs for the raw feed, which contains late, corrected and redelivered sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, zeroifnull

from footfall.functions.clock import SECONDS_PER_DAY, utc_timestamp
from footfall.operators.merging import DELIVERY_ORDER, latest_deliveries
from footfall.runtime import materialize, spread
from footfall.schema import NATURAL_KEY, NOT_SET, SESSION_COLUMNS
from footfall.sources import feed
from footfall.sources.files import Folder
from footfall.sources.sections import Layout
from footfall.streaming.jobs import StreamJob
from footfall.streaming.tables import MicroBatchTable


class SessionIngest(StreamJob):
    """Upserts each session's latest version into a flat table and quarantines invalid deliveries.

    Retries are deduplicated against a ledger of delivery ids. Unlike streaming deduplication, this
    allows large numbers of duplicates to be reduced map-side.
    """

    def __init__(self, folder: Folder, layout: Layout = Layout()) -> None:
        super().__init__(folder)
        self.sessions = MicroBatchTable(
            folder / "sessions", NATURAL_KEY, layout.by_time()
        )
        self.quarantine = MicroBatchTable(folder / "quarantine")
        self.ledger = MicroBatchTable(folder / "ledger", section=layout.by_delivery())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.ledger.matching(batch_df.select("delivery_id"), "delivery_id")
        new_df = batch_df.dropDuplicates(["delivery_id"]).join(
            seen_df, "delivery_id", "left_anti"
        )
        parsed_df = materialize(feed.parse_deliveries(new_df))

        def merge_sessions() -> DataFrame:
            incoming_df = feed.accepted(parsed_df).withColumn("versions", lit(1))
            existing_df = self.sessions.matching(incoming_df, "visit_start_time")
            return latest_deliveries(
                incoming_df.unionByName(existing_df), versions=F.sum("versions")
            )

        self.quarantine.commit(batch_id, lambda: feed.rejected(parsed_df))
        self.sessions.commit(batch_id, merge_sessions)
        # Commit the ledger last so that a retried batch still treats the same deliveries as new.
        self.ledger.commit(batch_id, lambda: parsed_df.select("delivery_id"))

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(
            "delivery_id", "delivered_at", "versions", *SESSION_COLUMNS
        )


class DailyActivity(StreamJob):
    """Maintains traffic and revenue totals per UTC day and channel.

    Each session's current contribution is also stored so that a correction can retract it, even if
    the channel changes. Retries and stale versions leave the contribution unchanged.
    """

    DAY = ("activity_date", "channel_grouping")
    MEASURES = ("sessions", "hits", "revenue_sessions", "revenue")

    def __init__(self, folder: Folder, layout: Layout = Layout()) -> None:
        super().__init__(folder)
        date_partitioning = layout.by_time(
            f"unix_date(activity_date) * {SECONDS_PER_DAY}L"
        )
        self.totals = MicroBatchTable(folder / "totals", self.DAY, date_partitioning)
        self.contributions = MicroBatchTable(
            folder / "contributions", NATURAL_KEY, layout.by_time()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = feed.parse_deliveries(spread(batch_df)).select(
            *NATURAL_KEY,
            *DELIVERY_ORDER,
            "reason",
            utc_timestamp("visit_start_time").cast("date").alias("activity_date"),
            coalesce("channel_grouping", lit(NOT_SET)).alias("channel_grouping"),
            lit(1).alias("sessions"),
            "hits",
            isnotnull("transaction_revenue").cast("int").alias("revenue_sessions"),
            zeroifnull("transaction_revenue").alias("revenue"),
        )
        incoming_df = feed.accepted(materialize(parsed_df))
        existing_df = materialize(
            self.contributions.matching(incoming_df, "visit_start_time")
        )
        latest_df = materialize(latest_deliveries(incoming_df.unionByName(existing_df)))

        def merge_totals() -> DataFrame:
            deltas_df = latest_df.select(*self.DAY, *self.MEASURES).unionByName(
                existing_df.selectExpr(
                    *self.DAY, *[f"-{name} AS {name}" for name in self.MEASURES]
                )
            )
            return (
                deltas_df.unionByName(self.totals.matching(deltas_df, "activity_date"))
                .groupBy(*self.DAY)
                .agg(*[F.sum(name).alias(name) for name in self.MEASURES])
            )

        # Commit the totals first: a retried batch needs the old contributions to recompute them.
        self.totals.commit(batch_id, merge_totals)
        self.contributions.commit(batch_id, lambda: latest_df)

    def result(self) -> DataFrame:
        return self.totals.read().filter("sessions > 0")
