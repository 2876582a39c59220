"""Key profiling: cardinality, duplicate keys and overlap between splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, lit

from footfall.functions.clock import clock_delta
from footfall.functions.text import composite_key
from footfall.operators.ordering import top_k_per_group
from footfall.operators.reshape import unpivot_levels
from footfall.operators.session_stats import add_duplicate_count
from footfall.profiling.categories import count_values_by_split
from footfall.runtime import spread
from footfall.schema import NATURAL_KEY

ID_COLUMNS = ("visitor_id", "session_id")


def build_cardinality_report(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the exact number of distinct non-null values per split and column."""
    return (
        unpivot_levels(
            spread(sessions.select("split", *columns)),
            columns,
            ["split"],
            keep_nulls=True,
        )
        .groupBy("split", "column_name", "level")
        .count()
        .groupBy("split", "column_name")
        .agg(F.sum("count").alias("sessions"), count("level").alias("distinct_values"))
        .withColumn("distinct_ratio", col("distinct_values") / col("sessions"))
    )


def build_duplicate_key_report(
    sessions: DataFrame, keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Count duplicate keys, and their rows and orders, per split and key column."""
    key_counts = (
        unpivot_levels(sessions, keys, ["split", "transaction_revenue"])
        .groupBy("split", col("column_name").alias("key_name"), "level")
        .agg(count("*").alias("rows"), count("transaction_revenue").alias("orders"))
    )
    is_duplicate = (col("rows") > 1).cast("int")
    return key_counts.groupBy("split", "key_name").agg(
        count("*").alias("distinct_keys"),
        F.sum(is_duplicate).alias("repeated_keys"),
        avg(is_duplicate).alias("repeated_share"),
        F.sum(is_duplicate * col("rows")).alias("repeated_rows"),
        F.sum(is_duplicate * col("orders")).alias("revenue_rows"),
        F.max("rows").alias("max_rows"),
    )


def session_key_audit(sessions: DataFrame) -> DataFrame:
    """Find sessions with a malformed ID, a duplicate natural key or mismatched timestamps."""
    return (
        add_duplicate_count(sessions, NATURAL_KEY)
        .select(
            "session_key",
            composite_key(*NATURAL_KEY).alias("composite_key"),
            (col("session_id") != composite_key("visitor_id", "visit_id")).alias(
                "id_mismatch"
            ),
            "copies",
            clock_delta().alias("clock_delta"),
        )
        .filter("id_mismatch OR copies > 1 OR clock_delta != 0")
    )


def find_split_key_overlap(
    sessions: DataFrame, keys: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Find keys present in both splits, with their row count in each."""
    return (
        count_values_by_split(sessions, keys)
        .filter("in_both")
        .drop("in_both")
        .withColumnsRenamed({"column_name": "key_name", "level": "key_value"})
    )


def build_top_activity_lists(
    sessions: DataFrame,
    num_visitors: int = 10,
    num_domains: int = 5,
    num_clock_deltas: int = 5,
) -> DataFrame:
    """List the most active visitors, most frequent domains and largest clock deltas per split."""

    def rank_top_k(
        list_name: str, entries: DataFrame, tiebreaker: str, k: int
    ) -> DataFrame:
        ranked = top_k_per_group(
            entries, ["split"], [desc("amount"), tiebreaker], k, "rank_no"
        )
        return ranked.select(
            "split", lit(list_name).alias("list_name"), "rank_no", "entry", "amount"
        )

    def count_sessions_by(column: str) -> DataFrame:
        return (
            sessions.filter(isnotnull(column))
            .groupBy("split", col(column).alias("entry"))
            .agg(count("*").alias("amount"))
        )

    clock_deltas = sessions.withColumns(
        {"entry": col("session_id"), "amount": clock_delta()}
    )
    return (
        rank_top_k("visitors", count_sessions_by("visitor_id"), "entry", num_visitors)
        .unionByName(
            rank_top_k(
                "domains", count_sessions_by("network_domain"), "entry", num_domains
            )
        )
        .unionByName(
            rank_top_k("clock_deltas", clock_deltas, "session_key", num_clock_deltas)
        )
    )
