"""Map raw category levels to buckets using a table of ordered rules."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.rules import Rule, first_matching_bucket, rule_input

# Input session column for each rule set.
RULE_SET_COLUMNS = {
    "browser": "browser",
    "browser_wide": "browser",
    "operating_system": "operating_system",
    "ad_content": "ad_content",
    "ad_content_short": "ad_content",
    "ad_network_type": "ad_network_type",
    "slot": "slot",
    "campaign": "campaign",
    "source": "source",
}
# Rules are inlined in the query plan. The limit avoids collecting a large table passed by mistake.
MAX_RULES_SETTING = "spark.footfall.maxRules"
DEFAULT_MAX_RULES = 10_000


def load_rules(rules_df: DataFrame) -> dict[str, list[Rule]]:
    """Collect each rule set's rules in evaluation order. Unknown sets map to an empty list."""
    max_rules = int(
        rules_df.sparkSession.conf.get(MAX_RULES_SETTING, str(DEFAULT_MAX_RULES))
    )
    rows = rules_df.orderBy("rule_id").take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"the rule table has more than {max_rules} rows; raise {MAX_RULES_SETTING}"
        )
    rules = defaultdict(list)
    for row in rows:
        rules[row.rule_set].append(
            Rule(row.match_kind, row.match_text, row.bucket_name)
        )
    return rules


def with_buckets(
    df: DataFrame, rules_df: DataFrame, rule_sets: Mapping[str, str] = RULE_SET_COLUMNS
) -> DataFrame:
    """Add ``<rule set>_bucket`` for each rule set from its input column, without a shuffle."""
    rules = load_rules(rules_df)
    input_columns = {
        f"_text_{column}": rule_input(column) for column in rule_sets.values()
    }
    bucket_columns = {
        f"{rule_set}_bucket": first_matching_bucket(
            col(f"_text_{column}"), rules[rule_set]
        )
        for rule_set, column in rule_sets.items()
    }
    return (
        df.withColumns(input_columns).withColumns(bucket_columns).drop(*input_columns)
    )
