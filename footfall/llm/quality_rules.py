"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a sequence of cutoffs from lenient to strict. Strictness level ``k`` (the ``rung``
column) applies the ``k``-th cutoff of every rule. Labelled documents determine, per stratum, which
levels have an acceptable false rejection rate. This is "Learn then Test" (Angelopoulos et al.,
2021): exact binomial tests, run in a fixed sequence of increasing strictness and
Bonferroni-corrected across strata. Everything here runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.rows import InputRows, join_group_totals
from footfall.llm.spans import bind
from footfall.operators.joins import join_lookup, null_safe_join
from footfall.runtime import materialize, repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
NUM_STRICTNESS_LEVELS = 40


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ``numerator / denominator`` ratio crosses a cutoff.

    Both fields name columns in ``COUNT_COLUMNS``. Cutoffs are geometrically spaced from ``lenient``
    to ``strict``. Decreasing cutoffs are upper bounds, and increasing cutoffs are lower bounds.
    """

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a strictness level, or null at level 0, where no rule applies."""
        ratio = self.strict / self.lenient
        return when(
            level > 0,
            self.lenient * F.pow(ratio, (level - 1) / (NUM_STRICTNESS_LEVELS - 1)),
        )

    def fails(self, level: Column) -> Column:
        metric = try_divide(self.numerator, self.denominator)
        cutoff = self.cutoff(level)
        is_violation = (
            metric > cutoff if self.strict < self.lenient else metric < cutoff
        )
        return coalesce(is_violation, lit(False))


RULES = (
    QualityRule("many_symbols", "n_symbols", "n_words", 1.5, 0.03),
    QualityRule("few_letters", "n_non_letters", "word_chars", 0.8, 0.1),
    QualityRule("many_capitals", "n_capitals", "word_chars", 0.7, 0.1),
    QualityRule("long_words", "word_chars", "n_words", 40, 8),
    QualityRule("short_words", "word_chars", "n_words", 1.2, 3.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", 0.9, 0.1),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """Upper bound on the false rejection rate that calibration must guarantee.

    With probability ``confidence``, no stratum's rate exceeds ``max_false_rejection``. The bound
    covers good documents that pass the base rules, and assumes the labelled ones are an independent
    sample of them. Each stratum is tested on its own labels, however few there are.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "the rate must lie between 0 and 1, the confidence between 0.5 and 1"
            )


def measure(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed`` to every row, overwriting existing columns.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. A word is
    repeated if it is part of a word 5-gram that occurs at least twice in the text. A text fails the
    base rules if it has fewer than 10 words or more than 20% repeated words. Null and empty texts
    have all-zero counts and therefore fail. Long texts are not truncated.
    """
    rows = InputRows(docs)
    text = coalesce(rows["text"], lit(""))

    def build_counts(words: Column, lines: Column, joined_words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(joined_words),
            "n_symbols": _count_matching_chars(joined_words, SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": _count_matching_chars(joined_words, r"\p{Lu}"),
            "n_non_letters": _count_matching_chars(joined_words, r"[^\p{L}\p{M}]"),
        }
        return struct(
            *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    tokenized = struct(words.alias("words"), lines.alias("lines"))
    counts = bind(
        tokenized,
        lambda doc: bind(
            concat_ws("", doc.words),
            lambda joined_words: build_counts(doc.words, doc.lines, joined_words),
        ),
    )
    # The generator blocks predicate pushdown; otherwise each filter would recompute the counts.
    counts_df = repartition_if_small(rows.frame).select(
        "*", inline_outer(array(counts))
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    flagged_df = counts_df.withColumn("base_failed", expr(base_failed_sql))
    return rows.with_results(flagged_df, *COUNT_COLUMNS, "base_failed")


def calibrate(
    counts_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Select a strictness level per ``stratum_col`` value, using ``doc_id`` and ``quality`` labels.

    Among the levels certified to meet ``bound``, selects the one with the fewest false rejections
    plus false acceptances. Ties go to the middle level, or to the most lenient if it rejects no bad
    documents. Level 0 rejects nothing and is always certified, so a stratum without enough evidence
    keeps everything. Returns ``stratum``, ``rung`` (the level), its ``cutoffs``, ``n_good``,
    ``good_rejected``, ``n_bad``, ``bad_rejected`` and ``p_value``.

    Null is treated as its own stratum. Labels containing nulls and documents with conflicting
    labels are ignored. Labels are deduplicated, as are documents with identical counts, since
    copies are not independent samples.
    """
    rows = InputRows(counts_df)
    candidates_df = rows.frame.select(
        rows[stratum_col].alias("stratum"),
        *[rows[name].alias(name) for name in ("doc_id", "base_failed", *COUNT_COLUMNS)],
    )
    holdout_df = (
        join_group_totals(
            candidates_df.filter("NOT base_failed"), unanimous_labels(labels), "doc_id"
        )
        .select("stratum", "good", *COUNT_COLUMNS)
        .distinct()
    )
    levels = sequence(lit(0), lit(NUM_STRICTNESS_LEVELS))
    n_levels_passed = size(
        F.filter(levels, lambda level: size(_failed_rules(rules, level)) == 0)
    )
    label_counts_df = materialize(
        holdout_df.groupBy("stratum", n_levels_passed.alias("fails_from")).agg(
            count_if("good").alias("good"), count_if(~col("good")).alias("bad")
        )
    )
    strata_df = materialize(candidates_df.select("stratum").distinct())
    # Strata with no good labels can only certify level 0, so the Bonferroni correction skips them.
    n_tested_strata = (
        label_counts_df.filter("good > 0").select("stratum").distinct().count()
    )
    alpha = (1 - bound.confidence) / max(n_tested_strata, 1)

    is_rejected = (col("fails_from") <= col("rung")).cast("int")
    level_stats_df = (
        null_safe_join(strata_df, label_counts_df, ["stratum"], "left")
        .withColumn("rung", explode(levels))
        .groupBy("stratum", "rung")
        .agg(
            zeroifnull(F.sum("good")).alias("n_good"),
            zeroifnull(F.sum(col("good") * is_rejected)).alias("good_rejected"),
            zeroifnull(F.sum("bad")).alias("n_bad"),
            zeroifnull(F.sum(col("bad") * is_rejected)).alias("bad_rejected"),
        )
    )
    p_value = binomial_cdf(
        col("good_rejected"), col("n_good"), bound.max_false_rejection
    )
    stratum_window = Window.partitionBy("stratum")
    best_levels_df = (
        level_stats_df.withColumn(
            "p_value", when(col("rung") > 0, p_value).otherwise(0.0)
        )
        .withColumn(
            "certified", F.max("p_value").over(stratum_window.orderBy("rung")) <= alpha
        )
        .filter("certified")
        .withColumn("errors", expr("good_rejected + n_bad - bad_rejected"))
        .withColumn("is_best", col("errors") == F.min("errors").over(stratum_window))
        .filter("is_best")
        .withColumn("best", sort_array(collect_list("rung").over(stratum_window)))
        .filter("rung = get(best, if(bad_rejected = 0, 0, int((size(best) - 1) / 2)))")
    )
    cutoffs = struct(*[rule.cutoff(col("rung")).alias(rule.name) for rule in rules])
    return best_levels_df.select(
        *("stratum", "rung", cutoffs.alias("cutoffs")),
        *("n_good", "good_rejected", "n_bad", "bad_rejected", "p_value"),
    )


def apply_rules(
    counts_df: DataFrame,
    calibration_df: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and ``rung`` to every row, overwriting existing columns.

    A document is kept if it passes the base rules and the rules at its stratum's strictness level;
    a value equal to a cutoff passes. Only the base rules apply to strata missing from
    ``calibration_df``. Duplicate rows get the same result, and empty input returns no rows.
    """
    rows = InputRows(counts_df)
    input_cols = {
        "stratum": rows[stratum_col],
        **{name: rows[name] for name in COUNT_COLUMNS},
    }
    levels_df = calibration_df.select("stratum", "rung")
    flagged_df = (
        join_lookup(rows.frame.withColumns(input_cols), levels_df, ["stratum"])
        .withColumn("rung", zeroifnull("rung"))
        .withColumn("failed_rules", _failed_rules(rules, col("rung")))
        .withColumn("kept", ~rows["base_failed"] & (size("failed_rules") == 0))
    )
    return rows.with_results(flagged_df, "kept", "failed_rules", "rung")


def unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good`` for documents whose ``quality`` labels (0 or 1) all agree."""
    rows = InputRows(labels)
    quality = rows["quality"].cast("int")
    return (
        rows.frame.groupBy(rows["doc_id"].alias("doc_id"))
        .agg(when(F.min(quality) == F.max(quality), F.max(quality) == 1).alias("good"))
        .dropna()
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the exact binomial ``P(X <= successes)``, summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.term + log((trials - k + 1) / k * (rate / (1 - rate)))
        log_total = greatest(acc.total, log_term) + log1p(
            exp(-F.abs(acc.total - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * log1p(lit(-rate))
    k_values = when(successes > 0, sequence(lit(1), successes)).otherwise(array())
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(k_values, initial, add_term, lambda acc: exp(acc.total))


def _failed_rules(rules: Sequence[QualityRule], level: Column) -> Column:
    return array_compact(array(*[when(rule.fails(level), rule.name) for rule in rules]))


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(
        concat_ws("", regexp_extract_all(text, lit(f"{character_class}+"), 0))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. N-grams are compared by 64-bit hash."""

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram.digest == prev_ngram.digest) | (
                ngram.digest == next_ngram.digest
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_from_digests(digests: Column) -> Column:
        ngrams = transform(
            digests, lambda digest, i: struct(digest.alias("digest"), i.alias("start"))
        )
        count = bind(
            bind(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(digests)) < size(digests), count).otherwise(0)

    digests = transform(
        sequence(lit(1), size(words) - REPEAT_WINDOW + 1),
        lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW)),
    )
    return when(
        size(words) > REPEAT_WINDOW, bind(digests, count_from_digests)
    ).otherwise(0)
