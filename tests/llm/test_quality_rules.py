import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm import quality_rules, queries
from footfall.llm.quality_rules import (
    COUNT_COLUMNS,
    NUM_STRICTNESS_LEVELS,
    apply_rules,
    calibrate,
    measure,
)
from footfall.runtime import create_local_df
from tests.llm import corpus

BASE_COLUMNS = (*COUNT_COLUMNS[:5], "base_failed")
LABEL_SCHEMA = "doc_id bigint, quality int"
SYMBOL_RULE = quality_rules.RULES[0]


def reference_base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated), failed


def exact_binomial_cdf(successes, trials):
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
    )
    return float(Fraction(numerator, 20**trials))


def test_counts_match_python_reference_on_edge_cases(spark):
    rng, ngram = random.Random(0), corpus.prose(1, 5)
    texts = [
        "".join(rng.choices(["a ", "b ", "É#\n", "\r\n", "<\t"], k=n))
        for n in range(80)
    ]
    texts += [
        " ".join([*ngram, *corpus.prose(2, n_filler), *ngram]) for n_filler in (39, 40)
    ]
    docs = corpus.add_conflicting_columns(
        corpus.documents(spark, [*enumerate(texts), *corpus.make_edge_case_rows()])
    )
    labels = corpus.add_conflicting_columns(
        create_local_df(spark, [(81, 1), (81, 1), (None, 0), (3, None)], LABEL_SCHEMA)
    )
    metrics_df = measure(docs)
    verdicts_df = apply_rules(metrics_df, calibrate(metrics_df, labels))

    rows = corpus.collect_dicts(verdicts_df)
    assert len(rows) == docs.count() and not corpus.uses_python_workers(verdicts_df)
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_base_counts(
            row["text"]
        )
        assert (row["kept"], row["rung"]) == (not row["base_failed"], 0)
    corpus.assert_columns_preserved(rows, ["n_words", "kept", "rung"])


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (150, 4_000), (260, 4_000)]
    df = create_local_df(spark, cases, "k bigint, n bigint")
    actual = df.select(quality_rules.binomial_cdf(col("k"), col("n"), 0.05)).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases]
    )


def test_calibration_selects_best_certified_cutoff_per_stratum(spark):
    """Low-quality text dominates, so the strictest certified level is also the most accurate."""
    rng, examples = random.Random(1), []
    for lang, n_good, mean in [
        ("prose", 900, 3),
        ("code", 900, 12),
        ("a", 90, 3),
        (None, 90, 3),
    ]:
        examples += [
            (lang, 1, int(rng.expovariate(1 / mean) * 1_000)) for _ in range(n_good)
        ]
        examples += [
            (lang, 0, int(3_000 * 50 ** rng.random())) for _ in range(3 * n_good)
        ]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labels = create_local_df(
        spark, rows, "doc_id bigint, lang string, quality int, n_symbols bigint"
    )
    dummy_counts = {
        name: col("doc_id") for name in COUNT_COLUMNS if name != "n_symbols"
    }
    metrics_df = labels.withColumns(
        {**dummy_counts, "n_words": lit(100_000), "base_failed": lit(False)}
    )
    calibration = calibrate(metrics_df, labels, rules=[SYMBOL_RULE])
    by_stratum = {row.stratum: row for row in calibration.collect()}

    for stratum in ("prose", "code", "a", None):
        good_ratios = [
            n / 100_000 for lang, quality, n in examples if quality and lang == stratum
        ]
        cutoffs = [
            1.5 * (0.03 / 1.5) ** (level / (NUM_STRICTNESS_LEVELS - 1))
            for level in range(NUM_STRICTNESS_LEVELS)
        ]
        p_values = [
            exact_binomial_cdf(
                sum(ratio > cutoff for ratio in good_ratios), len(good_ratios)
            )
            for cutoff in cutoffs
        ]
        assert by_stratum[stratum].rung == sum(
            p_value <= 0.05 / 4 for p_value in p_values
        )
    for lang, mean in [("prose", 0.03), ("code", 0.12)]:
        assert 0.01 < math.exp(-by_stratum[lang].cutoffs.many_symbols / mean) < 0.05

    verdicts_df = apply_rules(metrics_df, calibration, rules=[SYMBOL_RULE])
    assert verdicts_df.filter("lang = 'code' AND quality = 1 AND NOT kept").count() == (
        by_stratum["code"].good_rejected
    )


def test_rare_stratum_does_not_inherit_cutoffs_from_other_strata(spark):
    examples = [("a", 1, 1), ("b", 1, 1), ("a", 0, 50)] * 140
    examples += [("rare", 1, 60), ("unlabelled", None, 60)] * 2
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labels = create_local_df(
        spark, rows, "doc_id bigint, lang string, quality int, n_symbols bigint"
    )
    dummy_counts = {
        name: col("doc_id") for name in COUNT_COLUMNS if name != "n_symbols"
    }
    metrics_df = labels.withColumns(
        {**dummy_counts, "n_words": lit(100), "base_failed": lit(False)}
    )
    calibration = calibrate(metrics_df, labels, rules=[SYMBOL_RULE])
    verdicts = apply_rules(metrics_df, calibration, rules=[SYMBOL_RULE]).collect()
    assert {row.rung for row in verdicts if row.lang in ("rare", "unlabelled")} == {0}
    assert all(row.kept == (row.quality != 0) for row in verdicts)


def test_empty_input_returns_no_rows(spark):
    metrics_df = measure(corpus.documents(spark, []))
    assert (
        apply_rules(
            metrics_df, calibrate(metrics_df, create_local_df(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_query_matches_reference_counts_and_generalises_to_held_out_labels(
    spark, medium_data, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{medium_data}/{table}.parquet")
        for table in ("documents", "labels")
    )
    data_dir = corpus.write_tables(
        tmp_path, documents=docs, labels=labels.filter(~queries.is_held_out())
    )
    verdicts = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, data_dir).collect()
    }
    for doc in corpus.read_rows(medium_data, "documents"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_base_counts(doc["text"])
    held_out = labels.filter(queries.is_held_out()).collect()
    confusion_matrix = Counter(
        (row.quality, verdicts[row.doc_id].kept) for row in held_out
    )
    assert confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
