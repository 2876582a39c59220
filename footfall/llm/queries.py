"""Predefined queries that run each operator with production settings on all of ``documents``.

``data_dir`` contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. The queries
return counts and digests that are cheap to store and compare; use the underlying operators to get
the texts, spans and files. Files are written to a new scratch path on the cluster's shared storage.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from footfall.llm import (
    decontamination,
    jaccard_join,
    lexical_search,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sanitisation,
    secret_scan,
    sharding,
    token_files,
)
from footfall.runtime import materialize, new_scratch_path
from footfall.sources.inputs import read_input

SHARD_DIMENSIONS = ("source", "lang", "n_chars")
NUM_SHARDS = 16
TOKEN_FOLDER_SETTING = "spark.footfall.tokenFolder"
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downsamples large sources."""
    docs = read_input(spark, data_dir, "documents")
    mixed_df = mixing.mix_sources(docs, mixing.temperature_weights(docs))
    return mixed_df.select("doc_id", "source", *mixing.OUTPUT_COLUMNS)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counts_df = materialize(quality_rules.measure(docs).drop("text"))
    calibration_df = quality_rules.calibrate(
        counts_df, read_input(spark, data_dir, "labels")
    )
    return quality_rules.apply_rules(counts_df, calibration_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "rung",
            array_join("failed_rules", ",").alias("failed_rules"),
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching items."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row-balanced shards clustered by source, language and length, and list their rows."""
    path = new_scratch_path(spark)
    docs = read_input(spark, data_dir, "documents")
    sharded_df = sharding.assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)
    sharding.write_shards(sharded_df, path, SHARD_DIMENSIONS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.read_shards(spark, path).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot", lit(None).cast("int").alias("grown_shard"), "curve_index"),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids for all documents and return each document's offset and checksum."""
    return write_and_verify_tokens(read_input(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained without the held-out third of the labels."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(docs, labels)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts, a digest of known-pattern matches, and all spans."""
    docs = read_input(spark, data_dir, "documents")
    findings_df = secret_scan.find_secrets(docs, secret_scan.common_identifiers(docs))
    return _span_report(
        findings_df,
        "secrets",
        list(secret_scan.SECRET_PATTERNS),
        secret_scan.NOVEL_KIND,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.85 on four-word shingles."""
    config = jaccard_join.SimilarityConfig(width=4, threshold=0.85)
    return jaccard_join.near_duplicate_groups(
        read_input(spark, data_dir, "documents"), config
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts, a digest of direct identifier matches, and all spans."""
    findings_df = sanitisation.sanitise(read_input(spark, data_dir, "documents"))
    kinds = [kind.name for kind in sanitisation.DIRECT_IDENTIFIERS]
    return _span_report(
        findings_df, "personal", kinds, sanitisation.REVEALING_TERM_KIND
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus, returning each text and its removed spans.

    Lines are wrapped so that every duplicate passage longer than 50 words is detected. Duplicate
    lines and exact copies of whole texts are also removed, regardless of length.
    """
    config = repeated_passages.PassageConfig("sentence", min_words=25, wrap_words=13)
    return repeated_passages.deduplicate_passages(
        read_input(spark, data_dir, "documents"), config
    ).select(
        "doc_id",
        col("deduplicated_text").alias("text"),
        size("removed").cast("bigint").alias("n_removed_spans"),
        "n_removed_chars",
        _format_spans(col("removed"), "start", "end").alias("removed_spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top 10 matches for each benchmark item."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(
        lexical_search.write_index(docs, new_scratch_path(spark)), benchmark
    )


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""
BENCHMARK_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings),
scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * docs + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * docs // terms)))
    ) AS BIGINT) AS score
    FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return whether a document is in the third whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents, using those labelled good and not held out as training positives."""
    trusted_df = quality_rules.unanimous_labels(labels).filter(
        col("good") & ~is_held_out()
    )
    model = quality_classifier.fit_quality_model(docs, trusted_df)
    return quality_classifier.score_quality(docs, model)


def write_and_verify_tokens(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    order: str = "doc_id",
) -> DataFrame:
    """Write token files with language and source metadata, then read them back and checksum them.

    ``path`` defaults to the ``spark.footfall.tokenFolder`` setting, falling back to a new scratch
    path on shared storage. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_scratch_path(spark)
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    token_files.write_token_files(
        docs, path, tokenizer_path, end_id=END_ID, metadata=metadata_cols, order=order
    )
    checksum = token_files.ids_checksum("token_ids").alias("ids_crc32")
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def _span_report(
    findings_df: DataFrame, spans_col: str, base_kinds: Sequence[str], extra_kind: str
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return findings_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col(spans_col), "kind", "start", "end").alias("spans"),
        count_spans(extra_kind),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    span_strings = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(span_strings, ",")
