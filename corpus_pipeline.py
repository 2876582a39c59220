"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` contains the other input tables. Every stage but the last preserves the schema of
``docs``, including extra columns. Texts are never truncated, and every stage accepts empty input.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct

from footfall.llm.decontamination import find_contamination
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.mixing import mix_sources, temperature_weights
from footfall.llm.queries import (
    TOKEN_FOLDER_SETTING,
    classify_quality,
    write_and_verify_tokens,
)
from footfall.llm.rows import InputRows
from footfall.runtime import build_session
from footfall.sources.inputs import Inputs, Table, read_input
from footfall.sources.workspace import Workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels`` and ``docs``.

    Null texts are scored as empty strings, and identical texts get the same prediction. If no
    document has a positive label, all documents are kept.
    """
    input_rows = InputRows(docs)
    scored_df = classify_quality(
        input_rows.exposing("doc_id", "text"), read_input(spark, sf_dir, "labels")
    )
    return input_rows.with_results(scored_df.filter("predicted = 1"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Documents match at 80% Jaccard similarity of their five-word shingles. Duplicate rows collapse
    to one. Texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match ``benchmark`` passages.

    All other rows are returned unchanged, including null texts, empty texts and duplicate rows.
    """
    input_rows = InputRows(docs)
    findings_df = find_contamination(
        input_rows.exposing("text"), read_input(spark, sf_dir, "benchmark")
    )
    return input_rows.with_results(findings_df.filter(~col("contaminated")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to temperature-scaled weights and interleave the result.

    A null source is treated as its own source, duplicate rows are counted separately, and texts are
    not filtered by content. Within a source, documents are ordered by a hash of their id and then
    of their text. Ties between the blocks of different sources break by source name, nulls last.
    """
    input_rows = InputRows(docs)
    mixed_df = mix_sources(
        input_rows.exposing("doc_id", "text", "source"), temperature_weights(docs)
    )
    return input_rows.with_results(mixed_df.filter("selected").orderBy("position"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each document's location and checksum.

    Documents read from Parquet keep their storage order, which is the mixture order. Otherwise they
    are sorted by id, nulls first, with ties broken by a hash of the text. A null or empty text is
    encoded as just the end-of-document token, and duplicate rows are all written.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
        # Part numbers can exceed five digits, so sort them numerically, not lexicographically.
        part_number = regexp_extract(
            file_metadata.file_name, r"^part-(\d+)", 1
        ).try_cast("bigint")
        positioned_df = docs.withColumn(
            "position",
            struct(part_number, file_metadata.file_path, file_metadata.row_index),
        )
    except AnalysisException:
        positioned_df = docs.withColumn("position", col("doc_id"))
    return write_and_verify_tokens(positioned_df, order="position")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("token_output", encode_tokens),
]
# Stage dependencies other than the documents; a change to any of them invalidates the cached stage.
OTHER_TABLES = {"quality_classifier": ["labels"], "decontamination": ["benchmark"]}
SETTINGS = {"token_output": [TOKEN_FOLDER_SETTING]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result in the shared directory."""
    return run_in_workspace(Workspace.scratch(spark), sf_dir)


def run_in_workspace(workspace: Workspace, sf_dir: str) -> DataFrame:
    """Run the pipeline, reusing stages already cached in the workspace for the same inputs.

    The ``corpus`` report records the input document count and the row count after each stage.
    """
    inputs = Inputs(workspace.spark, sf_dir)
    docs = inputs["documents"]
    row_counts = {"documents": docs.frame.count()}
    for name, stage in STAGES:
        docs = _run_cached_stage(workspace, inputs, name, stage, docs)
        row_counts[name] = docs.frame.count()
    workspace.write_report("corpus", row_counts)
    return docs.frame


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline from the command line, creating a SparkSession if none is given."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--workspace", required=True, help="shared folder for stages and report"
    )
    parser.add_argument(
        "--tokens", required=True, help="unused shared folder for the token files"
    )
    parser.add_argument(
        "--force", action="store_true", help="rebuild stages that are stored"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = spark or build_session()
    spark.conf.set(TOKEN_FOLDER_SETTING, options.tokens)
    run_in_workspace(
        Workspace(spark, options.workspace, force=options.force), options.data
    )


def _run_cached_stage(
    workspace: Workspace, inputs: Inputs, name: str, stage: Stage, docs: Table
) -> Table:
    return workspace.stage(
        f"corpus/{name}",
        lambda df, *_: stage(workspace.spark, df, inputs.data_dir),
        [docs, *(inputs[table] for table in OTHER_TABLES.get(name, []))],
        settings=[
            workspace.spark.conf.get(setting, None)
            for setting in SETTINGS.get(name, [])
        ],
    )


if __name__ == "__main__":
    main()
