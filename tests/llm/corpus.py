"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.runtime import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with those used by operators, or that require quoting.
CONFLICTING_COLUMNS = """
    _input_0 _input_1 _slice a.b block count digest found group id items kept lane n n_words number
    offset own part personal position predicted rank removed root rung score secrets selected shard
    size slot spans start stays stratum text_key tie weight contaminated
""".split()


def prose(seed: int, count: int) -> list[str]:
    """Generate random lowercase words, varied enough to avoid accidentally repeated n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiougnrstlmü", k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_sentences(seed: int, count: int, length: int = 10) -> str:
    words = prose(seed, count * length)
    sentences = (" ".join(words[i : i + length]) for i in range(0, len(words), length))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows covering nulls in every column, empty/blank/long text, and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "?!",
        "one",
        "É é x \U0001f600 \x00 İ K",
        "x" * 70_000,
    ]
    rows = [(first_id + i, text, "en", "web") for i, text in enumerate(texts)]
    duplicate = (first_id + 20, generate_sentences(7_001, 4), "de", "web")
    return [
        *rows,
        (
            first_id + 10,
            "\n".join(generate_sentences(7_010 + line, 30) for line in range(100)),
            "en",
            "books",
        ),
        *(
            duplicate,
            duplicate,
            (duplicate[0], generate_sentences(7_002, 4), None, None),
        ),
        *((None, generate_sentences(7_003, 4), "en", "web"), (None, None, None, None)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_local_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def assert_columns_preserved(rows: list[dict], output_columns: Iterable[str]) -> None:
    """Assert that the conflicting input columns are unchanged, except for ``output_columns``."""
    assert rows
    for row in rows:
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "theirs"} == set(
            CONFLICTING_COLUMNS
        ) & set(output_columns)


def collect_dicts(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return [row.asDict(recursive=True) for row in df.collect()]


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_tables(folder: Path, **tables: DataFrame | pa.Table) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for name, table in tables.items():
        arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
