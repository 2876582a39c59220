"""Small input tables for the tests. All rows, names and IDs are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.schema import CATEGORY_COLUMNS, PLACEHOLDERS, SESSION_COLUMNS

DAY = 86_400
START_TIMESTAMP = int(datetime(2020, 3, 1, tzinfo=UTC).timestamp())
SHARED_VISITOR_ID = "9999999999999999999"

_NUMERIC_COLUMNS = (
    "visit_id visit_start_time visit_number visits hits pageviews bounces new_visits"
)
_ID_COLUMNS = "session_key line_id delivery_id lookup_id rule_id"
COLUMN_TYPES = {
    **dict.fromkeys(
        f"{_NUMERIC_COLUMNS} {_ID_COLUMNS} transaction_revenue".split(), pa.int64()
    ),
    **dict.fromkeys(["is_mobile", "is_true_direct", "is_video_ad"], pa.bool_()),
    **dict.fromkeys(["visit_date", "fold"], pa.int32()),
    "saved_score": pa.float64(),
    "delivered_at": pa.timestamp("us"),
}
JSON_COLUMNS = ["device", "geo_network", "totals", "traffic_source"]
TABLE_COLUMNS = {
    "web_sessions": ["session_key", *SESSION_COLUMNS],
    "export_lines": ["line_id", "file_name", "split", "line_text"],
    "session_feed": [
        "delivery_id",
        "delivered_at",
        *SESSION_COLUMNS[:9],
        *JSON_COLUMNS,
    ],
    "session_predictions": [
        "session_key",
        "visitor_id",
        "split",
        "fold",
        "saved_score",
    ],
    "visitor_predictions": ["visitor_id", "split", "run_name", "saved_score"],
    "place_zones": ["lookup_id", "search_term", "time_zone_id"],
    "region_patches": ["city", "region"],
    "category_rules": [
        "rule_id",
        "rule_set",
        "match_kind",
        "match_text",
        "bucket_name",
    ],
}

# The two accented spellings differ in Unicode form, and the last two sort differently in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "a",
    "A",
    "a ",
    "a_b",
    "b_c",
    "c",
    "10",
    "9",
    "two\nlines",
    "*",
]
EDGE_CASE_STRINGS += [
    'it\'s "100%" \\',
    "x" * 2_100,
    "café",
    "café",
    "～",
    "\U0001f600",
]
TIME_ZONE_ROWS = [
    (1, "Ayr North Alba", "Europe/Berlin"),
    (7, "Ayr North Alba", "America/Los_Angeles"),
    (2, "Ayr South Alba", "Asia/Kathmandu"),
    (3, "Bo South Cymru", "Asia/Tokyo"),
    (8, "Bo South Cymru", None),
    (4, "  Alba", "Australia/Adelaide"),
    (5, "  Cymru", "Atlantis/Harbour"),
    (6, " North Alba", "+02:00"),
    (9, "No Such Place", "Europe/London"),
]
RULE_ROWS = [
    (30, "browser", "contains", "a", "has a"),
    (10, "browser", "equals", "a", None),
    (20, "browser", "contains", "_b", "underscore"),
    (40, "source", "contains", "%", "percent"),
    (50, "source", "contains", "nan", None),
    (60, "source", "contains", ".", "dot"),
    (70, "campaign", "equals", "", "empty"),
    (80, "ad_content_short", "contains", "\\", "backslash"),
    (90, "slot", "contains", "", None),
]


def table(name: str, rows: list[dict | tuple]) -> pa.Table:
    columns = TABLE_COLUMNS[name]
    schema = pa.schema(
        [(column, COLUMN_TYPES.get(column, pa.string())) for column in columns]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def frame(spark: SparkSession, name: str, rows: list[dict | tuple]) -> DataFrame:
    arrow_table = table(name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def session(key: int, visitor: str = "1", at: int = 0, **overrides) -> dict:
    """Build a default train session that starts ``at`` seconds after ``START_TIMESTAMP``."""
    return {
        **dict.fromkeys(TABLE_COLUMNS["web_sessions"]),
        "session_key": key,
        "split": "train",
        "visitor_id": visitor,
        "session_id": f"{visitor}_{START_TIMESTAMP + at}",
        "visit_id": START_TIMESTAMP + at,
        "visit_start_time": START_TIMESTAMP + at,
        "visit_number": 1,
        "visit_date": int(
            f"{datetime.fromtimestamp(START_TIMESTAMP + at - 8 * 3600, UTC):%Y%m%d}"
        ),
        "is_mobile": False,
        "hits": 1,
        **overrides,
    }


def sessions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, "web_sessions", rows)


def generate_edge_case_sessions(count: int = 600, seed: int = 5) -> list[dict]:
    """Generate sessions with a hot visitor (1/3 of rows), ties, duplicates, nulls and edge-case text."""
    choice = random.Random(seed).choice
    visitor_ids = ["7", "07", "007", "", *map(str, range(100, 100 + count // 3))]
    geo_values = {
        "city": ["Ayr", "Ayr", "Bo", "Cu", "N/A"],
        "region": ["North", "South"],
        "country": ["Alba", "Alba", "Cymru", "Éire"],
        "sub_continent": ["Isles", "Main"],
        "continent": ["Europa", "Other"],
    }
    rows = []
    for key in random.Random(seed).sample(range(-50, 5 * count), count):
        if rows and choice(range(15)) == 0:
            rows.append({**choice(rows), "session_key": key})
            continue
        offset_seconds = choice(range(-70, 20)) * DAY + choice(
            [0, 0, 1, DAY - 1, choice(range(DAY))]
        )
        is_train = offset_seconds < -20 * DAY
        row = session(
            key,
            choice([SHARED_VISITOR_ID, choice(visitor_ids), choice(visitor_ids)]),
            offset_seconds,
        )
        row |= {
            name: choice(["a", choice([*EDGE_CASE_STRINGS, *PLACEHOLDERS])])
            for name in CATEGORY_COLUMNS
        }
        row |= {
            name: choice([*values, choice([None, *PLACEHOLDERS])])
            for name, values in geo_values.items()
        }
        row |= {
            "split": "train" if is_train else "test",
            "visit_id": row["visit_id"] + choice([0] * 9 + [-3 * DAY - 5, 40]),
            "visit_number": choice(range(1, 9)),
            "visit_date": choice(
                [row["visit_date"]] * 20 + [0, 20200230, 2020111, 202001011, -2020101]
            ),
            "is_mobile": choice([True, False]),
            "is_true_direct": choice([True, None]),
            "is_video_ad": choice([False, None]),
            "visits": 1,
            "hits": choice([1, 1, 2, 3, 20, 499, 500, 501]),
            "pageviews": choice([None, 0, 1, 1, 2, 9]),
            "bounces": choice([1, None]),
            "new_visits": choice([1, None]),
            "language": choice([PLACEHOLDERS[1], None]),
            "campaign_code": choice(["once", None]) if is_train else None,
        }
        if is_train:
            row["transaction_revenue"] = choice(
                [None] * 5 + [0, 5_000_000, choice(range(10**10))]
            )
        rows.append(row)
    return rows


def write_tables(data_dir: Path, web_sessions: list[dict], **overrides: list) -> str:
    """Write the input tables as Parquet, with matching defaults for omitted predictions and lookups."""
    rng = random.Random(1)
    session_predictions = [
        (row["session_key"], row["visitor_id"], row["split"], fold, rng.uniform(-2, 6))
        for row in [*web_sessions, session(10**9, "stranger", split="test")]
        for fold in (range(5) if row["split"] == "test" else [rng.randrange(5)])
        if rng.random() < 0.9
    ]
    visitor_keys = sorted({(row["visitor_id"], row["split"]) for row in web_sessions})
    visitor_predictions = [
        (*visitor_key, run_name, rng.uniform(0, 9))
        for visitor_key in visitor_keys
        for run_name, coverage in {"direct": 0.95, "stacked": 0.9, "trial": 0.1}.items()
        if rng.random() < coverage
    ] + [("stranger", "train", "a run/of strangers", 1.0)]
    rows_by_table = {
        "web_sessions": web_sessions,
        "session_predictions": session_predictions + session_predictions[::7],
        "visitor_predictions": visitor_predictions + visitor_predictions[::7],
        "place_zones": TIME_ZONE_ROWS,
        "region_patches": [("Ayr", "North"), ("Nowhere", "West")],
        "category_rules": RULE_ROWS,
        **overrides,
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_delivery(
    delivery_id: int, visitor: str = "1", at: int = 0, sent: int = 0, **overrides
) -> dict:
    """Build a valid feed row delivered ``sent`` seconds into 2021. Dict values are JSON-encoded."""
    row = {
        **{
            name: session(0, visitor, at).get(name)
            for name in TABLE_COLUMNS["session_feed"]
        },
        **dict.fromkeys(JSON_COLUMNS, {}),
        "delivery_id": delivery_id,
        "delivered_at": datetime(2021, 1, 1) + timedelta(seconds=sent),
        "totals": {"hits": "1"},
        **overrides,
    }
    return {
        name: json.dumps(v) if isinstance(v, dict) else v for name, v in row.items()
    }
