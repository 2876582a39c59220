"""Pure-Python reference implementations of the raw-data jobs, used to verify Spark results."""

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def number(text: str | None, bits: int = 63) -> int | None:
    return (
        int(text)
        if text and re.fullmatch("[0-9]+", text) and int(text) < 2**bits
        else None
    )


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def make_tree_predictor(nodes: list[dict]):
    """Build a predictor from one fold's nodes that returns (unclipped prediction, visited nodes)."""
    nodes_by_id = {(node["tree_no"], node["node_id"]): node for node in nodes}

    def predict(row: dict) -> tuple[float, list[tuple[int, int]]]:
        prediction = nodes[0]["base_score"]
        visited = [key for key in nodes_by_id if key[1] == 1]
        for tree_no, node_id in visited:
            node = nodes_by_id[tree_no, node_id]
            if node["feature"] is None:
                prediction += node["leaf_value"]
                continue
            if (value := row[node["feature"]]) is None:
                is_left = node["nulls_left"]
            elif node["left_codes"]:
                is_left = value in node["left_codes"]
            else:
                is_left = value <= node["threshold"]
            visited.append((tree_no, 2 * node_id + (not is_left)))
        return prediction, visited

    return predict
