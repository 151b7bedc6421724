"""Generates a copy of the smallest sample dataset with the edge cases that its tables allow.

All added rows and corrupted values are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from tests.helpers import read_table, write_table

_EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5],
    pa.int32(): [None, 0, -(2**31), 2**31 - 1],
    pa.int64(): [None, 2**62 + 1, 2**62 + 2, -7],
    pa.string(): [
        None,
        "",
        " ",
        "it's ${x}",
        'a,"b"\n\\c',
        "x\r\ny",
        "#",
        "\U0001f600",
        "～",
        "active",
        "null",
    ],
    pa.timestamp("us"): [
        None,
        datetime(2023, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 1, 1),
    ],
}
_HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
_VALID_LINE = "4200001,{credit},Active,-10,5.0,0,100.0,50.0,0.0,0,Card"
_EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "," * 10,
    '"7","8","",-0,007,,,,,,"a ""b"", c\nd"',
    _VALID_LINE.format(credit=9) + "\n",
    _VALID_LINE.format(credit=2**63),
    _VALID_LINE.format(credit=2**63 - 1),
    _VALID_LINE.format(credit="9\n"),
    _VALID_LINE.format(credit=" 9"),
    _VALID_LINE.format(credit="+9"),
    _VALID_LINE.format(credit="٩"),
    _VALID_LINE.format(credit='9"'),
    _VALID_LINE.format(credit='"9"9'),
    _VALID_LINE.format(credit=10).replace("-10", str(2**31)),
    _VALID_LINE.format(credit=11).replace("100.0", "1e5"),
    _VALID_LINE.format(credit=12).replace("100.0", "100."),
    _VALID_LINE.format(credit=13).replace("100.0", "9" * 400),
    _VALID_LINE.format(credit=14).replace("Card", '"' + 'x"",' * 20_000 + '"'),
    _VALID_LINE.format(credit=15).replace("Card", '"open'),
]


def _inject_edge_values(
    rows: list[dict], schema: pa.Schema, excluded_cols: set[str], draw: random.Random
) -> list[dict]:
    fields = [field for field in schema if field.name not in excluded_cols]
    return [
        row
        | {
            f.name: draw.choice(_EDGE_CASE_VALUES[f.type])
            for f in fields
            if draw.random() < 0.04
        }
        for row in rows
    ]


def _perturb_applications(
    rows: list[dict], schema: pa.Schema, draw: random.Random
) -> list[dict]:
    rows = _inject_edge_values(rows, schema, {"sk_id_curr", "target"}, draw)
    for row in rows:
        row |= {
            "ext_source_1": None,
            "days_registration": 1e9 + 0.1,
            "name_type_suite": None,
        }
    for index, row in enumerate(rows[-8:]):
        row |= {"sk_id_curr": (-1) ** index * (2**62 + index), "target": 2}
    return rows


def _perturb_scores(
    rows: list[dict], schema: pa.Schema, draw: random.Random
) -> list[dict]:
    rows = list({(row["model_name"], row["sk_id_curr"]): row for row in rows}.values())
    rows = _inject_edge_values(
        rows, schema, {"sk_id_curr", "model_name", "scored_at"}, draw
    )
    for row in rows:
        if draw.random() < 0.4:
            row["score"] = draw.choice(
                [0.5] * 12
                + [0.0, 0.05, 0.07, 0.29, 0.3, 0.57, 0.59, 0.66, 0.7, 0.95, 1.0]
            )
        if draw.random() < 0.05:
            row["scored_at"] = draw.choice(_EDGE_CASE_VALUES[pa.timestamp("us")][1:])
    champion_rows = [row for row in rows if row["model_name"] == "champion"][:7]
    edge_case_models = {
        "never defaults": {"target": 0},
        "always defaults": {"target": 1},
        "Champion": {"score": 0.4, "scored_at": datetime(2024, 6, 30, 23, 30)},
        "broken/[*]": {"score": math.nan},
        "a/../b:c": {},
    }
    rows += [
        row | overrides | {"model_name": name}
        for name, overrides in edge_case_models.items()
        for row in champion_rows
    ]
    return rows + rows[:50] + [champion_rows[0]] * 1000


def _perturb_feed(
    rows: list[dict], schema: pa.Schema, draw: random.Random
) -> list[dict]:
    rows = _inject_edge_values(
        list({row["event_id"]: row for row in rows}.values()),
        schema,
        {"event_id", "received_at"},
        draw,
    )
    same_timestamp_rows = [
        row | {"event_id": index, "amt_credit": 1.0}
        for index, row in enumerate(rows[:10])
    ]
    return rows + same_timestamp_rows + rows[:30]


def _perturb_extract(
    rows: list[dict], schema: pa.Schema, draw: random.Random
) -> list[dict]:
    return rows + [
        rows[0] | {"line_id": -index - 1, "raw_line": line}
        for index, line in enumerate(_EDGE_CASE_LINES)
    ]


def _perturb_history(
    rows: list[dict], schema: pa.Schema, draw: random.Random
) -> list[dict]:
    return _inject_edge_values(rows, schema, set(), draw) + [rows[0]] * (len(rows) // 2)


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    perturbations = {
        "application_train": _perturb_applications,
        "model_scores": _perturb_scores,
        "application_feed": _perturb_feed,
        "bureau_extract": _perturb_extract,
        **dict.fromkeys(_HISTORY_TABLES, _perturb_history),
        **dict.fromkeys(("model_features", "model_trees"), lambda rows, *_: rows),
    }
    draw = random.Random(7)
    for name, perturb in perturbations.items():
        table = read_table(source_dir, name)
        rows = perturb(table.to_pylist(), table.schema, draw)
        draw.shuffle(rows)
        write_table(output_dir, name, pa.Table.from_pylist(rows, table.schema))
