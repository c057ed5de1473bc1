"""Build a copy of the smallest test tables with synthetic edge-case rows added."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    CSV_HEADER,
    INF,
    NAN,
    DEFAULT_TRANSACTION,
    DEFAULT_SCORED_TRANSACTION,
    csv_line,
)

FIRST_ID = 10**15

RAW_OVERRIDES = [
    dict.fromkeys(DEFAULT_TRANSACTION),
    {**dict.fromkeys(DEFAULT_TRANSACTION), "isMoneyLaundering": 1},
    {"isMoneyLaundering": 2, "laundering_typology": "never labelled", "isFraud": -1},
    {"amount": NAN},
    {"amount": None},
    {
        "amount": INF,
        "oldbalanceOrg": INF,
        "newbalanceOrig": INF,
        "fraud_probability": INF,
    },
    {"amount": -INF, "oldbalanceOrg": NAN, "newbalanceOrig": -5.0},
    {"amount": -1.0, "oldbalanceOrg": 0.0, "newbalanceOrig": 0.0},
    {"amount": -0.5, "isMoneyLaundering": 1},
    {"type": "nan", "category": "it's ${odd} \\ `text`"},
    {"type": "", "category": 'two\nlines, "quoted"'},
    {
        "category": "\U0001f4b8",
        "metadata": "\U0001f4b8 layering layering",
        "nameDest": "",
    },
    {"category": "Ａ", "hour": 127, "month": -128, "step": 2**31 - 1},
    *[{"isMoneyLaundering": 1, "amount": 9900.0}] * 9,
    *[{"nameOrig": "C2"}] * 600,
]
SCORED_OVERRIDES = [
    dict.fromkeys(DEFAULT_SCORED_TRANSACTION),
    {**dict.fromkeys(DEFAULT_SCORED_TRANSACTION), "risk_score": 1.0},
    {"risk_score": 0.995, "true_label": 2, "amount": NAN, "type": "nan"},
    {
        "risk_score": 0.999,
        "true_label": 1,
        "amount": INF,
        "category": ' a\r\nb, "c" \\',
    },
    *(
        {"risk_score": score, "true_label": 1}
        for score in (NAN, INF, -1.0, 1.5, 0.99, 0.495)
    ),
    *({"risk_score": score, "category": ""} for score in (0.15, 0.35, 0.97, 0.5)),
    *[{"risk_score": 1.0}] * 320,
]
VALIDATION_SCORES = {
    "only negatives": [(0, 0.29), (0, 0.57), (0, 0.58)],
    "only/positives=1": [(1, 0.0), (1, 1.0)],
    "never scored": [(1, NAN), (0, None), (None, 0.5), (2, 0.5)],
}
DELIVERIES = {
    9001: {0: CSV_HEADER},
    9002: {1: csv_line(), 2: ""},
    9003: {0: "", 1: csv_line()},
    9004: {
        0: f'"extra, quoted",{CSV_HEADER},amount',
        1: f"x,{csv_line(hour=' 07 ', amount='-inf', step='NaN')},junk",
        2: f"x,{csv_line(hour='128')},1",
        3: "x," + csv_line(category='a"b') + ",1",
    },
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, adding the edge-case rows."""
    split_members = [
        {"row_id": FIRST_ID + i, "split": "test" if i % 7 == 6 else "train"}
        for i in range(len(RAW_OVERRIDES) + 3)
    ]
    split_members += [
        {"row_id": FIRST_ID + 30, "split": split} for split in ("train", "validation")
    ]
    split_members += [{"row_id": FIRST_ID + 31, "split": "Train"}]
    extra_rows_by_table = {
        "raw_transactions": _numbered(DEFAULT_TRANSACTION, RAW_OVERRIDES),
        "scored_transactions": _numbered(DEFAULT_SCORED_TRANSACTION, SCORED_OVERRIDES),
        "split_members": split_members,
        "validation_scores": [
            {
                "row_id": i,
                "model_name": name,
                "true_label": label,
                "predicted_probability": score,
            }
            for name, pairs in VALIDATION_SCORES.items()
            for i, (label, score) in enumerate(pairs)
        ],
        "delivery_lines": [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, lines in DELIVERIES.items()
            for line_no, text in [*lines.items()] * 2
        ],
        **dict.fromkeys(
            ("candidate_models", "frozen_models", "model_features", "tree_nodes"), []
        ),
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extended_table = pa.concat_tables(
            [pa.Table.from_pylist(rows, table.schema), table]
        )
        pq.write_table(extended_table, target_dir / f"{name}.parquet")


def _numbered(defaults: dict, overrides: list[dict]) -> list[dict]:
    return [
        {**defaults, **override, "row_id": FIRST_ID + i}
        for i, override in enumerate(overrides)
    ]
