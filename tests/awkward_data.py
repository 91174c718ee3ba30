"""Edge-case rows that mimic bad data in real feeds. All of them, including the malformed CSV text, are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLE_NAMES

HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,"
    "isFraud,isFlaggedFraud"
)
LINE = "7,TRANSFER,100.0,C1,100.0,0.0,C2,0.0,100.0,1,0"

EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'in"side',
        "back\\slash\\",
        '\\"',
        "#hash",
        "null",
        "NaN",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "\r",
        "end\r",
        "\n",
        "\ttab",
        "a\0b",
        "\ufeffmark",
        "şube",
        "\uffee",
        "😀",
    ),
    "x" * 30_000,
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -5.0,
    5e-324,
    0.1 + 0.2,
    1e12,
)

_BASE_TRANSFER = {
    "step": 7,
    "type": "TRANSFER",
    "amount": 100.0,
    "nameorig": "C1",
    "oldbalanceorg": 100.0,
    "newbalanceorig": 0.0,
    "namedest": "agent",
    "oldbalancedest": 0.0,
    "newbalancedest": 100.0,
    "isfraud": 0,
    "isflaggedfraud": 0,
}
_TRANSFER_OVERRIDES = [
    dict.fromkeys(_BASE_TRANSFER),
    dict.fromkeys(_BASE_TRANSFER) | {"isfraud": 1},
    {"amount": 0.1, "oldbalanceorg": 0.3, "newbalanceorig": 0.2},
    {"amount": 200_000.0, "isflaggedfraud": 2},
    *({"type": txn_type} for txn_type in ("", "transfer", "CASH_OUT", "TRANSFER ")),
    *({"isfraud": label} for label in (None, -1, 2)),
    *(
        {"nameorig": text, "namedest": text, "type": txn_type}
        for text in EDGE_CASE_STRINGS
        for txn_type in ("TRANSFER", "CASH-OUT")
    ),
    *(
        {column: number}
        for column in ("amount", "oldbalanceorg", "newbalancedest")
        for number in EDGE_CASE_NUMBERS
    ),
    *({"isfraud": int(i % 25 == 1)} for i in range(200)),
    *(
        {"type": "CASH-OUT", "nameorig": "agent", "step": step}
        for step in (None, 6, 7, 7, 8)
    ),
]
_NOON = datetime(2026, 2, 3, 12)

_EDGE_CASE_ROWS = {
    "transactions": [
        _BASE_TRANSFER | overrides | {"txn_id": i - 9}
        for i, overrides in enumerate(_TRANSFER_OVERRIDES)
    ],
    "new_transactions": [
        *(
            _BASE_TRANSFER | overrides | {"txn_id": txn_id, "received_at": _NOON}
            for txn_id, overrides in enumerate(_TRANSFER_OVERRIDES, 200)
        ),
        *[
            _BASE_TRANSFER
            | {
                "txn_id": 2**63 - 1,
                "received_at": datetime(2026, 3, 8, 2, 30),
                "amount": math.nan,
            }
        ]
        * 150,
    ],
    "fraud_reports": [
        {
            "report_id": report_id,
            "txn_id": txn_id,
            "isfraud": label,
            "reported_at": reported_at,
        }
        for report_id, txn_id, label, reported_at in [
            (1, 600, 1, _NOON),
            (2, 450, 1, _NOON),
            (3, 450, 0, _NOON),
            (4, 450, 1, None),
            (5, 450, -1, datetime(2026, 3, 1)),
            (6, 451, 1, None),
            (7, 452, None, _NOON),
            (8, -9, 0, _NOON),
            *[(9, 201, 1, _NOON)] * 150,
            *(
                (10 + minute, 453, minute % 2, _NOON.replace(minute=59 - minute))
                for minute in range(60)
            ),
        ]
    ],
    "export_files": [
        {"file_path": path, "body": body}
        for path, body in {
            "odd/empty.csv": "",
            "odd/blank.csv": "\ufeff\r\n\n",
            "odd/header only.csv": HEADER,
            "odd/shouting.CSV": f"{HEADER}\n{LINE}\n",
            "odd/a+b [1] 100%/windows.csv": f"\ufeff\r\n{HEADER}\r\n\r\n{LINE}\r\n{HEADER}\r\n{LINE}",
            "odd/lower.csv": f"{HEADER.lower()}\n{LINE}\n",
            "odd/narrow.csv": '"isFraud",type,amount,amount,nameOrig,nameDest,\n0,NaN,1.25E7,x,"a,""b""",""," "\n',
            "odd/numbers.csv": "\n".join(
                [
                    HEADER,
                    *(
                        LINE.replace("7", step)
                        for step in (
                            "",
                            "NaN",
                            "+7",
                            "-7",
                            "7.0",
                            " 7",
                            "9" * 19,
                            "007",
                            "٧",
                        )
                    ),
                    *(
                        LINE.replace("100.0", amount, 1)
                        for amount in ("", '""', "NaN", ".5", "5.", "-1e-3")
                    ),
                    *(
                        LINE.replace("100.0", amount, 1)
                        for amount in ("nan", "Infinity", "1d", "0x10", '"1,5"', "1e")
                    ),
                ]
            ),
            "odd/shapes.csv": "\n".join(
                [
                    HEADER,
                    " ",
                    ",,,,,,,,,,",
                    f"{LINE},",
                    LINE[:20],
                    LINE.replace("C2", '"C2'),
                    LINE.replace("C2", " ş "),
                ]
                + [LINE.replace("C2", '"' + 'a""' * 9000 + '"')]
            ),
        }.items()
    ],
    "run_models": [
        {"run_id": run_id, "model_name": name, "slot": slot, "params": params}
        for run_id, name, slot, params in [
            (
                1,
                "lof",
                1,
                '{"n_neighbors": 20, "a": 1, "a": "1", "b": false, "c": [1], "d": {"e": 1}, "f": null}',
            ),
            (1, "iforest", 1, "[1, 2]"),
            (2, "backwards", 1, "{'a': 1}"),
            (3, "only_fraud", 1, '{"a": NaN}'),
            (4, "silent", 1, '{"a": 1} trailing'),
        ]
    ],
    "model_scores": [
        {
            "txn_id": txn_id,
            "run_id": run_id,
            "model_name": name,
            "split": split,
            "isfraud": label,
            "score": score,
        }
        for run_id, name, split, pairs in [
            (
                1,
                "lof",
                "test",
                [
                    (0, -0.0),
                    (1, 0.0),
                    (1, math.inf),
                    (0, -1e300),
                    (1, 1e300),
                    (None, 5.0),
                    (2, 5.0),
                ],
            ),
            (
                1,
                "iforest",
                "test",
                [(0, 0.5), (1, 0.5), (1, None), (0, 0.1), (1, 0.7), (0, math.nan)],
            ),
            (2, "backwards", "test", [(0, 0.9), (1, 0.1)]),
            (3, "only_fraud", "test", [(1, 0.2), (1, 0.6)]),
            (5, "unlisted", "test", [(0, 0.5), (0, 0.5)]),
            (6, "lof", "train", [(0, 1.0), (1, 2.0)]),
            (7, "iforest", "test", [(None, 1.0), (1, math.nan)]),
        ]
        for txn_id, (label, score) in enumerate(pairs, start=-10)
    ],
}


def write_edge_case_copy(source: Path, target: Path) -> Path:
    """Copy a data folder with the edge-case rows appended."""
    for name in TABLE_NAMES:
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(_EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return target


def write_empty_copy(source: Path, target: Path) -> Path:
    """Copy a data folder, keeping the saved model tables and leaving all other tables empty."""
    for name in TABLE_NAMES:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table if name.startswith("saved_") else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    return target
