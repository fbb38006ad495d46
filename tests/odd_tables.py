"""Small input tables of edge-case rows. All values are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lapsewatch.models.network import LOGITS, kernel_shapes
from lapsewatch.schema import AMOUNT_COLUMNS, RECORD_TYPES
from lapsewatch.sources.tables import TABLE_SCHEMAS

INF, NAN = math.inf, math.nan
SKEWED_POLICY_NUM = 7
HEADER = ",".join(RECORD_TYPES).upper()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}
_PRODUCTS = ["LIFE"] * 4 + [
    "life",
    "LIFE ",
    "",
    "NA",
    'A "B", C',
    "café",
    "café",
    None,
]
_REMARKS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    " padded\t",
    "back\\",
    '\\"',
    '"',
    '""',
    "#1",
    "\0",
    "📞",
    "x" * 20_000,
]
_AMOUNT_TEXTS = [
    "0",
    "40.",
    ".5",
    " 12.5 ",
    "\t7\n",
    "1e3",
    "-3",
    "+INF",
    "-Infinity",
    "1,000",
    "1d",
    "NaN",
    "١٢",
    "",
    None,
]
_PERIOD_TEXTS = [
    "2025-13",
    "2025-02-30",
    "2025-3",
    "03/2025",
    "189912",
    "2201-01",
    "20250301",
    "202503 ",
    "",
    None,
]


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    )


def write(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_tables(seed: int = 1) -> dict[str, pa.Table]:
    generators = [
        _generate_policy_months,
        _generate_policy_feed,
        _generate_extract_lines,
        _generate_window_samples,
        _generate_model_scores,
        _generate_network_weights,
    ]
    return {
        name: table(name, generate(random.Random(seed)))
        for name, generate in zip(TABLE_SCHEMAS, generators)
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _generate_record(rng: random.Random) -> dict:
    return {
        "pol_num": rng.choice(
            [
                SKEWED_POLICY_NUM,
                rng.randrange(-3, 30),
                _maybe_edge_case(rng, rng.randrange(30), None),
            ]
        ),
        "year_month_trans": _maybe_edge_case(
            rng, 202400 + rng.randint(1, 12), None, 0, -5, 202313, 999999, 202311
        ),
        **{
            column: _maybe_edge_case(
                rng,
                rng.choice([0, 0, 0.1, 50, 80.5]),
                None,
                NAN,
                INF,
                -INF,
                -1,
                -0.0,
                1e7,
            )
            for column in AMOUNT_COLUMNS
        },
        "pay_freq_type": _maybe_edge_case(rng, rng.randint(1, 6), None, 0, -1, 9),
        "insur_type": rng.choice(_PRODUCTS),
        "churn": _maybe_edge_case(rng, int(rng.random() < 0.2), None, 2, -1),
        "insured_age": _maybe_edge_case(
            rng, rng.randint(20, 70), None, -(2**31), 2**31 - 1
        ),
        "sum_assured": _maybe_edge_case(rng, rng.random() * 100, None, NAN, INF),
        "agent_code": None,
        "remark": _maybe_edge_case(rng, None, *_REMARKS),
    }


def _generate_policy_months(rng: random.Random) -> list[dict]:
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(2_000), 600)]
    short_history_records = [
        _generate_record(rng) | {"record_id": 5_000 + i, "pol_num": 2**53 + i // 2}
        for i in range(3)
    ]
    return [
        _generate_record(rng) | {"record_id": record_id} for record_id in ids
    ] + short_history_records


def _generate_policy_feed(rng: random.Random) -> list[dict]:
    messages = []
    for feed_id in rng.sample(range(10_000), 400):
        month = rng.randint(1, 6)
        period = rng.choice([f"20250{month}", f" 2025-0{month}\t", f"2024-0{month}-29"])
        messages.append(
            _generate_record(rng)
            | {column: rng.choice(_AMOUNT_TEXTS) for column in AMOUNT_COLUMNS}
            | {
                "feed_id": feed_id,
                "sent_at": datetime(2025, 1, 31, 23, tzinfo=UTC)
                + timedelta(hours=rng.randrange(-3, 30)),
                "record_id": _maybe_edge_case(
                    rng, rng.randrange(1_850, 2_100), None, 5_000
                ),
                "year_month_trans": _maybe_edge_case(rng, period, *_PERIOD_TEXTS),
            }
        )
    deliveries = messages + rng.choices(messages, k=40) + [messages[0]] * 200
    return rng.sample(deliveries, len(deliveries))


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    required_header = "POL_NUM,YEAR_MONTH_TRANS,PREM,PREM_AMT,POS_AMT,CLAIM_AMT,CLAIM_COUNT,PAY_FREQ_TYPE"
    valid_lines = [
        f"{rng.randrange(9)},2024{rng.randint(1, 12):02},50,{rng.random():.2f},"
        f"0,0,0,1,LIFE,{rng.randrange(2)}"
        for _ in range(60)
    ]
    # These lines are intentionally malformed.
    malformed_lines = [
        *(
            "",
            " ",
            ",",
            "1",
            '"',
            '1,"open',
            '1,a"b',
            '1,"a"b',
            '1, "a"',
            "," * 14,
            "," * 13,
            "\\,\\",
        ),
        '"9007199254740993","202401"," 1.5 ","NA","inf","-1e2","junk","1.0","A ""B"", C","1.0","2.5",""," x ","\\"',
        '1e2,99999999999,1_000,1d,0x1F,#N/A N/A,nan,1e0, NA,0,-0,Infinity,None,"'
        + 'long ""text"", ' * 3_000
        + '"',
        "5,202402,1,1,1,1,1,1,in\rside,1,1,1,1,at the end\r",
    ]
    files = {
        1: [HEADER, *valid_lines, *malformed_lines],
        2: [
            "﻿"
            + ",".join(f'"{name}"' for name in reversed(required_header.split(","))),
            "1,2,3,4,5,6,202401,8",
        ],
        3: [required_header.replace(",PREM,", ","), *valid_lines[:3], '"', ""],
        4: ["prem," + required_header, *valid_lines[:2]],
        5: [
            required_header + ",Churn,CHURN,a.b `c`,,PREM,it's",
            "1,202401,1,2,3,4,5,6,0,1,7,x,9,3.5",
            "2,202402,1,2,3,4,5,6,1",
        ],
        6: [HEADER],
        -7: [None, *valid_lines[:2]],
    }
    lines = [
        {"file_id": file_id, "line_no": 1 + i * 3, "raw_line": line}
        for file_id, content in files.items()
        for i, line in enumerate(content)
        if line is not None
    ]
    return [
        line | {"line_id": 10 * i}
        for i, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _generate_window_samples(rng: random.Random) -> list[dict]:
    def generate_window(offset: float) -> list[list[float]]:
        return [[offset + rng.randrange(3) for _ in range(8)] for _ in range(6)]

    valid = generate_window(0)
    malformed = [
        None,
        [],
        valid[:5],
        valid + valid[:1],
        valid[:5] + [None],
        valid[:4] + [[1.0] * 7, [1.0] * 9],
    ]
    malformed += [valid[:5] + [[1.0] * 7 + [value]] for value in (None, NAN, INF, -INF)]
    samples = [
        (generate_window(label), label) for label in rng.choices([0, 1], [12, 1], k=400)
    ]
    samples += (
        [(valid, 1)] * 9
        + [(valid, None), (valid, 2), (generate_window(1e4), 1)]
        + [(x, 1) for x in malformed]
    )
    return [
        {
            "window_id": window_id,
            "pol_num": _generate_record(rng)["pol_num"],
            "x": x,
            "label": label,
        }
        for window_id, (x, label) in zip(
            rng.sample(range(-500, 5_000), len(samples)), samples
        )
    ]


def _generate_model_scores(rng: random.Random) -> list[dict]:
    scorers = {
        "smooth": (400, lambda label: rng.random() * 0.7 + 0.3 * label),
        "Smooth": (150, lambda label: round(rng.random(), 2)),
        "constant": (100, lambda label: 0.0625),
        "extreme": (60, lambda label: rng.choice([0.0, -0.0, 1.0, float(label)])),
        "three": (3, lambda label: 0.5),
    }
    rows = []
    for model, (count, scorer) in scorers.items():
        for _ in range(count):
            label = int(rng.random() < 0.3)
            rows.append(
                {
                    "sample_id": rng.randrange(2_000),
                    "model": model,
                    "label": _maybe_edge_case(rng, label, None, 2, label),
                    "score": _maybe_edge_case(
                        rng, scorer(label), None, NAN, -0.1, 1.5, INF
                    ),
                    "scored_at": _maybe_edge_case(
                        rng, datetime(2024, rng.randint(1, 3), 1, tzinfo=UTC), None
                    ),
                }
            )
    single_class_cases = [
        ("no churners", 0, 0.6),
        ("only churners", 1, 0.01),
        ("single", 1, 0.15),
    ]
    rows += [
        {"sample_id": 1, "model": model, "label": label, "score": score}
        for model, label, score in single_class_cases
    ]
    return (
        rows
        + rows[-3:-1] * 12
        + [{"sample_id": 5, "model": "smooth", "label": 1, "score": 0.9}] * 120
    )


def _generate_network_weights(rng: random.Random) -> list[dict]:
    normal = np.random.default_rng(rng.randrange(100)).normal
    return [
        {
            "layer": f"{model_type}.{name}",
            "model": model_type,
            "kernel": (
                np.diag(normal(size=8))
                if name == "norm"
                else normal(0, shape[0] ** -0.5, shape)
            ).tolist(),
            "bias": normal(0, 0.1, shape[1]).tolist(),
        }
        for model_type in LOGITS
        for name, shape in kernel_shapes(model_type, 6, 8).items()
    ]
