"""Small input tables for tests. All customers, scores and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leadrank.sources.schemas import EXPORT_HEADERS, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

DEFAULT_CUSTOMER = {
    "gender": "Male",
    "age": 30,
    "driving_license": 1,
    "region_code": 8.0,
    "previously_insured": 0,
    "vehicle_age": "1-2 Year",
    "vehicle_damage": "Yes",
    "annual_premium": 2400.0,
    "policy_sales_channel": 26.0,
    "vintage": 100,
    "response": 0,
}
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "two\nlines",
    "#x",
    "${x}",
    "é",
]
_EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, -0.5, 2.9, 2.0**63, 1e300]
EDGE_CASE_VALUES = {
    "gender": [
        *_EDGE_CASE_TEXTS,
        "male",
        "Male ",
        "it's",
        "Ｍ",
        "\U0001f600",
        "long, " * 2_000,
    ],
    "age": [None, 0, 45, 46, 121, -3],
    "driving_license": [None, -1, 0, 2],
    "region_code": [*_EDGE_CASE_NUMBERS, -1.0],
    "previously_insured": [None, -1, 2],
    "vehicle_age": [*_EDGE_CASE_TEXTS, "> 2 years", "1-2 Years"],
    "vehicle_damage": [*_EDGE_CASE_TEXTS, "yes", "Yes "],
    "annual_premium": [
        *_EDGE_CASE_NUMBERS,
        30_000.9,
        30_001.0,
        99_999.9,
        100_000.0,
        1.5e7,
    ],
    "policy_sales_channel": [*_EDGE_CASE_NUMBERS, 999.0],
    "vintage": [None, -1, 150, 151, 730],
    "response": [None, -1, 2],
}


def make_customer(customer_id: int, **overrides: object) -> dict:
    return {"id": customer_id, **DEFAULT_CUSTOMER, **overrides}


def make_event(
    event_id: int, day: int | None, customer_id: int, **overrides: object
) -> dict:
    changed_at = (
        None if day is None else datetime(2024, 2, 5, 23, 30) + timedelta(days=day)
    )
    return {
        "event_id": event_id,
        "changed_at": changed_at,
        **make_customer(customer_id, **overrides),
    }


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def write_table(
    folder: Path, name: str, rows: Sequence[dict], part: str | None = None
) -> None:
    """Write a table as a single Parquet file, or add part file ``part`` to its directory."""
    path = (
        folder / f"{name}.parquet" / f"{part}.parquet"
        if part
        else folder / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def random_customer(
    rng: random.Random, customer_id: int, edge_case_rate: float = 0.08
) -> dict:
    """Generate a customer whose response probability increases with vehicle damage and age.

    About a third of the generated customers have identical (default) feature values.
    """
    if rng.random() < 1 / 3:
        return make_customer(customer_id, response=int(rng.random() < 0.2))
    age = rng.randint(20, 85)
    has_damage = rng.random() < 0.5
    record = make_customer(
        customer_id,
        gender=rng.choice(["Male", "Female"]),
        age=age,
        region_code=float(rng.randint(1, 9)),
        previously_insured=rng.randint(0, 1),
        vehicle_age=rng.choice(["< 1 Year", "1-2 Year", "> 2 Years"]),
        vehicle_damage="Yes" if has_damage else "No",
        annual_premium=round(rng.uniform(2_000, 60_000), 2),
        policy_sales_channel=float(rng.choice([26, 26, 124, 152, rng.randint(1, 60)])),
        vintage=rng.randint(10, 299),
        response=int(rng.random() < 0.02 + has_damage * age / 110),
    )
    overrides = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < edge_case_rate
    }
    return record | overrides


def csv_line(
    record: dict, table: str = "survey", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        record[name] for name in TABLE_SCHEMAS[table].names
    )
    return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")


def _random_export_lines(rng: random.Random, table: str, count: int) -> list[dict]:
    header = ",".join(EXPORT_HEADERS[: len(TABLE_SCHEMAS[table])])
    invalid_fields = [
        {"id": None},
        {"id": 2**63},
        {"age": "4.0"},
        {"region_code": "12d"},
    ]
    lines = [header, "", " ", "," * 30_000]
    for _ in range(count):
        record = random_customer(rng, rng.choice([7, rng.randrange(2 * count)]))
        if rng.random() < 0.1:
            record |= rng.choice(invalid_fields)
        line = csv_line(record, table, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        lines.append(rng.choices([line, f"{line},", "1;2", header], [30, 1, 1, 1])[0])
    file_names = ["first.csv", "second part+1 100%.csv", "third=é.csv"]
    return [
        {
            "line_id": 3 * index,
            "file_name": file_names[index * 3 // len(lines)],
            "raw_line": line,
        }
        for index, line in enumerate(lines)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def random_feed(rng: random.Random, ids: Sequence[int], count: int) -> list[dict]:
    """Generate a change feed with late and duplicate events and null or tied timestamps.

    One customer is a hot key, with about a third of the events.
    """
    events = []
    for event_id in range(count):
        customer_id = rng.choice([ids[0], rng.choice(ids), 9_000 + rng.randrange(60)])
        day = None if rng.random() < 0.1 else rng.randrange(5)
        events.append(
            make_event(event_id, day, customer_id) | random_customer(rng, customer_id)
        )
    return _add_duplicates(rng, events)


def write_odd_tables(folder: Path) -> None:
    """Write all input tables with nulls, ties, duplicates, hot keys and invalid values."""
    rng = random.Random(1)
    ids = [-5, 0, 2**63 - 1, *rng.sample(range(1, 5_000), 900)]
    survey = [random_customer(rng, customer_id) for customer_id in ids[:650]]
    prospects = [random_customer(rng, customer_id) for customer_id in ids[640:]]

    def maybe_corrupt(score: float) -> float | None:
        return rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.05 else score

    scorers = {
        "smooth": (survey, lambda row: rng.gauss(row["response"] or 0, 1) * 1e12),
        "tied": (survey[100:], lambda row: rng.choice([0.0, -0.0, 0.0, 0.5, -1.0])),
        "Constant": (survey[:200], lambda row: 3.0),
        "no buyer's": (
            [row for row in survey[:80] if row["response"] == 0],
            lambda row: 1.0,
        ),
        "": (
            [row for row in survey if row["response"] == 1][:3],
            lambda row: rng.random(),
        ),
        "strays": ([make_customer(-77)], lambda row: 1.0),
    }
    survey_scores = [
        {"id": row["id"], "model": model, "score": maybe_corrupt(score_fn(row))}
        for model, (rows, score_fn) in scorers.items()
        for row in rows
    ]
    prospect_scores = [
        {
            "id": customer_id,
            "score": maybe_corrupt(rng.choice([0.0, -0.0, -2.0, 1.0, 50.5])),
        }
        for customer_id in ids[600:880]
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    vectors += [vectors[0]] * 12 + [None, [], [1.0] * 63]
    vectors += [[1.0] * 63 + [last] for last in (None, NAN, INF, 3e38)]
    tables = {
        "survey": survey,
        "prospects": prospects,
        "survey_lines": _random_export_lines(rng, "survey", 500),
        "prospect_lines": _random_export_lines(rng, "prospects", 150),
        "survey_scores": _add_duplicates(rng, survey_scores),
        "prospect_scores": _add_duplicates(rng, prospect_scores),
        "survey_feed": random_feed(rng, ids[:650], 300),
        "prospect_feed": random_feed(rng, ids[640:], 300),
        "embeddings": [
            {"vec_id": 99 - i, "embedding": vector} for i, vector in enumerate(vectors)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def write_degenerate_tables(folder: Path) -> None:
    """Write minimal tables with a single response class and constant or all-null columns."""
    null_fields = dict.fromkeys(("gender", "age", "region_code"))
    line = {"line_id": 1, "file_name": "only.csv"}
    tables = {
        "survey": [
            make_customer(customer_id, **null_fields) for customer_id in (1, 2, 3)
        ],
        "prospects": [make_customer(4, annual_premium=9.0)],
        "survey_lines": [line | {"raw_line": csv_line(make_customer(1))}],
        "prospect_lines": [
            line | {"raw_line": csv_line(make_customer(2), "prospects")}
        ],
        "survey_scores": [{"id": 1, "model": "single", "score": 0.5}],
        "prospect_scores": [{"id": 4, "score": None}],
        "survey_feed": [make_event(1, None, 1, response=None)],
        "prospect_feed": [make_event(1, None, 5, **null_fields)],
        "embeddings": [
            {"vec_id": vec_id, "embedding": [0.0] * 64} for vec_id in (1, 2)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def write_empty_tables(folder: Path) -> None:
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
