"""Tests for table ingestion and updates. The malformed lines and records are synthetic."""

import csv
import random

import pyarrow.parquet as pq
import pytest

from leadrank.operators.upserts import add_null_version_columns
from leadrank.sources.csv_files import read_csv
from leadrank.sources.export_lines import parse_lines
from leadrank.sources.publishing import publish
from leadrank.sources.schemas import EXPORT_HEADERS, SURVEY_SCHEMA, TEXT_ATTRIBUTES
from leadrank.sources.scratch import create_literal_table
from leadrank.sources.tables import ONE_LINE_RECORDS_SETTING, read_table
from leadrank.streaming.landing import stream_load_files
from tests.tables import csv_line, make_customer, write_table

HEADER = ",".join(EXPORT_HEADERS)


def parse_and_collect(spark, lines: list[str]) -> list:
    lines_df = create_literal_table(
        spark, list(enumerate(lines)), "line_id bigint, raw_line string"
    )
    return parse_lines(lines_df, SURVEY_SCHEMA).orderBy("line_id").collect()


def customers_with_random_text(alphabet: str) -> list[dict]:
    rng = random.Random(5)

    def random_text() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(6))) or None

    return [
        make_customer(n, **{name: random_text() for name in TEXT_ATTRIBUTES})
        for n in range(2_000)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_csv_text_round_trips(spark, quoting):
    records = customers_with_random_text('"",,\\ \'\t#;é\r')
    actual = parse_and_collect(
        spark, [csv_line(record, quoting=quoting) for record in records]
    )
    assert [
        {name: row[name] for name in SURVEY_SCHEMA.names} for row in actual
    ] == records
    assert {row.reason for row in actual} == {None}


def test_parser_reports_first_matching_rejection_reason(spark):
    reasons = {
        csv_line(make_customer(1, age="+7", annual_premium=".5")): None,
        csv_line(make_customer(None, age="x")) + ",": "field_count",
        csv_line(make_customer(1)).rpartition(",")[0]: "field_count",
        csv_line(make_customer(None, age="x")): "bad_number",
        csv_line(make_customer(1, age="3.0")): "bad_number",
        csv_line(make_customer(1, annual_premium="1f")): "bad_number",
        csv_line(make_customer(1, annual_premium="1,250")): "bad_number",
        csv_line(make_customer(2**63)): "bad_number",
        "," * 11: "no_id",
        'misplaced"' + "," * 30_000 + '"': "field_count",
    }
    assert [
        row.reason for row in parse_and_collect(spark, [HEADER, "", *reasons])
    ] == list(reasons.values())


def test_csv_with_single_line_records_is_split_into_partitions(
    spark, tmp_path, setting
):
    records = [make_customer(customer_id) for customer_id in range(3_000)]
    (tmp_path / "survey.csv").write_text("\n".join([HEADER, *map(csv_line, records)]))
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    setting(ONE_LINE_RECORDS_SETTING, True)
    survey_df = read_table(spark, str(tmp_path), "survey")
    assert survey_df.rdd.getNumPartitions() > 5
    assert [row.asDict() for row in survey_df.orderBy("id").collect()] == records


def test_reads_customer_table_from_csv(spark, tmp_path):
    (tmp_path / "survey.csv").write_text(f"{HEADER}\n{csv_line(make_customer(1))}\n")
    assert read_table(spark, str(tmp_path), "survey").first().asDict() == make_customer(
        1
    )


@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER.replace('Gender,Age', 'Age,Gender')}\n{csv_line(make_customer(1))}",
        f"{HEADER}\n{csv_line(make_customer(1, age='old'))}",
        f"{HEADER}\n{csv_line(make_customer(1))},extra",
        f"{HEADER}\n1,Male",
    ],
    ids=["header", "number", "too many fields", "too few fields"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), SURVEY_SCHEMA).collect()
