"""Tests for reading and writing CSV. All file contents are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest

from marketloom import quality
from marketloom.sources.csv_files import (
    CsvSource,
    read_written_csv,
    read_csv,
    write_csv,
)
from marketloom.sources.parquet_files import create_table
from marketloom.sources.text_lines import read_numbered_lines
from tests.building import EDGE_CASE_STRINGS, parse_timestamp
from tests.comparing import assert_rows_equal


@pytest.fixture
def file_with(tmp_path):
    def write_file(text, name="raw data.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


@pytest.fixture
def every_file_is_large(settings, as_on_a_cluster):
    settings({"spark.sql.files.maxPartitionBytes": "4000"})


def test_written_csv_round_trips_through_python_csv_reader(spark, tmp_path):
    records = [(text, text) for text in EDGE_CASE_STRINGS]
    df = spark.createDataFrame(records, "a string, b string")
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as stream:
        assert list(map(tuple, csv.reader(stream))) == [("a", "b"), *records]


def test_single_column_preserves_null_and_blank_rows(spark, tmp_path):
    df = spark.createDataFrame([(None,), (" ",), ("x",)], "only string")
    write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(read_written_csv(df, str(tmp_path / "out")), df)


def test_casts_by_column_name_and_passes_through_unknown_columns(spark, file_with):
    path = file_with(
        '﻿when,extra.note,id,count\r\n2024-07-02 14:23:56,"a\r\nb",007,3.0\r\n'
    )
    df = read_csv(
        spark, path, {"id": "string", "count": "int", "when": "timestamp_ntz"}
    )
    assert df.columns == ["when", "extra.note", "id", "count"]
    assert_rows_equal(
        df, [(parse_timestamp("2024-07-02 14:23:56"), "a\r\nb", "007", 3)]
    )


def test_null_tokens_match_exactly_and_may_be_quoted(spark, file_with):
    path = file_with('a,b\nNA,"N/A"\nNULL,null\nNaN,""\n NA,na\n')
    assert_rows_equal(read_csv(spark, path, {}), [(None, None)] * 3 + [(" NA", "na")])


def test_malformed_values_become_null_and_are_counted_during_write(
    spark, file_with, tmp_path, caplog
):
    path = file_with('price,when\n1.50,2024-02-30\ncheap",NA\n2\n')

    def write_and_truncate_source(df):
        stored_df = create_table(df, str(tmp_path / "stored"))
        file_with("")
        return stored_df

    loaded_df = CsvSource(
        spark, path, {"price": "decimal(18,2)", "when": "timestamp_ntz"}
    ).load(write_and_truncate_source)
    assert_rows_equal(
        loaded_df, [(Decimal("1.50"), None), (None, None), (Decimal("2.00"), None)]
    )
    assert "{'price': 1, 'when': 1}" in caplog.text and "2 records" in caplog.text


def test_undeclared_types_are_inferred_from_all_values(spark, file_with, tmp_path):
    int64_overflow = str(2**63)
    path = file_with(
        "item_id,a,b,c,d,e,f,g\n"
        f"007, +1 ,1,2024-07-02,1,, True,{int64_overflow}\n008,-{int64_overflow},2.5E1,,x,,false,-Inf\n009,NA,.5,,,,,\n"
    )
    assert_rows_equal(
        quality.infer_raw_schema(spark, str(tmp_path)).drop("table_name"),
        [
            ("item_id", "string", False, 3, None, None),
            ("a", "bigint", True, 2, -(2.0**63), 1.0),
            ("b", "double", True, 3, 0.5, 25.0),
            ("c", "string", True, 1, None, None),
            ("d", "string", True, 2, None, None),
            ("e", "double", True, 0, None, None),
            ("f", "boolean", True, 2, None, None),
            ("g", "double", True, 2, float("-inf"), 2.0**63),
        ],
    )
    first_row = (
        read_csv(spark, path, {"item_id": "string"}, infer_others=True)
        .sort("item_id")
        .first()
    )
    assert first_row == ("007", 1, 1.0, "2024-07-02", "1", None, True, 2.0**63)


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "raw.csv.gz").write_bytes(gzip.compress(b'a,b\r\n1,"x\ny"\r\n'))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "raw.csv.gz"), {"a": "int"}), [(1, "x\ny")]
    )


def test_unions_files_by_column_name(spark, file_with, tmp_path):
    file_with("a,b\n1,x\n", "one.csv")
    file_with("b,a\r\ny,2\r\n", "two.csv")
    file_with("c,a\nz,3\n", "three [new].csv")
    df = read_csv(spark, str(tmp_path), {"a": "int"})
    assert_rows_equal(
        df.select("a", "b", "c"), [(1, "x", None), (2, "y", None), (3, None, "z")]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_large_file_is_split_across_partitions(
    spark, tmp_path, every_file_is_large, ending, line_breaks
):
    texts = [text[:40] for text in EDGE_CASE_STRINGS if line_breaks or "\n" not in text]
    texts += ['\n\n"\n,\n'] * line_breaks
    records = [(text, str(index), text) for index, text in enumerate(texts * 60)]
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, lineterminator=ending).writerows([("a", "n", "b"), *records])
    df = CsvSource(spark, str(tmp_path / "large.csv"), missing=()).fields
    assert df.rdd.getNumPartitions() > 4
    assert_rows_equal(df, [[value or None for value in record] for record in records])


def test_unescaped_quote_does_not_consume_rest_of_large_file(
    spark, file_with, every_file_is_large
):
    path = file_with('a,b\n1,6" nail\n2,"x\ny"\n3,z\n')
    assert_rows_equal(
        read_csv(spark, path, {"a": "int"}), [(1, '6" nail'), (2, "x\ny"), (3, "z")]
    )


IRREGULAR_FILES = {
    'a,b,c,d\n1,5" disk,"two\nlines",7" tall\n2,y,z,w\n': [
        ("1", '5" disk', "two\nlines", '7" tall'),
        ("2", "y", "z", "w"),
    ],
    "a\n1\n  \n2\n": [("1",), ("  ",), ("2",)],
    'a,b\r\n1,x\n2,"p\nq"\n3,z\n': [("1", "x"), ("2", "p\nq"), ("3", "z")],
    'a,b\n4,x\r\n5,"p\nq"\r\n6,z\n': [("4", "x"), ("5", "p\nq"), ("6", "z")],
    'a,b\n1,"x\ny"\n2,"never closed\n3,z\n': [
        ("1", "x\ny"),
        ("2", '"never closed'),
        ("3", "z"),
    ],
    'a,b\n"1\n2","3\n4"\n\n5,"""\n"""': [("1\n2", "3\n4"), ("5", '"\n"')],
    '\r\n\n\n\n\n\n\n\na,b\na,b\n"x"y,z,surplus\n': [("a", "b"), ("xy", "z")],
}


@pytest.mark.parametrize("block_bytes", [6, 2**27])
def test_parsing_is_independent_of_split_size(
    spark, file_with, tmp_path, settings, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    for index, content in enumerate(IRREGULAR_FILES):
        file_with(content, f"{index}.csv")
    padded_rows = [
        (*row, None, None, None)[:4]
        for rows in IRREGULAR_FILES.values()
        for row in rows
    ]
    assert_rows_equal(read_csv(spark, str(tmp_path), {}), padded_rows)


def test_unescaped_quote_parsing_matches_python_csv_across_partitions(
    spark, file_with, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    fragments = [*'""",,xé \n', "\r\n"] * 90 + ["1,2\n" * 250]
    sampled_fragments = random.Random(3).choices(fragments, k=6000)
    content = "a,b,c\n" + "".join(sampled_fragments) + 'x"\n'
    _, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
    df = read_csv(spark, file_with(content), {})
    assert df.rdd.getNumPartitions() > 4
    assert_rows_equal(
        df, [[value or None for value in (*row, "", "")[:3]] for row in records]
    )


def test_rejects_malformed_header(spark, file_with):
    with pytest.raises(ValueError, match="malformed"):
        read_csv(spark, file_with("a,b\r1,2\r"), {})


def test_preserves_line_numbers_across_partitions(
    spark, file_with, tmp_path, every_file_is_large
):
    lines_by_file = {
        "a.csv": [f"line {n}" * (n % 3) for n in range(1, 3001)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        file_with("\r\n".join(lines) + "\r\n", name)
    expected = [
        (name, n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, 1)
    ]
    assert_rows_equal(read_numbered_lines(spark, str(tmp_path)), expected)
