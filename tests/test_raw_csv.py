"""Tests for the raw CSV dialect, reader and writer. The malformed inputs are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from ledgerlake.sources import csv_blocks, csv_dialect
from ledgerlake.sources.csv_blocks import (
    BLOCK_SETTING,
    BlockTable,
    read_blocks,
    blocks_from_bodies,
)
from ledgerlake.sources.csv_records import describe_columns, read_headers, read_records
from ledgerlake.sources.raw_csv import (
    MAX_COLUMNS_SETTING,
    read_raw_csv,
    build_schema,
    write_raw_csv,
)
from tests import awkward_tables
from tests.by_hand import CsvFile, parse_csv_rows
from tests.support import to_multiset, read_files_on_disk, put

BOM = csv_dialect.BOM.encode()


def _random_files(count: int, max_tokens: int, seed: int) -> dict[str, bytes]:
    """Return the edge-case CSV files plus random ones, each with and without a valid header."""
    rng = random.Random(seed)
    tokens = [b"a", b"b ", b";", b'"', b';"', b'""', b"\n", b"\r\n", b"\r", b"\0", BOM]
    tokens += [b"\xe0", b"\xe2\x82", b"\xc3\xa8"]
    texts = [
        b"".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]
    bodies = [
        rng.choice([b"", BOM]) + header + text
        for text in texts
        for header in (b"", b"A;c\n")
    ]
    return {
        f"file {n}": body
        for n, body in enumerate([*awkward_tables.CSV_BODIES, *bodies])
    }


def _assert_matches_stdlib_parser(blocks: BlockTable, files: dict[str, bytes]) -> None:
    columns = ["a", "b ", "\N{REPLACEMENT CHARACTER}", "", "c"]
    parsed_files = [CsvFile(key, body) for key, body in files.items()]
    assert to_multiset(read_headers(blocks, ["object_key"])) == to_multiset(
        (file.key, file.header) for file in parsed_files if file.header
    )
    assert to_multiset(read_records(blocks, ["object_key"], columns)) == to_multiset(
        (
            file.key,
            record_no,
            len(record) != len(file.header),
            *file.values(record, columns),
        )
        for file in parsed_files
        for record_no, record in enumerate(file.records, 1)
    )
    columns_df = describe_columns(blocks, ["object_key"], pool_repeats=True)
    assert to_multiset(
        columns_df.select("object_key", "column_name", "file_count")
    ) == to_multiset(
        (file.key, name, 1) for file in parsed_files for name in set(file.header)
    )


def test_parsing_random_input_matches_stdlib_parser(frame):
    files = _random_files(3_000, 14, seed=1)
    blocks = blocks_from_bodies(frame(files.items(), "object_key string, body binary"))
    _assert_matches_stdlib_parser(blocks, files)


@pytest.mark.parametrize("block_bytes", [1, 7, 40])
def test_block_splitting_preserves_records_and_record_numbers(
    store, configure, block_bytes
):
    files = _random_files(150, 70, seed=block_bytes)
    put(store, files)
    configure(BLOCK_SETTING, block_bytes)
    blocks = read_blocks(store, store.list_files())
    assert blocks.table.count() > len(files)
    _assert_matches_stdlib_parser(blocks, files)


def test_reads_headers_of_any_length_without_records(store, monkeypatch):
    monkeypatch.setattr(csv_blocks, "_HEADER_GUESS_BYTES", 1)
    files = _random_files(300, 40, seed=2)
    put(store, files)
    blocks = csv_blocks.read_header_blocks(store, store.list_files())
    headers = ((key, CsvFile(key, body).header) for key, body in files.items())
    assert to_multiset(read_headers(blocks, ["object_key"])) == to_multiset(
        entry for entry in headers if entry[1]
    )
    assert read_records(blocks, [], []).count() == 0


def test_reads_value_spanning_many_blocks(store, configure):
    configure(BLOCK_SETTING, 50_000)
    put(store, {"t/a": 'a;b\nx;"' + 'a""\n;' * 200_000 + '"\ny;z\n'})
    assert to_multiset(read_raw_csv(store, "t/")) == to_multiset(
        [("x", 'a"\n;' * 200_000), ("y", "z")]
    )


def test_nul_bytes_in_long_values_do_not_mask_separators():
    rows = [("x" * (20 + n % 9) + "\0", "y" * 20 + "\x01\x03\0") for n in range(50_000)]
    body = "a;b\n" + "".join(f'{a};"{b}"\n' for a, b in rows)
    parsed = csv_dialect.read_values(body.encode(), 2, [0, 1])
    assert list(zip(*(column.to_pylist() for column in parsed.values.values()))) == rows


def test_written_files_have_bom_and_header_and_round_trip(store, frame):
    rng = random.Random(3)
    tokens = [text for text in awkward_tables.TEXTS[:-1] if text]
    rows = [tuple("".join(rng.choices(tokens, k=2)) for _ in "ab") for _ in range(300)]
    df = frame(rows, "a string, `b.c` string").repartition(3)

    write_raw_csv(df, store, "t")

    files = read_files_on_disk(store)
    assert sorted(files) == [f"t.csv/t.000000{part_no}" for part_no in range(3)]
    assert all(body.startswith(BOM + b"a;b.c\n") for body in files.values())
    assert to_multiset(
        row for body in files.values() for row in parse_csv_rows(body)[1:]
    ) == to_multiset(rows)
    assert to_multiset(read_raw_csv(store, "t.csv/")) == to_multiset(rows)


def test_write_overwrites_existing_dataset(spark, store):
    write_raw_csv(spark.range(0, 40, 1, 4), store, "t")
    write_raw_csv(spark.range(0, 2, 1, 1), store, "t")
    assert to_multiset(read_raw_csv(store, "t.csv/", infer=True)) == to_multiset(
        [(0,), (1,)]
    )
    write_raw_csv(spark.range(0), store, "t")
    assert set(read_files_on_disk(store).values()) == {BOM + b"id\n"}


def test_write_preserves_unrelated_files_in_folder(spark, store):
    put(store, {"t.csv/t.notes": "kept"})
    write_raw_csv(spark.range(1), store, "t")
    assert read_files_on_disk(store)["t.csv/t.notes"] == b"kept"


def test_empty_dataframe_writes_header_only(spark, store):
    write_raw_csv(spark.range(0), store, "t")
    assert read_files_on_disk(store) == {"t.csv/t.0000000": BOM + b"id\n"}


def test_single_column_nulls_and_binary_values_round_trip(store, frame):
    df = frame([(None,), (b"\x00;\xff",), (None,)], "value binary")
    write_raw_csv(df, store, "t")
    assert to_multiset(read_raw_csv(store, "t.csv/", df.schema)) == to_multiset(df)


def test_merges_columns_by_name_and_infers_types_from_all_files(store):
    put(store, {"t/a": "ID;CODE;DAY;N\n1;7;2024-02-29;1\n"})
    put(store, {"t/b": "n;code;id;ID\r\n2.5;007;2;3\r\n"})
    df = read_raw_csv(store, "t/", infer=True)
    assert df.schema.toDDL() == "id BIGINT,n DOUBLE,code STRING,day DATE,id_2 BIGINT"
    assert to_multiset(df) == to_multiset(
        [(1, 1.0, "7", date(2024, 2, 29), None), (2, 2.5, "007", None, 3)]
    )


def test_column_names_do_not_collide_with_internal_columns(store, frame):
    names = ["object_key", "malformed", "record_no", "col", "pos", "dataset", "prefix"]
    write_raw_csv(
        frame([range(7)], ", ".join(f"{name} int" for name in names)), store, "t"
    )
    assert to_multiset(read_raw_csv(store, "t.csv/", infer=True)) == to_multiset(
        [range(7)]
    )


@pytest.mark.parametrize(
    ("body", "problem"),
    [("id\n1\n1;2\n", "record 2 of t/a"), ("id\nx\n", "id doesn't fit")],
)
def test_strict_reader_raises_on_invalid_records(store, body, problem):
    put(store, {"t/a": body})
    with pytest.raises(PySparkException, match=problem):
        read_raw_csv(store, "t/", StructType.fromDDL("id int")).collect()


def test_bare_carriage_return_ends_record_unless_quoted(store):
    put(store, {"t/a": 'a\r1\r"2\r3"\n'})
    assert to_multiset(read_raw_csv(store, "t/")) == to_multiset([("1",), ("2\r3",)])


def test_max_columns_limit_is_configurable(store, configure):
    put(store, {"t/a": ";".join(f"c{index}" for index in range(4_097))})
    columns_df = describe_columns(read_blocks(store, store.list_files()), [])
    with pytest.raises(ValueError, match=MAX_COLUMNS_SETTING):
        build_schema(columns_df, infer=False)
    configure(MAX_COLUMNS_SETTING, 5_000)
    assert len(build_schema(columns_df, infer=False)) == 4_097
