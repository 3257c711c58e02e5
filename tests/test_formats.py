"""Tests for content-based format detection of uploads. All test files are synthetic."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import zipfile
from decimal import Decimal

import pyarrow as pa
import pytest

from ledgerlake.plans.conversion import convert_uploads
from ledgerlake.plans.landed import read_landed_table
from ledgerlake.queries.raw_zone import classify_landed_formats
from ledgerlake.reports.formats import classify_formats
from ledgerlake.sources import foreign_records
from ledgerlake.sources.csv_blocks import BLOCK_SETTING
from ledgerlake.sources.unpacking import unpack_bodies, unpack_files
from tests import by_hand
from tests.support import (
    to_multiset,
    make_clean_table,
    read_files_on_disk,
    parquet_bytes,
    put,
)

CSV_TEXT = "id;città;amount\n" + "".join(
    f"{number};Roma;{number},50\n" for number in range(40)
)
MULTILINE_FIELD = '"' + 'a line; with "" and, more\n\n' * 9 + '"'
COLUMNS = (
    "format",
    "compression",
    "encoding",
    "separator",
    "has_header",
    "record_count",
)


def _expected_csv(compression="none", encoding="utf-8", separator=";", has_header=True):
    return "csv", compression, encoding, separator, has_header, 40


def _make_zip(*bodies: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for index, body in enumerate(bodies):
            archive.writestr(str(index), body)
    return buffer.getvalue()


def _expected_non_csv(file_format, compression="none", encoding=None):
    return file_format, compression, encoding, None, None, None


FORMAT_CASES = {
    "plain": (CSV_TEXT.encode("utf-8-sig"), _expected_csv()),
    "latin": (CSV_TEXT.encode("latin-1"), _expected_csv(encoding="iso-8859-1")),
    "late latin": (
        CSV_TEXT.encode()[:-3] + b"\xe0\n",
        _expected_csv(encoding="iso-8859-1"),
    ),
    "wide": (CSV_TEXT.encode("utf-16"), _expected_csv(encoding="utf-16le")),
    "tabs": (CSV_TEXT.replace(";", "\t").encode(), _expected_csv(separator="\t")),
    "bars": (CSV_TEXT.replace(";", "|").encode(), _expected_csv(separator="|")),
    "commas": (b"id,note\r\n" + b'1,"a;b,c"\r\n' * 40, _expected_csv(separator=",")),
    "ragged": (b"a;b;c;d\n" + b"1;2;3\n" * 40, _expected_csv()),
    "no header": (b"Roma;12,50\n" * 40, _expected_csv(has_header=False)),
    "gzip": (
        gzip.compress(CSV_TEXT.encode("utf-16")),
        _expected_csv("gzip", "utf-16le"),
    ),
    "bz2": (bz2.compress(CSV_TEXT.encode()), _expected_csv("bz2")),
    "xz": (lzma.compress(CSV_TEXT.encode()), _expected_csv("xz")),
    "zstd": (
        pa.compress(CSV_TEXT.encode(), "zstd", asbytes=True),
        _expected_csv("zstd"),
    ),
    "zip": (_make_zip(CSV_TEXT.encode()), _expected_csv("zip")),
    "two in a zip": (_make_zip(b"a", b"b"), _expected_non_csv("zip")),
    "cut-off zip": (
        _make_zip(CSV_TEXT.encode())[:-30],
        _expected_non_csv("damaged", "zip"),
    ),
    "wide, no BOM": (CSV_TEXT.encode("utf-16be"), _expected_csv(encoding="utf-16be")),
    "notes": (
        ("id;note;n\n" + f'1;{MULTILINE_FIELD};5" pipe\n' * 40).encode(),
        _expected_csv(),
    ),
    "packed notes": (
        gzip.compress(
            ("a;b\n" + f"{MULTILINE_FIELD};{MULTILINE_FIELD}\n" * 40).encode()
        ),
        _expected_csv("gzip"),
    ),
    "long lines": (
        bz2.compress(("a;b\n" + f"1;{'è' * 200}\n" * 40).encode()),
        _expected_csv("bz2"),
    ),
    "one column": (b"\n" * 120 + b"amount\n" + b"12,50\n" * 40, _expected_csv()),
    "years": (b"account;2022;2023\n" + b"Cash;1200;3,50\n" * 40, _expected_csv()),
    "years as data": (b"Cash;2022\n" * 40, _expected_csv(has_header=False)),
    "codes as data": (b"CM-7;Roma\n" * 40, _expected_csv(has_header=False)),
    "cut off": (
        gzip.compress(CSV_TEXT.encode())[:-20],
        _expected_non_csv("damaged", "gzip"),
    ),
    "parquet": (
        parquet_bytes(make_clean_table(("a", 1, "t"))),
        _expected_non_csv("parquet"),
    ),
    "json": (
        b'[\n {"a": 1, "b": 2},\n {"a": 3, "b": 4}\n]',
        _expected_non_csv("json", encoding="utf-8"),
    ),
    "jsonl": (b'{"a": 1, "b": 2}\n' * 40, _expected_non_csv("jsonl", encoding="utf-8")),
    "xml": (
        b'<?xml version="1.0"?>\n<a>1,2</a>',
        _expected_non_csv("xml", encoding="utf-8"),
    ),
    "prose": (
        b"Dear all,\nthe export is late\nRegards\n",
        _expected_non_csv("text", encoding="utf-8"),
    ),
    "noise": (bytes(range(256)), _expected_non_csv("binary")),
    "blank": (b"\xef\xbb\xbf\r\n", _expected_non_csv("empty")),
    "empty": (b"", _expected_non_csv("empty")),
}


@pytest.mark.parametrize("block_bytes", [50, 10**6])
@pytest.mark.parametrize("source", ["table", "store"])
def test_detects_format_from_full_file_content(
    store, frame, configure, source, block_bytes
):
    configure(BLOCK_SETTING, block_bytes)
    bodies = {name: body for name, (body, _) in FORMAT_CASES.items()}
    put(store, bodies)
    if source == "store":
        blocks = unpack_files(store, store.list_files())
    else:
        blocks = unpack_bodies(frame(bodies.items(), "object_key string, body binary"))

    rows = classify_formats(blocks).collect()

    actual = {row.object_key: tuple(row[column] for column in COLUMNS) for row in rows}
    assert actual == {name: expected for name, (_, expected) in FORMAT_CASES.items()}
    conforming_keys = {
        row.object_key for row in rows if row.fits_raw_dialect is not False
    }
    assert conforming_keys == {"plain", "notes", "one column", "years"}


def test_upload_conversion_is_idempotent_and_reports_errors(
    store, new_store, configure, monkeypatch
):
    configure(BLOCK_SETTING, 20)
    monkeypatch.setattr(foreign_records, "_READ_CHARS", 7)
    monkeypatch.setattr(foreign_records, "_BATCH_RECORDS", 2)
    bodies = {
        "csv": _make_zip(
            'B,A,a\n"x,\ny", città ,no\nragged\n,,no\n4,,\n'.encode("latin-1")
        ),
        "array": '\n[{"A": 1.50, "a": 2}, 17, {"b": "]\\n"}, {"a": 1e3} ]\n'.encode(
            "utf-16"
        ),
        "lines": gzip.compress(b'{"a": "007"}\r\n\n')
        + gzip.compress(b'{"b": true, "a": ""}'),
        "parquet": parquet_bytes(pa.table({"A": [None, Decimal("0.00000010")]})),
        "cut off": b'[{"a": 1}, {"a": 2}, {"a": 3}, {"a"',
        "no header": b"1;2\n",
    }
    upload_store = new_store("uploads")
    put(upload_store, {f"t/raw_data/{name}": body for name, body in bodies.items()})

    for _ in range(2):
        report_df = convert_uploads(
            upload_store, store, table="pairs", columns=["a", "b"]
        )

    landed_df = read_landed_table(
        store, "pairs", ["upload_key", "upload_record_no", "a", "b"]
    )
    assert to_multiset(
        landed_df.selectExpr("substr(upload_key, 12)", "upload_record_no", "a", "b")
    ) == to_multiset(
        [
            ("csv", "1", " città ", "x,\ny"),
            ("csv", "4", None, "4"),
            ("array", "1", "1.50", None),
            ("array", "3", None, "]\n"),
            ("array", "4", "1e3", None),
            ("lines", "1", "007", None),
            ("lines", "2", None, "true"),
            ("parquet", "2", "0.00000010", None),
        ]
    )
    agg_exprs = (
        "count(*)",
        "sum(converted_records)",
        "sum(skipped_records)",
        "count(error)",
    )
    assert tuple(report_df.selectExpr(*agg_exprs).first()) == (6, 8, 1, 1)
    assert sorted(read_files_on_disk(upload_store).values()) == sorted(bodies.values())


def test_valid_landed_files_conform_to_raw_dialect(spark, sample_dir):
    rows_by_key = {
        row.object_key: row
        for row in classify_landed_formats(spark, sample_dir).collect()
    }
    expected_files = list(by_hand.validate_landed_files(sample_dir))
    assert len(rows_by_key) == len(expected_files)
    for key, _, has_bom, column_count, record_count, _, status in expected_files:
        row = rows_by_key[key]
        assert (row.has_bom, row.format == "empty") == (has_bom, status == "empty")
        assert (row.encoding == "iso-8859-1") == (status == "bad_encoding")
        if status == "ok":
            assert (row.fits_raw_dialect, row.column_count, row.record_count) == (
                True,
                column_count,
                record_count,
            )
