"""Plain Python reference implementations of the file queries, run one record at a time."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from os.path import splitext
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_clean_table

ORDERS = "sales_and_accounting_raw"
ORDER_COLUMNS = ["idcommessa", "valore_ordine_raw", "totale_preventivo_commerciale_raw"]
ORDER_COLUMNS += ["customer_code", "order_date_raw", "note"]
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TOO_LARGE = Decimal("9999999999999999.995")
WHITE_SPACE = " \t\n\r\x0b\x0c"


def to_float(text: str | None) -> float | None:
    text = (text or "").replace(",", ".").strip(WHITE_SPACE)
    if re.fullmatch(r"(?i)[+-]?(nan|inf|infinity)", text):
        return float(text)
    if not re.fullmatch(f"{NUMBER}[fFdD]?", text):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(text.rstrip("fFdD")))


def to_cents(text: str | None) -> Decimal | None:
    text = (text or "").replace(",", ".").strip(WHITE_SPACE)
    if not re.fullmatch(NUMBER, text) or Decimal(text).copy_abs() >= TOO_LARGE:
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def to_day(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def parse_csv_rows(body: bytes) -> list[list[str]]:
    text = io.StringIO(body.decode("utf-8-sig", "replace"), newline="")
    return [row for row in csv.reader(text, delimiter=";") if row]


@dataclass
class CsvFile:
    key: str
    body: bytes

    def __post_init__(self):
        self.client, self.name = self.key.split("/")[0], self.key.split("/")[-1]
        self.table = splitext(self.name)[0]
        header, *self.records = parse_csv_rows(self.body) or [[]]
        self.header = [name.lower() for name in header]
        self.good = [record for record in self.records if len(record) == len(header)]

    def values(self, record: list[str], columns: list[str]) -> list[str | None]:
        is_well_formed = len(record) == len(self.header)
        fields = (
            dict(reversed(list(zip(self.header, record)))) if is_well_formed else {}
        )
        return [fields.get(column) or None for column in columns]

    def numbered_header(self) -> list[str]:
        counts = [
            self.header[: index + 1].count(name)
            for index, name in enumerate(self.header)
        ]
        return [
            name if n == 1 else f"{name}_{n}" for name, n in zip(self.header, counts)
        ]


def read_table_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def _read_raw_files(data_dir: Path, pattern: str) -> list[CsvFile]:
    return [
        CsvFile(row["object_key"], row["body"])
        for row in read_table_rows(data_dir, "raw_objects")
        if re.fullmatch(pattern, row["object_key"])
    ]


def landed(data_dir: Path) -> list[CsvFile]:
    return _read_raw_files(data_dir, r"[^/]*/raw_data/.*[^/]")


def get_staged_files(files: list[CsvFile]) -> list[CsvFile]:
    deduped = {
        (file.client, file.name): file
        for file in sorted(files, key=lambda file: file.key)
    }
    return [deduped[name] for name in sorted(deduped)]


def _group_by(files: list[CsvFile], key) -> dict:
    groups = defaultdict(list)
    for file in files:
        groups[key(file)].append(file)
    return groups


def _is_timestamp(text: str) -> bool:
    try:
        datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", text))


def _infer_type(values: list[str]) -> str:
    type_checks = {
        "boolean": lambda text: text in ("True", "False"),
        "bigint": re.compile(r"-?(0|[1-9][0-9]{0,17})").fullmatch,
        "double": re.compile(r"-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?").fullmatch,
        "date": to_day,
        "timestamp": _is_timestamp,
    }
    return next(
        (
            name
            for name, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


def _build_catalog(data_dir: Path):
    tables = _group_by(
        get_staged_files(landed(data_dir)), lambda file: (file.client, file.table)
    )
    for table_key, files in tables.items():
        positions, values = defaultdict(list), defaultdict(list)
        for file in files:
            for index, name in enumerate(file.numbered_header()):
                positions[name].append(index)
                values[name] += [record[index] for record in file.good if record[index]]
        row_count = sum(len(file.good) for file in files)
        for ordinal, name in enumerate(
            sorted(positions, key=lambda name: (min(positions[name]), name)), 1
        ):
            yield table_key, ordinal, name, len(positions[name]), row_count, values[
                name
            ]


def crawl_raw_catalog(data_dir: Path):
    for table_key, _, name, file_count, row_count, values in _build_catalog(data_dir):
        yield *table_key, name, file_count, row_count, len(values)


def register_raw_tables(data_dir: Path):
    for table_key, ordinal, name, _, _, values in _build_catalog(data_dir):
        yield *table_key, ordinal, name, _infer_type(values)


def _iter_order_records(files: list[CsvFile]):
    for file in files:
        for row_number, record in enumerate(
            file.records if file.table == ORDERS else [], 1
        ):
            yield file, row_number, len(record) != len(file.header), file.values(
                record, ORDER_COLUMNS
            )


def read_landed_orders(data_dir: Path):
    for file, row_number, malformed, values in _iter_order_records(landed(data_dir)):
        yield file.key, row_number, file.client, malformed, *values


def read_catalog_table(data_dir: Path):
    for file, row_number, malformed, values in _iter_order_records(
        get_staged_files(landed(data_dir))
    ):
        yield file.client, file.name, row_number, malformed, *values


def _iter_snapshots(data_dir: Path):
    archived_files = _read_raw_files(data_dir, r"[^/]*/historical_raw_data/[^/]*/[^/]+")
    order_files = [file for file in archived_files if file.table == ORDERS]
    latest_files = defaultdict(dict)
    files_by_hour = _group_by(
        order_files, lambda file: (file.client, file.key.split("/")[2])
    )
    for client, hour in sorted(files_by_hour):
        latest_files[client] |= {
            file.name: file for file in files_by_hour[client, hour]
        }
        yield client, hour, list(latest_files[client].values())


def read_archived_orders(data_dir: Path):
    for client, hour, files in _iter_snapshots(data_dir):
        for file, row_number, malformed, values in _iter_order_records(files):
            if not malformed:
                yield client, hour, file.name, row_number, *values[:3]


def backfill_from_raw_history(data_dir: Path):
    for client, hour, files in _iter_snapshots(data_dir):
        for *order, _ in _clean_orders(files, client):
            yield hour, *order, hour[:10].replace("_", "-")


def _parse_upload_records(body: bytes) -> list[list[tuple]]:
    """Parse an upload into records of (name, value) pairs. Order files are identified by header."""
    if body[:2] == b"PK":
        archive = zipfile.ZipFile(io.BytesIO(body))
        body = archive.read(archive.namelist()[0])
    body = {b"\x1f\x8b": gzip.decompress, b"BZ": bz2.decompress}.get(body[:2], bytes)(
        body
    )
    if body[:4] == b"PAR1":
        return [
            list(row.items())
            for row in pq.read_table(pa.BufferReader(body)).to_pylist()
        ]
    if body[:2] in (b"\xff\xfe", b"\xfe\xff"):
        text = body.decode("utf-16")
    elif 0 in body[:2]:
        text = body.decode("utf-16le" if body[0] else "utf-16be")
    else:
        text = body.decode(
            "latin-1" if "\ufffd" in body.decode(errors="replace") else "utf-8-sig"
        )
    if text.lstrip()[:1] in ("[", "{"):
        lines = ",".join(line for line in text.split("\n") if line.strip())
        json_array = text if text.lstrip()[0] == "[" else f"[{lines}]"
        return json.loads(
            json_array, parse_float=str, parse_int=str, object_pairs_hook=list
        )
    delimiter = max(";,|\t", key=text.lstrip().partition("\n")[0].count)
    header, *rows = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    )
    return [list(zip(header, row)) if len(row) == len(header) else [] for row in rows]


def convert_mixed_uploads(data_dir: Path):
    for row in read_table_rows(data_dir, "mixed_uploads"):
        key = row["object_key"]
        try:
            is_landed = re.fullmatch(r"[^/]*/raw_data/.*[^/]", key)
            records = _parse_upload_records(row["body"]) if is_landed else []
        except (ValueError, EOFError, OSError, zipfile.BadZipFile):
            continue
        for row_number, pairs in enumerate(records, 1):
            fields = {
                name.lower(): str(value)
                for name, value in pairs[::-1]
                if value is not None
            }
            if any(values := [fields.get(column) or None for column in ORDER_COLUMNS]):
                yield key, row_number, key.split("/")[0], *values


def load_landed_transactions(data_dir: Path):
    def parse_id(text):
        number = (
            int(text.split(".")[0])
            if re.fullmatch(r"[+-]?[0-9]+(\.0)?", text)
            else None
        )
        return number if number is not None and -(2**63) <= number < 2**63 else None

    def parse_amount(text):
        return (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text)
            else None
        )

    columns = ["transaction_id", "account_id", "customer_id", "posting_date", "amount"]
    parsers = [parse_id, parse_id, parse_id, to_day, parse_amount]
    for file in landed(data_dir):
        for record in file.good if file.table == "transaction_details" else []:
            raw_values = file.values(record, columns)
            parsed_values = [
                text and parse(text) for parse, text in zip(parsers, raw_values)
            ]
            if raw_values[0] and raw_values.count(None) == parsed_values.count(None):
                yield file.client, file.key, *parsed_values


def infer_raw_column_types(data_dir: Path):
    values = defaultdict(list)
    for file in landed(data_dir):
        for index, name in enumerate(file.header):
            values[file.client, file.table, name] += [
                row[index] for row in file.good if row[index]
            ]
    return [
        (*column, _infer_type(column_values))
        for column, column_values in values.items()
    ]


def validate_landed_files(data_dir: Path):
    for file in landed(data_dir):
        ragged_count = len(file.records) - len(file.good)
        checks = {
            "empty": not file.header,
            "bad_encoding": file.body.decode(errors="replace").encode() != file.body,
            "ragged": ragged_count,
            "header_only": not file.records,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        has_bom = file.body.startswith(b"\xef\xbb\xbf")
        yield file.key, file.client, has_bom, len(file.header), len(
            file.records
        ), ragged_count, status


def header_drift_report(data_dir: Path):
    files_with_header = [file for file in landed(data_dir) if file.header]
    for table, files in _group_by(files_with_header, lambda file: file.table).items():
        counts = Counter(tuple(file.header) for file in files)
        baseline_header = min(
            counts, key=lambda header: (-counts[header], ";".join(header))
        )
        for file in files:
            if tuple(file.header) != baseline_header:
                added = ";".join(sorted(set(file.header) - set(baseline_header)))
                missing = ";".join(sorted(set(baseline_header) - set(file.header)))
                yield file.key, file.client, table, added, missing


def _clean_orders(files: list[CsvFile], client: str):
    client_files = [file for file in get_staged_files(files) if file.client == client]
    records = [
        values
        for _, _, malformed, values in _iter_order_records(client_files)
        if not malformed
    ]
    for order_id, value, quote, *_ in records[1:]:
        value = to_float(value)
        if value is not None and (value > 0 or math.isnan(value)):
            yield order_id, value, to_float(quote), client, "2024-01-02"


def landing_to_export_workflow(data_dir: Path):
    files = landed(data_dir)
    for tenant in read_table_rows(data_dir, "tenants"):
        yield from _clean_orders(files, tenant["client_id"])


def parallel_tenant_workflows(data_dir: Path):
    registered_clients = {
        tenant["client_id"] for tenant in read_table_rows(data_dir, "tenants")
    }
    export_counts = Counter(order[3] for order in landing_to_export_workflow(data_dir))
    return {
        (client, table, row_count, export_counts[client] if table == ORDERS else None)
        for (client, table), _, _, _, row_count, _ in _build_catalog(data_dir)
        if client in registered_clients
    }


def _summarize_uploads(data_dir: Path):
    """Yield each tenant's counts of landed files, complete batches and rows exported per run."""
    files, batch_complete = [], {}
    for row in read_table_rows(data_dir, "outbox_files"):
        if row["is_file"]:
            batch = row["client_id"], row["source_system"]
            http_ok = (row["request_status"], row["upload_status"]) == (200, 204)
            is_landed = http_ok and row["body"] is not None and row["file_name"] != ""
            batch_complete[batch] = batch_complete.get(batch, True) and is_landed
            if is_landed:
                files.append(
                    CsvFile(
                        f"{batch[0]}/raw_data/{batch[1]}/{row['file_name']}",
                        row["body"],
                    )
                )
    for client in {client for client, _ in batch_complete}:
        batch_count = sum(
            complete
            for (owner, _), complete in batch_complete.items()
            if owner == client
        )
        export_count = len(list(_clean_orders(files, client))) if batch_count else 0
        yield client, sum(
            file.client == client for file in files
        ), batch_count, export_count


def upload_to_export_run(data_dir: Path):
    return [
        (client, files, batches > 0, rows)
        for client, files, batches, rows in _summarize_uploads(data_dir)
    ]


def process_completed_batches(data_dir: Path):
    return [
        (client, rows, batches)
        for client, _, batches, rows in _summarize_uploads(data_dir)
        if batches
    ]


def _read_clean_files(data_dir: Path):
    for row in read_table_rows(data_dir, "clean_objects"):
        if match := re.fullmatch(r"clean_data/([^/]*)/.*\.parquet", row["object_key"]):
            try:
                table = pq.read_table(pa.BufferReader(row["body"]))
                table = table.rename_columns(
                    [name.lower() for name in table.column_names]
                )
            except pa.ArrowException:
                table = None
            yield row["object_key"], match[1], table


def validate_clean_files(data_dir: Path):
    expected_schema = [
        (field.name.lower(), field.type) for field in make_clean_table().schema
    ]
    for key, folder, table in _read_clean_files(data_dir):
        if table is None:
            yield key, folder, None, None, None, "unreadable"
        elif [(field.name, field.type) for field in table.schema] != expected_schema:
            yield key, folder, table.num_rows, None, None, "wrong_schema"
        else:
            invalid_count = sum(
                value is None or value <= 0
                for value in table["valore_ordine"].to_pylist()
            )
            client_ids = table["client_id_fk"].to_pylist()
            foreign_count = sum(
                client is None or client.lower() != folder for client in client_ids
            )
            status = (
                "foreign_rows"
                if foreign_count
                else "invalid_rows" if invalid_count else "ok"
            )
            yield key, folder, table.num_rows, invalid_count, foreign_count, status


def compact_clean_files(data_dir: Path):
    for _, folder, table in _read_clean_files(data_dir):
        for row in [] if table is None else table.to_pylist():
            yield folder, *(
                row.get(name.lower()) for name in make_clean_table().column_names
            )
