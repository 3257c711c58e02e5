"""Tests that tasks hold only one piece of a CSV block in memory. Malformed inputs are synthetic."""

from __future__ import annotations

import io
import random
import tracemalloc
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest

from ledgerlake.sources import csv_blocks, csv_dialect, csv_records
from ledgerlake.sources.csv_blocks import BLOCK_SETTING, read_blocks, blocks_from_bodies
from ledgerlake.sources.csv_records import count_records, describe_columns, read_records
from tests.by_hand import CsvFile
from tests.support import to_multiset, put

BOM = csv_dialect.BOM.encode()
# A single non-BMP character makes Python store the whole string at four bytes per character.
LINE = '1234567;"a;b";🔧 and some more words to fill the line\n'.encode()


def _random_bodies(count: int, seed: int) -> list[bytes]:
    rng = random.Random(seed)
    tokens = [
        b"1",
        b"2.5",
        b"a",
        b";",
        b'"',
        b';"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\0",
    ]
    tokens += [BOM, b"\xe0", b"\xc3\xa8"]
    prefixes = [b"", BOM, b"a;b\n", BOM + b'"a";b\r', b'\n\r\na;"b\n"\r\n']
    texts = (b"".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(count))
    return [rng.choice(prefixes) + text for text in texts]


def _measure_peak_memory(func) -> tuple[object, int]:
    """Call ``func`` and return its result and peak Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("reader", "inputs", "records_at"),
    [(count_records, [], 3), (describe_columns, [0], 5)],
)
def test_block_parsing_peak_memory_is_below_block_size(
    frame, monkeypatch, reader, inputs, records_at
):
    actions = []
    expand_files = csv_blocks.expand_files

    def capture_action(files, action, *args):
        actions.append(action)
        return expand_files(files, action, *args)

    monkeypatch.setattr(csv_blocks, "expand_files", capture_action)
    reader(blocks_from_bodies(frame([], "body binary")), [])
    body = b"a;b;c\n" + LINE * 300_000

    results, peak_bytes = _measure_peak_memory(lambda: list(actions[0](body, *inputs)))

    assert sum(sum(columns[records_at]) for columns in results) == 300_000
    assert peak_bytes < len(body)


@pytest.mark.parametrize(("piece_bytes", "block_bytes"), [(1, 1_000), (7, 40)])
def test_incremental_parsing_matches_whole_file_parsing(
    store, frame, configure, monkeypatch, piece_bytes, block_bytes
):
    bodies = [
        *_random_bodies(300, seed=piece_bytes),
        b"a;b\n1;1\n2;2\n3;3\n4;\n2.5;x\n",
    ]
    files = {f"file {i}": body for i, body in enumerate(bodies)}
    whole_file_blocks = blocks_from_bodies(
        frame(files.items(), "object_key string, body binary")
    )
    readers = (count_records, describe_columns)
    expected = [
        to_multiset(reader(whole_file_blocks, ["object_key"])) for reader in readers
    ]

    put(store, files)
    configure(BLOCK_SETTING, block_bytes)
    monkeypatch.setattr(csv_blocks, "_PIECE_BYTES", piece_bytes)
    blocks = read_blocks(store, store.list_files())

    assert [
        to_multiset(reader(blocks, ["object_key"])) for reader in readers
    ] == expected
    assert to_multiset(read_records(blocks, ["object_key"], ["a", "b"])) == to_multiset(
        (
            file.key,
            record_no,
            len(record) != len(file.header),
            *file.values(record, ["a", "b"]),
        )
        for file in map(CsvFile, files, bodies)
        for record_no, record in enumerate(file.records, 1)
    )


def test_chunk_summary_peak_memory_is_below_chunk_size(store):
    body = LINE * 300_000
    put(store, {"t": body})

    summary, peak_bytes = _measure_peak_memory(
        lambda: csv_blocks._summarize_chunk(store.tree, "t", 0, len(body), ";")
    )

    assert summary[:2] == (0, (300_000, len(LINE) - 1, False))
    assert peak_bytes < len(body)


@pytest.mark.parametrize("piece_bytes", [1, 9])
def test_incremental_summary_matches_whole_chunk_summary(
    store, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_blocks, "_PIECE_BYTES", piece_bytes)
    for body in _random_bodies(1_000, seed=piece_bytes):
        put(store, {"t": body})
        for chunk_no in range(len(body) // 40 + 1):
            start, lines = csv_blocks.read_lines_in_range(
                io.BytesIO(body), chunk_no * 40, chunk_no * 40 + 40
            )
            lines = lines if start else csv_blocks._replace_bom_with_newlines(lines)
            expected = [
                csv_dialect.outline(quote + lines) if lines else None
                for quote in (b"", b'"')
            ]
            assert csv_blocks._summarize_chunk(store.tree, "t", chunk_no, 40, ";") == (
                start,
                *expected,
            )


def _capture_reader_task(reader, frame, monkeypatch):
    """Return a function that runs the reader's task in-process on file bodies and counts output rows."""
    files_df = frame([], "body binary")
    map_in_arrow = Mock()
    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow)
    reader(blocks_from_bodies(files_df), [])

    def run_task(bodies: list[bytes]) -> int:
        zeros = [0] * len(bodies)
        batch = pa.record_batch(
            {"body": bodies, "block_no": zeros, "records_before": zeros}
        )
        return sum(
            result.num_rows for result in map_in_arrow.call_args.args[0]([batch])
        )

    return run_task


@pytest.mark.parametrize(
    "reader", [count_records, describe_columns, partial(read_records, columns=["a"])]
)
def test_small_files_use_one_parser_per_distinct_header(frame, monkeypatch, reader):
    parser = Mock(wraps=csv_records.read_values)
    monkeypatch.setattr(csv_records, "read_values", parser)
    assert (
        _capture_reader_task(reader, frame, monkeypatch)([b"a\n1\n", b'b\n"2"'] * 100)
        == 200
    )
    assert parser.call_count == 2


def test_small_file_buffering_is_bounded_by_piece_size():
    body, piece_bytes = b"a;b;c\n" + LINE, 1_000
    pieces = list(csv_blocks._coalesce_small_blocks([body] * 500, piece_bytes, ";"))
    assert sorted(index for indices, _ in pieces for index in indices) == list(
        range(500)
    )
    assert max(len(piece.body) for _, piece in pieces) < piece_bytes + len(body)


def test_coalescing_small_files_does_not_change_results(frame, monkeypatch):
    values = [
        b"",
        b"1",
        b"01",
        b"2.5",
        b"True",
        b"2024-02-29",
        b"2023-02-29",
        b'"open',
        b"\xe0",
    ]
    bodies = [
        b"a;b\n%s;\n%s;1" % (first, second) for first in values for second in values
    ]
    bodies += _random_bodies(500, seed=0)
    keys = [None, "twice", "twice", *map(str, range(len(bodies) - 3))]
    blocks = blocks_from_bodies(
        frame(zip(keys, bodies), "object_key string, body binary")
    )
    record_reader = partial(read_records, columns=["a", "b"])
    readers = (count_records, describe_columns, csv_records.read_headers, record_reader)

    coalesced_results = [
        to_multiset(reader(blocks, ["object_key"])) for reader in readers
    ]
    monkeypatch.setattr(csv_blocks, "_SHORT_BLOCKS", csv_blocks._PIECE_BYTES + 1)

    assert [
        to_multiset(reader(blocks, ["object_key"])) for reader in readers
    ] == coalesced_results
