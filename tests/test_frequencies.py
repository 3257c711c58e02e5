"""Tests that column profiles are exact and partition size stays bounded as the table grows."""

from __future__ import annotations

import re

from ledgerlake.operators import frequencies
from ledgerlake.reports.quality import raw_column_profile
from tests.support import to_multiset


def test_profile_partition_count_scales_with_table_size(spark, capsys):
    def count_shuffle_partitions(num_rows: int) -> int:
        df = spark.range(0, num_rows, 1, 1)
        df = df.selectExpr("'a' AS client_id", "rpad(string(id), 20000, 'x') AS note")
        raw_column_profile(df, ["note"]).explain()
        shuffle, scan = capsys.readouterr().out.rpartition("Exchange")[2].split("\n", 1)
        assert not re.search("Aggregate|Sort", scan)
        return int(re.search(r"value#\d+, (\d+)\)", shuffle)[1])

    assert count_shuffle_partitions(30_000) == 3 * count_shuffle_partitions(10_000)


def test_merges_partial_counts_across_runs_and_tasks(frame, configure, monkeypatch):
    monkeypatch.setattr(frequencies, "_RUN_BYTES", 100)
    monkeypatch.setattr(frequencies, "TASK_BYTES", 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    notes = ["b", None, "", "  ", "è🔧x", "a", "b", "a", "A"] * 5
    rows = [*(("t", note, None) for note in notes), ("T", "z", "1"), (None, None, "")]
    df = frame(rows, "client_id string, note string, value string").coalesce(1)

    assert to_multiset(raw_column_profile(df, ["note", "value"])) == to_multiset(
        [
            ("t", "note", 45, 5, 10, 6, 3, "a", 10),
            ("t", "value", 45, 45, 0, 0, None, None, 0),
            ("T", "note", 1, 0, 0, 1, 1, "z", 1),
            ("T", "value", 1, 0, 0, 1, 1, "1", 1),
            (None, "note", 1, 1, 0, 0, None, None, 0),
            (None, "value", 1, 0, 1, 1, 0, "", 1),
        ]
    )
    assert not to_multiset(raw_column_profile(df.limit(0), ["note"]))
