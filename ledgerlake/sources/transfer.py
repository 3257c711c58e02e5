"""Distributed byte-for-byte file copies and comparisons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by

from ledgerlake.scratch import materialize_with_metrics
from ledgerlake.sources.manifest import Manifest, for_each_file
from ledgerlake.sources.store import Store

log = logging.getLogger(__name__)


def copy_files(
    manifest: Manifest,
    source: Store,
    target: Store,
    keep_going: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Copy each ``object_key`` in ``source`` to its ``dest_key`` in ``target``.

    When several files share a destination, only the greatest key is copied, matching the result of
    copying them all in listing order. Returns one row per ``dest_key`` with ``copied_from``, that
    file's ``keep`` columns and ``error``. The result is materialized, so reading it never repeats
    the copies.

    A failed copy fails the job unless ``keep_going`` is set, in which case it is recorded in
    ``error``.
    """
    source_tree = source.tree
    target_tree = target.tree

    def copy_file(key: str, dest_key: str) -> tuple[str | None]:
        try:
            target_tree.copy_from(source_tree, key, dest_key)
        except (OSError, ValueError) as error:
            if not keep_going:
                raise
            return (f"{type(error).__name__}: {error}",)
        return (None,)

    passthrough_columns = (max_by(name, "object_key").alias(name) for name in keep)
    copies = manifest.files.groupBy("dest_key").agg(
        F.max("object_key").alias("copied_from"), *passthrough_columns
    )
    copies = manifest.with_files(copies).spread("dest_key")
    results, metrics = materialize_with_metrics(
        for_each_file(
            copies, copy_file, ["copied_from", "dest_key"], "error string", waits=True
        ),
        tried=count("*"),
        failed=count("error"),
    )
    if not metrics["failed"]:
        # A null literal lets the optimizer eliminate joins that only look for failed copies.
        return results.withColumn("error", lit(None).cast("string"))
    log.warning("%(failed)d of %(tried)d copies failed", metrics)
    return results


def compare_files(
    pairs: Manifest, store: Store, other_store: Store, other_key_column: str
) -> DataFrame:
    """Add a ``same`` column indicating whether each pair of files is byte-identical.

    Compares ``object_key`` with the file named in ``other_key_column``. The result is null if that
    file is missing.
    """
    tree, other_tree = store.tree, other_store.tree

    def compare_contents(key: str, other_key: str | None) -> tuple[bool | None]:
        other_entry = None if other_key is None else other_tree.stat(other_key)
        if other_entry is None:
            return (None,)
        if other_entry.size_bytes != tree.stat(key).size_bytes:
            return (False,)
        return (
            all(
                a == b
                for a, b in zip_longest(tree.chunks(key), other_tree.chunks(other_key))
            ),
        )

    files = pairs.spread("object_key")
    return for_each_file(
        files, compare_contents, ["object_key", other_key_column], "same boolean"
    )
