"""File store access that exposes listings, file contents and checksums as DataFrames."""

from __future__ import annotations

import hashlib
import logging
import math
import re
import time
import uuid
from collections import deque
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    count,
    expr,
    lit,
    struct,
    substr,
    unix_millis,
)

from ledgerlake.scratch import (
    get_current_folder,
    literal_frame,
    materialize,
    materialize_with_metrics,
    qualify_path,
)
from ledgerlake.sources.filesystem import (
    INTERNAL_FOLDER,
    FileEntry,
    FileTree,
    OwnedTree,
)
from ledgerlake.sources.manifest import (
    FEW_FOLDERS,
    MIN_TASK_FOLDERS,
    Manifest,
    for_each_file,
    repartition_into_tasks,
)

log = logging.getLogger(__name__)

# Folder names to traverse at each path level. None matches every folder at that level.
Levels = Sequence[Collection[str] | None]

# Time budget for a listing task, after which unvisited subfolders are redistributed across tasks.
WALK_SECONDS = 2.0

_RETIRED_FOLDER = f"{INTERNAL_FOLDER}retired/"
_RETIRED_SCHEMA = "object_key string, version string"
_ENTRY_SCHEMA = (
    "object_key string, size_bytes bigint, last_modified timestamp_ntz, version string"
)


def _file_version(entry: FileEntry | None) -> str | None:
    """Build a version string from size and modification time, used to detect overwrites."""
    if entry is None or entry.size_bytes is None:
        return None
    return f"{entry.size_bytes}-{entry.modified_micros // 1000}"


def _should_descend(folder: str, depth: int, levels: Levels, recursive: bool) -> bool:
    if folder == INTERNAL_FOLDER:
        return False
    if depth >= len(levels):
        return recursive
    return levels[depth] is None or folder.split("/")[depth] in levels[depth]


def _walk(
    tree: FileTree, folders: list[str], levels: Levels, recursive: bool, seconds: float
) -> Iterator[FileEntry]:
    """Yield the files under ``folders``, then any subfolders still unvisited at the deadline."""
    deadline = time.monotonic() + seconds
    pending, visited_count = deque(folders), 0
    while pending and (visited_count < len(folders) or time.monotonic() < deadline):
        folder = pending.popleft()
        visited_count += 1
        depth = folder.count("/")
        for entry in tree.children(folder):
            if entry.size_bytes is not None:
                if depth >= len(levels):
                    yield entry
            elif _should_descend(entry.key, depth, levels, recursive):
                pending.append(entry.key)
    yield from (FileEntry(folder, None, None) for folder in pending)


class Store:
    """A file store rooted at a path accessible to both Spark and ``pyarrow.fs``.

    Files are never physically deleted. Jobs retire (soft-delete) files they no longer need, which
    excludes them from all listings and adds them to a removal list for the store's owner.
    """

    deletes = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tree = FileTree(qualify_path(spark, root))

    def list_files(
        self,
        folders: DataFrame | None = None,
        levels: Levels = (),
        recursive: bool = True,
    ) -> Manifest:
        """List ``object_key``, ``size_bytes``, ``last_modified`` and ``version`` of every file.

        Traversal starts from the keys in the first column of ``folders``, or from the root. Missing
        folders are treated as empty. ``levels`` filters the folders traversed:
        ``(None, ["raw_data"])`` lists the files under ``*/raw_data/``. The listing runs on the
        executors and fans out to more tasks for large trees.
        """
        listing = self._list_all(folders, levels, recursive)
        if not self._has_retired():
            return listing
        # Materialize so a small listing's single task doesn't run the whole anti-join, as there
        # may be many retired files.
        return listing.with_files(materialize(self._without_retired(listing.files)))

    def _starts(self, folders: DataFrame | None, cores: int) -> DataFrame:
        """Return the traversal's start folders, with duplicates colocated in one partition."""
        if folders is None:
            return literal_frame(self.spark, [("",)], "object_key string")
        start_folders = folders.select(folders[0].alias("object_key"))
        head_rows = start_folders.take(FEW_FOLDERS + 1)
        if len(head_rows) > FEW_FOLDERS:
            return repartition_into_tasks(start_folders, cores, "object_key")
        num_tasks = max(math.ceil(len(head_rows) / MIN_TASK_FOLDERS), 1)
        return literal_frame(
            self.spark, dict.fromkeys(head_rows), "object_key string"
        ).coalesce(num_tasks)

    def _list_all(
        self, folders: DataFrame | None, levels: Levels, recursive: bool
    ) -> Manifest:
        tree, seconds = self.tree, WALK_SECONDS

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            start_folders = {
                key for batch in batches for key in batch.column(0).to_pylist()
            }
            entries = _walk(tree, sorted(start_folders), levels, recursive, seconds)
            while entry_batch := list(islice(entries, 10_000)):
                columns = [
                    *zip(*entry_batch),
                    [_file_version(entry) for entry in entry_batch],
                ]
                types = [pa.string(), pa.int64(), pa.timestamp("us"), pa.string()]
                names = ["object_key", "size_bytes", "last_modified", "version"]
                yield pa.record_batch(list(map(pa.array, columns, types)), names=names)

        cores = self.spark.sparkContext.defaultParallelism
        frontier = self._starts(folders, cores)
        manifests: list[Manifest] = []
        while True:
            entries, metrics = materialize_with_metrics(
                frontier.mapInArrow(list_partition, _ENTRY_SCHEMA),
                entries=count("*"),
                **Manifest.volume(),
            )
            unvisited_count = metrics.pop("entries") - metrics["count"]
            manifests.append(
                Manifest(entries.where("size_bytes IS NOT NULL"), **metrics)
            )
            if not unvisited_count:
                break
            frontier = entries.where("size_bytes IS NULL").select("object_key")
            frontier = repartition_into_tasks(
                frontier, min(unvisited_count, 4 * cores), "object_key"
            )

        return Manifest.written(
            reduce(DataFrame.unionByName, (manifest.files for manifest in manifests)),
            sum(manifest.count for manifest in manifests),
            sum(manifest.total_bytes for manifest in manifests),
            max(manifest.largest for manifest in manifests),
        )

    def read_files(self, manifest: Manifest) -> DataFrame:
        """Return each listed file with its full content in ``body``. Files must fit in a row."""
        tree = self.tree
        files = manifest.spread("object_key")
        return for_each_file(
            files, lambda key: (tree.read(key),), ["object_key"], "body binary"
        )

    def with_md5(self, files: DataFrame, **key_columns: str) -> DataFrame:
        """Add an MD5 checksum column per keyword argument, null where the file is missing.

        Each keyword maps an output column to a column of object keys. Files are streamed by the
        tasks that hold their rows, so repartition a large manifest with ``spread`` first.
        """
        tree = self.tree

        def compute_md5(key: str | None) -> str | None:
            if key is None or not tree.stat(key):
                return None
            digest = hashlib.md5(usedforsecurity=False)
            for chunk in tree.chunks(key):
                digest.update(chunk)
            return digest.hexdigest()

        return for_each_file(
            files,
            lambda *keys: tuple(map(compute_md5, keys)),
            list(key_columns.values()),
            ", ".join(f"{name} string" for name in key_columns),
        )

    def put(self, objects: DataFrame) -> None:
        """Write each row's ``body`` to its ``object_key``. A null body creates a folder."""
        tree = self.tree

        def write_object(key: str, body: bytes | None) -> tuple[bool]:
            if body is None:
                tree.make_folder(key)
            else:
                tree.write(key, [body])
            return (True,)

        columns = ["object_key", "body"]
        results = for_each_file(
            objects.select(*columns),
            write_object,
            columns,
            "done boolean",
            drop=columns,
            waits=True,
        )
        results.write.format("noop").mode("append").save()

    def read_parquet(self, folder: str, schema: str) -> DataFrame:
        """Recursively read the Parquet files under a folder with Spark's native reader.

        Spark skips names that start with ``_`` or ``.``. Tenant folders may have such names, so
        hidden direct subfolders are passed to the reader explicitly. Use ``sources.parquet_files``
        to read arbitrary files.
        """
        child_keys = [entry.key for entry in self.tree.children(folder)]
        if not child_keys:
            return literal_frame(self.spark, [], schema)
        subfolders = (self.pattern(key) for key in child_keys if key.endswith("/"))
        hidden_folders = [
            uri for uri in subfolders if uri.rpartition("/")[2].startswith(("_", "."))
        ]
        df = self.spark.read.schema(schema).parquet(
            self.pattern(folder),
            *hidden_folders,
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        if not self._has_retired():
            return df
        path = expr(
            "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
        )
        modified_millis = unix_millis("_metadata.file_modification_time")
        versioned_df = df.select(
            struct(*df.columns).alias("row"),
            substr(path, lit(len(urlsplit(self.tree.root).path) + 2)).alias(
                "object_key"
            ),
            concat_ws("-", "_metadata.file_size", modified_millis).alias("version"),
        )
        return self._without_retired(versioned_df).select("row.*")

    def pattern(self, folder: str) -> str:
        """Return a folder's URI with glob characters escaped for Spark's readers."""
        return re.sub(r"([\\\[\]{}*?])", r"\\\1", self.tree.uri(folder))

    def retire(self, manifest: Manifest) -> None:
        """Soft-delete the listed files. Files overwritten since the listing are unaffected."""
        files, metrics = materialize_with_metrics(
            manifest.files.select("object_key", "version"), count=count("*")
        )
        if metrics["count"]:
            files.write.parquet(self.tree.uri(f"{_RETIRED_FOLDER}{uuid.uuid4().hex}/"))
            log.warning(
                "%d retired files in %s await removal", metrics["count"], self.tree.root
            )

    def removal_list(self) -> DataFrame:
        """Return the retired files that still exist and have not been overwritten."""
        files = self._list_all(None, (), recursive=True).files
        return files.join(self._retired(), ["object_key", "version"], "left_semi")

    def _retired(self) -> DataFrame:
        if not self._has_retired():
            return literal_frame(self.spark, [], _RETIRED_SCHEMA)
        reader = self.spark.read.schema(_RETIRED_SCHEMA)
        return reader.parquet(self.pattern(_RETIRED_FOLDER), recursiveFileLookup=True)

    def _has_retired(self) -> bool:
        return any(self.tree.children(_RETIRED_FOLDER))

    def _without_retired(self, files: DataFrame) -> DataFrame:
        if not self._has_retired():
            return files
        active_files = files.join(
            self._retired(), ["object_key", "version"], "left_anti"
        )
        return active_files.select(*files.columns)


class WorkingCopy(Store):
    """A new, empty store in the run's scratch folder, for testing jobs on a copy of a lake.

    The current run creates every file in it, so retiring a file physically deletes it.
    """

    deletes = True

    def __init__(self, spark: SparkSession, label: str = "store"):
        self._owned = OwnedTree(get_current_folder(spark), label)
        super().__init__(spark, self._owned.root)

    def retire(self, manifest: Manifest) -> None:
        tree = self._owned

        def delete_if_unchanged(key: str, version: str) -> tuple[bool]:
            is_unchanged = _file_version(tree.stat(key)) == version
            if is_unchanged:
                tree.delete(key)
            return (is_unchanged,)

        columns = ["object_key", "version"]
        files = manifest.with_files(manifest.files.select(*columns)).spread(
            "object_key"
        )
        results = for_each_file(files, delete_if_unchanged, columns, "deleted boolean")
        results.write.format("noop").mode("append").save()
