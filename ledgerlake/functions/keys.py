"""Column expressions that build and parse object keys for the lake's storage layout.

    raw store    {client_id}/raw_data/{source_system}/{file}           landing
                 {client_id}/historical_raw_data/{hour}/{file}         raw_history
                 {client_id}/data_catalog/{table}/{file}               staging
    clean store  clean_data/{tenant_folder}/{file}                     clean
                 historical_clean_data/{tenant_folder}/{hour}/{file}   clean_history

A tenant's folder in the clean store is its lowercased id. Keys are matched on whole path
segments, so ``acme`` never matches ``acme2``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    split_part,
    substring,
    substring_index,
)

# Folder names of the five zones.
LANDING = "raw_data"
RAW_HISTORY = "historical_raw_data"
STAGING = "data_catalog"
CLEAN = "clean_data"
CLEAN_HISTORY = "historical_clean_data"

RAW_ZONES = {LANDING: "landing", RAW_HISTORY: "raw_history", STAGING: "staging"}
CLEAN_ZONES = {CLEAN: "clean", CLEAN_HISTORY: "clean_history"}

BATCH_LABEL_PATTERN = r"^(.+)-batch(\d+)\z"

_TAG_LENGTH = 16
_TAGGED_NAME_PATTERN = f"tenant-([0-9a-f]{{{_TAG_LENGTH}}})-"


def join(*segments: Column | str) -> Column:
    """Join segments with ``/``, without normalizing; null if any is null. Strings are literals."""
    parts: list[Column] = []
    for part in segments:
        parts += [lit(part), lit("/")]
    return concat(*parts[:-1])


def segment(key: Column, position: int) -> Column:
    """Return the path segment at a 1-based position. Negative positions count from the end."""
    return split_part(key, lit("/"), lit(position))


def file_name(key: Column) -> Column:
    return substring_index(key, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the key without its file name, keeping the trailing ``/``."""
    return regexp_extract(key, "(?s)^.*/", 0)


def table_name(name: Column) -> Column:
    """Strip the last extension from a file name. Leading dots don't start an extension."""
    return regexp_replace(name, r"(?s)^(\.*+[^.].*)\.[^.]*+\z", "$1")


def is_in_zone(key: Column, zone: str) -> Column:
    """Return whether a key is under any tenant's folder in the zone."""
    return key.rlike(f"^[^/]*/{zone}/" if zone in RAW_ZONES else f"^{zone}/[^/]*/")


def tenant_folder(client_id: Column) -> Column:
    return lower(client_id)


def tenant_tag(client_id: Column) -> Column:
    """Return a short hash of the client id that identifies the tenant's files.

    The tag is needed because ids that differ only in case share a clean folder.
    """
    return substring(sha2(client_id, 256), 1, _TAG_LENGTH)


def extract_tenant_tag(name: Column) -> Column:
    """Extract the tenant tag from a file name; empty for files written by other tools."""
    return regexp_extract(name, f"^{_TAGGED_NAME_PATTERN}", 1)


def zone_folder(zone: str, client_id: Column) -> Column:
    """Return a tenant's folder in a zone, with a trailing ``/``."""
    if zone in RAW_ZONES:
        return join(client_id, zone, "")
    return join(zone, tenant_folder(client_id), "")


def tenant_file_prefix(folder: Column, client_id: Column) -> Column:
    """Return the key prefix shared by all files written for a tenant in a folder."""
    return concat(folder, lit("tenant-"), tenant_tag(client_id), lit("-"))


def extract_tenant_prefix(key: Column) -> Column:
    """Extract the ``tenant_file_prefix`` from a key; empty if the file is untagged."""
    return regexp_extract(key, rf"(?s)^.*/{_TAGGED_NAME_PATTERN}(?=[^/]*\z)", 0)


def extract_file_label(name: Column) -> Column:
    """Extract the label (e.g. a date) between the tenant tag and part number; empty if absent."""
    return regexp_extract(name, rf"^{_TAGGED_NAME_PATTERN}(.+)-\d+\.parquet\z", 2)


def batch_label(stream_name: str, batch_id: int) -> str:
    """Return the label for the files that a stream writes in one micro-batch."""
    return f"{stream_name}-batch{batch_id}"


def landing_key(client_id: Column, source_system: Column, name: Column) -> Column:
    return join(client_id, LANDING, source_system, name)


def raw_history_key(client_id: Column, hour: Column | str, name: Column) -> Column:
    return join(client_id, RAW_HISTORY, hour, name)


def catalog_key(client_id: Column, name: Column) -> Column:
    return join(client_id, STAGING, table_name(name), name)


def clean_history_key(
    client_id: Column, hour: Column | str, name: Column | str
) -> Column:
    return join(CLEAN_HISTORY, tenant_folder(client_id), hour, name)
