"""List files in data lake zones, optionally filtered by tenant."""

from __future__ import annotations

from pyspark.sql.functions import array, col, explode

from ledgerlake.functions import keys
from ledgerlake.operators.tenants import Tenants, build_tenant_ids_df
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store


def list_zones(store: Store, tenants: Tenants, *zones: str) -> Manifest:
    """List the files in a store's ``zones`` without scanning other tenants' folders."""
    if tenants is None:
        is_raw = zones[0] in keys.RAW_ZONES
        return store.list_files(levels=(None, zones) if is_raw else (zones, None))
    folders = array(*(keys.zone_folder(zone, col("client_id")) for zone in zones))
    return store.list_files(
        build_tenant_ids_df(store.spark, tenants).select(explode(folders))
    )
