"""End-to-end workflow from CSV files in the outbox or landing zone to exported Parquet."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlake.concurrency import try_run_job, run_concurrently
from ledgerlake.plans.clean import clean_orders, clean_staged_orders
from ledgerlake.plans.export import (
    FAILED,
    DriveResponseProvider,
    accept_all,
    export_clean_files,
)
from ledgerlake.plans.raw_zone import organize_raw_zone
from ledgerlake.plans.triggers import TriggerLog
from ledgerlake.plans.upload import Gateway, land_files, open_gateway
from ledgerlake.scratch import literal_frame, short_lived
from ledgerlake.sources.arrivals import ArrivalLog
from ledgerlake.sources.catalog import RawCatalog
from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.store import Store
from ledgerlake.streaming.requests import process_completed_batches

_UPLOAD_CHECKPOINT = f"{INTERNAL_FOLDER}checkpoints/uploads/"
_TENANT = "client_id string, export_root string"


class Lake(NamedTuple):
    """A lake's raw and clean stores, and the external drive that it exports to."""

    raw: Store
    clean: Store
    drive: Store


class WorkflowResult(NamedTuple):
    """Validation row counts per tenant, and the delivery status of each clean file."""

    audit: DataFrame
    deliveries: DataFrame

    @property
    def undelivered(self) -> DataFrame:
        """Files whose delivery failed. Until they arrive, a tenant's export may mix two runs."""
        return self.deliveries.where(FAILED)


def _export_tenant_files(
    lake: Lake,
    tenants: DataFrame,
    run_ts: datetime,
    response_provider: DriveResponseProvider,
) -> DataFrame:
    return export_clean_files(
        lake.clean, lake.drive, tenants, run_ts, response_provider, own_only=True
    ).files


def clean_and_export(
    raw_orders: DataFrame,
    lake: Lake,
    tenants: DataFrame,
    run_ts: datetime,
    response_provider: DriveResponseProvider = accept_all,
    **clean_options,
) -> WorkflowResult:
    """Run only the clean and export stages, for raw orders already loaded as a DataFrame."""
    audit = clean_orders(raw_orders, lake.clean, run_ts, tenants, **clean_options)
    return WorkflowResult(
        audit, _export_tenant_files(lake, tenants, run_ts, response_provider)
    )


def run_workflow(
    lake: Lake,
    tenants: DataFrame,
    run_ts: datetime,
    response_provider: DriveResponseProvider = accept_all,
    **clean_options,
) -> WorkflowResult:
    """Archive, stage, catalog, clean and export for ``tenants`` (``client_id``, ``export_root``).

    Each stage processes all tenants together and overwrites its previous output, so the workflow
    can be rerun after a crash in any stage or a failed delivery. Runs for different tenants may
    overlap. ``clean_options`` accepts the options of ``clean_orders``.
    """
    staged = organize_raw_zone(lake.raw, run_ts, tenants, replace_staged=True).copies
    RawCatalog(lake.raw).register_raw_tables(tenants, profile=False, staged=staged)
    audit = clean_staged_orders(
        lake.raw, lake.clean, run_ts, tenants, staged=staged, **clean_options
    )
    return WorkflowResult(
        audit, _export_tenant_files(lake, tenants, run_ts, response_provider)
    )


def run_tenants_concurrently(
    lake: Lake,
    tenants: DataFrame,
    run_ts: datetime,
    response_provider: DriveResponseProvider = accept_all,
    **clean_options,
) -> DataFrame:
    """Run a separate workflow per tenant, with bounded concurrency, to isolate failures.

    This costs one set of Spark jobs per tenant, whereas ``run_workflow`` needs one in total.
    Returns each tenant's count of ``undelivered`` files, or the ``error`` that ended its run.
    """
    spark = tenants.sparkSession

    def run_tenant(client_id: str, export_root: str) -> int:
        tenant = literal_frame(spark, [(client_id, export_root)], _TENANT)
        with short_lived(spark):
            return run_workflow(
                lake, tenant, run_ts, response_provider, **clean_options
            ).undelivered.count()

    def try_run_tenant(client_id: str, export_root: str) -> tuple:
        return client_id, *try_run_job(
            f"the workflow of {client_id}", run_tenant, client_id, export_root
        )

    tenant_rows = tenants.select("client_id", "export_root").toLocalIterator()
    outcomes = run_concurrently(
        spark, *(partial(try_run_tenant, *tenant) for tenant in tenant_rows)
    )
    return literal_frame(
        spark, outcomes, "client_id string, undelivered bigint, error string"
    )


def upload_and_run(
    outbox: Store,
    lake: Lake,
    run_ts: datetime,
    tenants: DataFrame | None = None,
    gateway: Gateway = open_gateway,
) -> DataFrame:
    """Upload pending files, then run the workflow for tenants with a complete batch.

    Triggers come from a checkpointed stream over the arrival log, so only new arrivals are read.
    Arrivals left unprocessed by an interrupted run are retried, as are incomplete exports.
    Returns each file's upload outcome.
    """

    def process_tenants(pending_tenants: DataFrame) -> DataFrame:
        return run_workflow(lake, pending_tenants, run_ts).undelivered

    uploads = land_files(outbox, lake.raw, run_ts, gateway)
    process_completed_batches(
        ArrivalLog(lake.raw).stream(),
        process_tenants,
        TriggerLog(lake.clean),
        lake.drive,
        lake.clean.tree.uri(_UPLOAD_CHECKPOINT),
        tenants,
    ).awaitTermination()
    return uploads.files
