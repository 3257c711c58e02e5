"""Individual job steps, exposed as standalone queries for debugging a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from ledgerlake.functions import keys
from ledgerlake.functions.text import day_stamp
from ledgerlake.operators import cleaning, leading_rows, requests, routing
from ledgerlake.operators.cleaning import (
    AMOUNT_COLUMNS,
    ORDER_TABLE,
    RAW_COLUMNS,
    VALUE_COLUMN,
)
from ledgerlake.plans import clean, export, extract, raw_zone, upload, workflow
from ledgerlake.plans.triggers import TriggerLog
from ledgerlake.queries import sql_parts as sql
from ledgerlake.queries.cleaning import VALIDATION_AUDIT_SQL
from ledgerlake.queries.delivery import create_lake_from_raw_store
from ledgerlake.queries.tables import (
    RUN_TIME,
    TableFolder,
    read_raw_orders,
    load_raw_store,
    read_table,
)
from ledgerlake.queries.uploads import ROUTE_INGEST_REQUESTS_SQL
from ledgerlake.scratch import materialize, new_scratch_path
from ledgerlake.sources import raw_csv, tenant_tables
from ledgerlake.sources.arrivals import ArrivalLog
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import WorkingCopy
from ledgerlake.sources.zones import list_zones
from ledgerlake.streaming import requests as request_streams

_SOURCE_ROW_COLUMNS = ("client_id", "file_name", "line_no")


def read_sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push a query down to the source database, partitioning the read on a column with nulls."""
    query = 'SELECT "client_id", "id", "opened_on", "budget" FROM complex_table'
    with TableFolder(spark, data_dir).source_database("complex_table") as database:
        return materialize(database.read_sql_source(query, split_by="id"))


READ_SQL_SOURCE_SQL = "SELECT client_id, id, opened_on, budget FROM complex_table"


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows for each extract."""
    return extract.table_row_counts(TableFolder(spark, data_dir), extract.ERP_EXTRACTS)


TABLE_ROW_COUNTS_SQL = f"SELECT * FROM {sql.EXTRACT_SIZES}"


def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tables from a non-JDBC source and return each one's written row count and status."""
    source = TableFolder(spark, data_dir)
    results_df = extract.extract_tables(
        source, extract.ERP_EXTRACTS, WorkingCopy(spark)
    )
    return results_df.select("table_name", "row_count", "status")


EXTRACT_TABLES_SQL = f"SELECT *, 'ok' AS status FROM ({TABLE_ROW_COUNTS_SQL})"


def write_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``complex_table`` as raw CSV and read the serialized values back as strings."""
    store = WorkingCopy(spark)
    raw_csv.write_raw_csv(
        read_table(spark, data_dir, "complex_table"), store, "complex_table"
    )
    return raw_csv.read_raw_csv(store, raw_csv.dataset_folder("complex_table"))


WRITE_RAW_CSV_SQL = "SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM complex_table"


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a subset of the ledger's raw CSV columns by name, using an explicit schema."""
    lines_df = read_table(spark, data_dir, "transaction_details")
    store = WorkingCopy(spark)
    raw_csv.write_raw_csv(lines_df, store, "ledger")
    read_schema = lines_df.select(
        "posting_date", "amount", "memo", "transaction_id"
    ).schema
    return raw_csv.read_raw_csv(store, raw_csv.dataset_folder("ledger"), read_schema)


READ_RAW_CSV_SQL = """
    SELECT posting_date, amount, nullif(memo, '') AS memo, transaction_id FROM transaction_details
"""


def register_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each tenant's raw tables and return their schemas."""
    columns_df = raw_zone.crawl_raw_catalog(load_raw_store(spark, data_dir)).columns()
    return columns_df.select(
        "client_id", "table_name", "ordinal", "column_name", "data_type"
    )


def read_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every tenant's staged order table by its catalog name."""
    return raw_zone.crawl_raw_catalog(load_raw_store(spark, data_dir)).read(
        ORDER_TABLE, RAW_COLUMNS
    )


def write_clean_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean orders as Parquet and return each tenant's output folder and row count."""
    raw_df = read_raw_orders(spark, data_dir)
    orders_df = cleaning.clean_financials(raw_df, RUN_TIME)
    tenants_df = raw_df.select("client_id").distinct()
    part_files_df, _ = tenant_tables.write_clean_parquet(
        orders_df, WorkingCopy(spark), tenants_df
    )
    folder_col = substring_index("object_key", "/", 2).alias("folder")
    return part_files_df.groupBy("client_id", folder_col).agg(
        F.sum("row_count").alias("row_count")
    )


WRITE_CLEAN_PARQUET_SQL = f"""
    SELECT client_id, 'clean_data/' || lower(client_id) AS folder, count(*) AS row_count
    FROM {sql.CLEAN_FLOATS} GROUP BY ALL
"""


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the files in the raw store."""
    return (
        load_raw_store(spark, data_dir)
        .list_files()
        .files.select("object_key", "size_bytes")
    )


LIST_FILES_SQL = f"SELECT object_key, size_bytes FROM {sql.FILES} WHERE store = 'raw'"


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary content of every file in the clean store."""
    store = TableFolder(spark, data_dir).store("clean_objects")
    return store.read_files(store.list_files()).select("object_key", "body")


READ_FILES_SQL = f"SELECT object_key, body FROM {sql.FILES} WHERE store = 'clean'"


def drop_leading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each tenant's first row from the raw orders."""
    return leading_rows.drop_leading_rows(read_raw_orders(spark, data_dir))


DROP_LEADING_ROWS_SQL = """
    SELECT * FROM sales_and_accounting_raw
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY file_name, line_no) > 1
"""


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both amount columns of the raw orders as floats."""
    return cleaning.parse_amounts(read_raw_orders(spark, data_dir), "float").select(
        *_SOURCE_ROW_COLUMNS, *AMOUNT_COLUMNS
    )


PARSE_AMOUNTS_SQL = f"""
    SELECT client_id, file_name, line_no, valore_ordine, totale_preventivo_commerciale
    FROM {sql.PARSED_FLOATS}
"""


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the parsed rows to those with a positive order value."""
    return cleaning.keep_positive(parse_amounts(spark, data_dir), VALUE_COLUMN)


KEEP_POSITIVE_SQL = f"{PARSE_AMOUNTS_SQL} WHERE valore_ordine > 0"


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tenant and run date lineage columns to the raw orders."""
    return cleaning.stamp_lineage(read_raw_orders(spark, data_dir), day_stamp(RUN_TIME))


STAMP_LINEAGE_SQL = """
    SELECT *, client_id AS client_id_fk, '2024-01-02' AS processed_date
    FROM sales_and_accounting_raw
"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all raw rows, including invalid ones, to the clean table's schema."""
    return cleaning.conform_columns(
        cleaning.parse_amounts(stamp_lineage(spark, data_dir), "float")
    )


_FILE_COLUMNS = """idcommessa AS "IDCOMMESSA", valore_ordine AS "VALORE_ORDINE",
    totale_preventivo_commerciale AS "TOTALE_PREVENTIVO_COMMERCIALE",
    client_id AS client_id_fk, '2024-01-02' AS processed_date"""

CONFORM_COLUMNS_SQL = f"SELECT {_FILE_COLUMNS} FROM {sql.PARSED_FLOATS}"


def clean_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules without writing any output."""
    return cleaning.clean_financials(read_raw_orders(spark, data_dir), RUN_TIME)


CLEAN_FINANCIALS_SQL = f"SELECT {_FILE_COLUMNS} FROM {sql.CLEAN_FLOATS}"


def run_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job for the registered tenants and return its validation audit."""
    tables = TableFolder(spark, data_dir)
    with tables.catalog_database(ORDER_TABLE) as database:
        return clean.run_clean_job(
            database, WorkingCopy(spark), RUN_TIME, tables.table("tenants")
        )


RUN_CLEAN_JOB_SQL = (
    f"SELECT * FROM ({VALIDATION_AUDIT_SQL}) SEMI JOIN tenants USING (client_id)"
)


def drop_folder_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw store's objects, excluding folder markers."""
    return routing.drop_folder_markers(read_table(spark, data_dir, "raw_objects")).drop(
        "body"
    )


DROP_FOLDER_MARKERS_SQL = (
    f"SELECT object_key, last_modified FROM {sql.FILES} WHERE store = 'raw'"
)


def derive_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a table name from each file name in the raw store."""
    return routing.derive_table_names(drop_folder_markers(spark, data_dir)).drop(
        "last_modified"
    )


DERIVE_TABLE_NAMES_SQL = f"""
    SELECT object_key, file_name, table_name FROM {sql.FILES} WHERE store = 'raw'
"""


def route_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive and staging keys for each landed file."""
    landed_df = routing.landed_files(read_table(spark, data_dir, "raw_objects"))
    routed_df = routing.route_raw_keys(landed_df, RUN_TIME)
    return routed_df.select("object_key", "history_key", "catalog_key")


ROUTE_RAW_KEYS_SQL = f"SELECT object_key, history_key, catalog_key FROM {sql.LANDED}"


def route_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export and archive keys for each clean file."""
    tables = TableFolder(spark, data_dir)
    files_df = routing.select_clean_files(tables.table("clean_objects"))
    routed_df = routing.route_clean_keys(files_df, tables.table("tenants"), RUN_TIME)
    return routed_df.select("client_id", "object_key", "export_key", "history_key")


ROUTE_CLEAN_KEYS_SQL = (
    f"SELECT client_id, object_key, export_key, history_key FROM {sql.EXPORTS}"
)


def validate_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied, its status code and its end-of-batch flag."""
    validated_df = requests.validate_ingest_requests(
        read_table(spark, data_dir, "ingest_requests")
    )
    result_columns = ("status_code", "starts_workflow")
    return validated_df.select(
        "request_id", *routing.BATCH_KEY, "file_name", *result_columns
    ).distinct()


VALIDATE_INGEST_REQUESTS_SQL = f"""
    SELECT request_id, client_id, source_system, file_name, IF(accepted, 200, 400) AS status_code,
           is_trigger AS starts_workflow
    FROM {sql.REQUESTS}
"""


def route_landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landing key for each request's upload."""
    routed_df = requests.route_landing_keys(validate_ingest_requests(spark, data_dir))
    return routed_df.select("request_id", "landing_key", "unsafe_path")


ROUTE_LANDING_KEYS_SQL = f"""
    SELECT request_id, landing_key, unsafe_path FROM ({ROUTE_INGEST_REQUESTS_SQL})
"""


def _list_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    outbox_df = read_table(spark, data_dir, "outbox_files")
    return outbox_df.where("is_file").select(*routing.BATCH_KEY, "file_name")


def batch_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending files in each outbox folder."""
    return routing.count_files_per_batch(_list_pending_files(spark, data_dir))


BATCH_FILE_COUNTS_SQL = f"""
    SELECT client_id, source_system, count(*) AS file_count FROM {sql.OUTBOX} GROUP BY ALL
"""


def flag_last_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pending files within each batch and flag the last one."""
    return routing.flag_last_file(_list_pending_files(spark, data_dir)).select(
        *routing.BATCH_KEY, "file_name", "file_no", "total_files", "last_file"
    )


FLAG_LAST_FILE_SQL = f"""
    SELECT client_id, source_system, file_name, file_no, total_files,
           file_no = total_files AS last_file
    FROM {sql.OUTBOX}
"""


def land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the outbox and return the arrival log. Only complete batches flag a last file."""
    tables = TableFolder(spark, data_dir)
    raw_store = WorkingCopy(spark)
    upload.land_files(
        tables.outbox(), raw_store, RUN_TIME, tables.gateway, clear_outbox=False
    )
    arrivals_df = ArrivalLog(raw_store).read()
    return arrivals_df.select(
        "s3", "gestionale", "file_name", "last_file", "upload_bytes"
    )


LAND_FILES_SQL = f"""
    SELECT client_id AS s3, source_system AS gestionale, file_name,
           IF(count(*) OVER (PARTITION BY client_id, source_system ORDER BY file_name)
               = total_files,
              'True', 'False') AS last_file,
           octet_length(body) AS upload_bytes
    FROM {sql.OUTBOX} WHERE outcome = 'landed'
"""


def _compute_zone_checksums(store: WorkingCopy, zone: str) -> DataFrame:
    files_df = list_zones(store, None, zone).spread("object_key").select("object_key")
    return store.with_md5(files_df, body_md5="object_key")


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed files and return checksums for the entire raw history zone."""
    raw_store = load_raw_store(spark, data_dir)
    raw_zone.archive_raw(raw_store, RUN_TIME)
    return _compute_zone_checksums(raw_store, keys.RAW_HISTORY)


ARCHIVE_RAW_SQL = f"""
    WITH added AS (SELECT history_key AS object_key, surviving_md5 AS body_md5 FROM {sql.LANDED})
    SELECT * FROM added
    UNION
    SELECT object_key, md5(body) FROM {sql.FILES} ANTI JOIN added USING (object_key)
    WHERE zone_name = 'raw_history'
"""


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging zone with the landed files and return checksums for all its files."""
    raw_store = load_raw_store(spark, data_dir)
    raw_zone.stage_tables(raw_store)
    return _compute_zone_checksums(raw_store, keys.STAGING)


STAGE_TABLES_SQL = f"""
    SELECT DISTINCT catalog_key AS object_key, surviving_md5 AS body_md5 FROM {sql.LANDED}
"""


def _run_export(spark: SparkSession, data_dir: str) -> tuple[Manifest, WorkingCopy]:
    tables = TableFolder(spark, data_dir)
    store = tables.store("clean_objects")
    plan = export.plan_export(store, tables.table("tenants"), RUN_TIME)
    return (
        export.execute_export_plan(
            plan, store, WorkingCopy(spark), tables.drive_answers
        ),
        store,
    )


def export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean files and return the drive's response status for each one."""
    deliveries, _ = _run_export(spark, data_dir)
    return deliveries.files.select("client_id", "object_key", "status", "delivered")


EXPORT_CLEAN_SQL = f"""
    SELECT client_id, object_key, drive_statuses[1] AS status, delivered FROM {sql.EXPORTS}
"""


def archive_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the delivered files and return checksums for the entire clean history zone."""
    deliveries, store = _run_export(spark, data_dir)
    export.archive_exported(deliveries, store)
    return _compute_zone_checksums(store, keys.CLEAN_HISTORY)


ARCHIVE_EXPORTED_SQL = f"""
    WITH added AS (
        SELECT history_key AS object_key, arg_max(md5(body), e.object_key) AS body_md5
        FROM {sql.EXPORTS} e WHERE delivered GROUP BY history_key)
    SELECT * FROM added
    UNION ALL
    SELECT object_key, md5(body) FROM {sql.FILES} ANTI JOIN added USING (object_key)
    WHERE zone_name = 'clean_history'
"""


def process_completed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake's arrival log and run the full workflow for each completed batch."""
    tables = TableFolder(spark, data_dir)
    lake = create_lake_from_raw_store(WorkingCopy(spark, "raw"))
    upload.land_files(
        tables.outbox(), lake.raw, RUN_TIME, tables.gateway, clear_outbox=False
    )
    trigger_log = TriggerLog(lake.clean)
    request_streams.process_completed_batches(
        ArrivalLog(lake.raw).stream(),
        lambda pending_df: workflow.run_workflow(
            lake, pending_df, RUN_TIME
        ).undelivered,
        trigger_log,
        lake.drive,
        new_scratch_path(spark, "checkpoint"),
        tables.table("tenants"),
    ).awaitTermination()
    triggers_by_tenant = trigger_log.read().groupBy("client_id", "exported_rows")
    return triggers_by_tenant.agg(count("*").alias("complete_batches"))
