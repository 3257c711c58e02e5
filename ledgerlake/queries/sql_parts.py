"""Shared expressions and subqueries for the queries' DuckDB SQL statements."""

from __future__ import annotations

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _normalize_decimal_sql(column: str) -> str:
    return rf"regexp_replace(replace({column}, ',', '.'), '^[\s\v]+|[\s\v]+$', '', 'g')"


def decimal_of(column: str) -> str:
    normalized = _normalize_decimal_sql(column)
    return f"IF(regexp_full_match({normalized}, '{_NUMBER_PATTERN}'), TRY_CAST({normalized} AS DECIMAL(18,2)), NULL)"


def float_of(column: str) -> str:
    normalized = _normalize_decimal_sql(column)
    return f"""CASE
        WHEN regexp_full_match({normalized}, '(?i)[+-]?(nan|inf|infinity)') THEN TRY_CAST({normalized} AS FLOAT)
        WHEN regexp_full_match({normalized}, '{_NUMBER_PATTERN}[fFdD]?') THEN coalesce(
            TRY_CAST(rtrim({normalized}, 'fFdD') AS FLOAT), IF({normalized} LIKE '-%', '-inf', 'inf')::FLOAT)
    END"""


def parse_date_sql(column: str) -> str:
    is_iso_format = rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d')"
    return f"IF({is_iso_format}, TRY_CAST({column} AS DATE), NULL)"


def table_name_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^(\.*[^.].*)\.[^.]*$', '\1')"


def _parsed_orders_sql(table: str, partition_by: str, parse_amount_sql) -> str:
    return f"""(
        SELECT *,
               {parse_amount_sql("valore_ordine_raw")} AS valore_ordine,
               {parse_amount_sql("totale_preventivo_commerciale_raw")} AS totale_preventivo_commerciale,
               row_number() OVER (PARTITION BY {partition_by} ORDER BY file_name, line_no) = 1
                   AS is_leading
        FROM {table})"""


def _valid_orders_sql(parsed_sql: str) -> str:
    return f"(SELECT * FROM {parsed_sql} WHERE NOT is_leading AND valore_ordine > 0)"


PARSED_FLOATS = _parsed_orders_sql("sales_and_accounting_raw", "client_id", float_of)
PARSED_ORDERS = _parsed_orders_sql("sales_and_accounting_raw", "client_id", decimal_of)
PARSED_HISTORY = _parsed_orders_sql(
    "historical_raw_orders", "client_id, snapshot_hour", decimal_of
)
CLEAN_FLOATS = _valid_orders_sql(PARSED_FLOATS)
CLEAN_ORDERS = _valid_orders_sql(PARSED_ORDERS)
CLEAN_HISTORY = _valid_orders_sql(PARSED_HISTORY)

CLEAN_COLUMNS = """idcommessa, valore_ordine, totale_preventivo_commerciale,
    client_id AS client_id_fk, '2024-01-02' AS processed_date"""

REQUESTS = """(
    SELECT DISTINCT *,
           coalesce(s3, 'CLIENT_ID_MISSING') AS client_id,
           coalesce(gestionale, 'DEFAULT_SOURCE') AS source_system,
           coalesce(file_name, '') <> '' AS accepted,
           accepted AND last_file IS NOT DISTINCT FROM 'True' AS is_trigger,
           accepted AND upload_status IS NOT DISTINCT FROM 204 AS is_stored
    FROM ingest_requests)"""

FILES = f"""(
    SELECT *, octet_length(body) AS size_bytes, string_split(object_key, '/')[-1] AS file_name,
           {table_name_sql("file_name")} AS table_name
    FROM (
        SELECT 'raw' AS store, object_key, last_modified, body,
               CASE regexp_extract(object_key, '^[^/]*/([^/]*)/', 1)
                   WHEN 'raw_data' THEN 'landing' WHEN 'historical_raw_data' THEN 'raw_history'
                   WHEN 'data_catalog' THEN 'staging' ELSE 'other' END AS zone_name,
               IF(zone_name = 'other', '', split_part(object_key, '/', 1)) AS tenant_folder
        FROM raw_objects
        UNION ALL
        SELECT 'clean', object_key, last_modified, body,
               CASE regexp_extract(object_key, '^([^/]*)/[^/]*/', 1)
                   WHEN 'clean_data' THEN 'clean' WHEN 'historical_clean_data' THEN 'clean_history'
                   ELSE 'other' END AS zone_name,
               IF(zone_name = 'other', '', split_part(object_key, '/', 2))
        FROM clean_objects)
    WHERE NOT ends_with(object_key, '/'))"""

LANDED = f"""(
    SELECT *, tenant_folder AS client_id,
           client_id || '/historical_raw_data/2024_01_02_15/' || file_name AS history_key,
           client_id || '/data_catalog/' || table_name || '/' || file_name AS catalog_key,
           object_key < max(object_key) OVER namesakes AS overwritten,
           arg_max(md5(body), object_key) OVER namesakes AS surviving_md5
    FROM {FILES} WHERE zone_name = 'landing'
    WINDOW namesakes AS (PARTITION BY tenant_folder, file_name))"""

ARCHIVED = f"""(
    SELECT *, tenant_folder AS client_id, split_part(object_key, '/', 3) AS snapshot_hour
    FROM {FILES} WHERE zone_name = 'raw_history' AND len(string_split(object_key, '/')) = 4)"""

EXPORTS = f"""(
    SELECT client_id, object_key, tenant_folder, file_name, f.body, drive_statuses,
           export_root || '/' || file_name AS export_key,
           'historical_clean_data/' || tenant_folder || '/2024_01_02_15/' || file_name
               AS history_key,
           coalesce(drive_statuses[1] IN (200, 201), false) AS delivered
    FROM {FILES} f JOIN tenants ON tenant_folder = lower(client_id)
    JOIN clean_objects USING (object_key)
    WHERE zone_name = 'clean')"""

OUTBOX = """(
    SELECT *,
           row_number() OVER (batch ORDER BY file_name) AS file_no,
           count(*) OVER batch AS total_files,
           client_id || '/raw_data/' || source_system || '/' || file_name AS landing_key,
           CASE WHEN request_status IS DISTINCT FROM 200 OR file_name = '' THEN 'request_failed'
                WHEN upload_status IS DISTINCT FROM 204 OR body IS NULL THEN 'upload_failed'
                ELSE 'landed' END AS outcome
    FROM outbox_files WHERE is_file
    WINDOW batch AS (PARTITION BY client_id, source_system))"""

EXTRACT_ROWS = """(
    SELECT 'customer_masters' AS table_name, client_id FROM customer_masters
    UNION ALL SELECT 'finance_accounts', client_id FROM finance_accounts
    UNION ALL SELECT 'transaction_details', client_id FROM transaction_details
    UNION ALL SELECT 'complex_join_demo', client_id
              FROM complex_table LEFT JOIN simple_table USING (client_id, id))"""

EXTRACT_SIZES = f"""(
    SELECT table_name, count(client_id) AS row_count
    FROM (VALUES ('customer_masters'), ('finance_accounts'), ('transaction_details'),
                 ('complex_join_demo')) AS extracts(table_name)
    LEFT JOIN {EXTRACT_ROWS} USING (table_name) GROUP BY table_name)"""
