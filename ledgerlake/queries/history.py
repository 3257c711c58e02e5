"""Order history queries: backfills, point-in-time reads and change tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions import keys
from ledgerlake.functions.amounts import AmountType
from ledgerlake.functions.text import hour_stamp
from ledgerlake.operators import snapshots
from ledgerlake.operators.cleaning import clean_schema
from ledgerlake.plans import history
from ledgerlake.queries.sql_parts import CLEAN_HISTORY, PARSED_HISTORY
from ledgerlake.queries.tables import AUDIT_TIME, load_raw_store, read_table
from ledgerlake.sources.parquet_files import read_rows
from ledgerlake.sources.store import WorkingCopy

_NUMBERED_SNAPSHOTS = f"""
    WITH calendar AS (
        SELECT client_id, snapshot_hour,
               row_number() OVER (PARTITION BY client_id ORDER BY snapshot_hour) AS step
        FROM historical_raw_orders GROUP BY client_id, snapshot_hour
    ), kept AS (
        SELECT client_id, step, snapshot_hour, idcommessa, valore_ordine,
               totale_preventivo_commerciale
        FROM {CLEAN_HISTORY} JOIN calendar USING (client_id, snapshot_hour)
        WHERE idcommessa IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY client_id, step, idcommessa
                                   ORDER BY file_name DESC, line_no DESC) = 1
    )"""


def _read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "historical_raw_orders")


def read_archived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of every snapshot in raw history, with their tenant and hour."""
    return history.read_archived_orders(load_raw_store(spark, data_dir))


def _run_backfill(raw_history: DataFrame, amount_type: AmountType) -> DataFrame:
    clean = WorkingCopy(raw_history.sparkSession)
    history.backfill_clean_history(raw_history, clean, amount_type)
    backfilled = read_rows(clean, clean.list_files(), clean_schema(amount_type).lower())
    hour = keys.segment(col("object_key"), 3).alias("snapshot_hour")
    return backfilled.select(hour, "*").drop("object_key")


def backfill_from_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill clean history directly from the archived CSV files and return it."""
    return _run_backfill(read_archived_orders(spark, data_dir), "float")


def backfill_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill clean history from every snapshot in the raw history table and return it."""
    return _run_backfill(_read_raw_history(spark, data_dir), "decimal")


BACKFILL_CLEAN_HISTORY_SQL = f"""
    SELECT snapshot_hour, idcommessa, valore_ordine, totale_preventivo_commerciale,
           client_id AS client_id_fk, replace(left(snapshot_hour, 10), '_', '-') AS processed_date
    FROM {CLEAN_HISTORY}
"""


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's clean orders as of ``AUDIT_TIME``."""
    return snapshots.get_orders_as_of(
        _read_raw_history(spark, data_dir), hour_stamp(AUDIT_TIME)
    )


ORDERS_AS_OF_SQL = f"""
    SELECT client_id, snapshot_hour, idcommessa, valore_ordine, totale_preventivo_commerciale
    FROM {CLEAN_HISTORY}
    JOIN (SELECT client_id, max(snapshot_hour) AS snapshot_hour FROM historical_raw_orders h
          WHERE h.snapshot_hour <= '2023_12_15_00' GROUP BY client_id)
        USING (client_id, snapshot_hour)
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, updated or deleted between consecutive snapshots."""
    return snapshots.OrderSnapshots(_read_raw_history(spark, data_dir)).changes()


SNAPSHOT_CHANGES_SQL = f"""{_NUMBERED_SNAPSHOTS}
    SELECT client_id, calendar.snapshot_hour, idcommessa,
           CASE WHEN a.valore_ordine IS NULL THEN 'insert'
                WHEN b.valore_ordine IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           a.valore_ordine AS old_value, b.valore_ordine AS new_value,
           a.totale_preventivo_commerciale AS old_quote,
           b.totale_preventivo_commerciale AS new_quote
    FROM (SELECT * REPLACE (step + 1 AS step) FROM kept) a
    FULL JOIN kept b USING (client_id, step, idcommessa)
    JOIN calendar USING (client_id, step)
    WHERE step > 1
      AND (old_value IS DISTINCT FROM new_value OR old_quote IS DISTINCT FROM new_quote)
"""


def upsert_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier and later snapshots in two runs and return the stored order table."""
    raw_history = _read_raw_history(spark, data_dir)
    store = WorkingCopy(spark)
    is_early = col("snapshot_hour") <= hour_stamp(AUDIT_TIME)
    history.OrderBook(store).merge(raw_history.where(is_early))
    history.OrderBook(store).merge(raw_history.where(~is_early))
    return history.OrderBook(store).read()


UPSERT_CLEAN_ORDERS_SQL = f"""{_NUMBERED_SNAPSHOTS}
    SELECT client_id, idcommessa, valore_ordine, totale_preventivo_commerciale,
           min(snapshot_hour) OVER sightings AS first_seen_hour, snapshot_hour AS last_seen_hour,
           step < (SELECT max(step) FROM calendar WHERE client_id = kept.client_id) AS is_deleted
    FROM kept WINDOW sightings AS (PARTITION BY client_id, idcommessa)
    QUALIFY step = max(step) OVER sightings
"""


def order_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every order with its validity interval (SCD Type 2)."""
    return history.write_order_versions(
        _read_raw_history(spark, data_dir), WorkingCopy(spark)
    )


ORDER_VALUE_HISTORY_SQL = f"""{_NUMBERED_SNAPSHOTS}
    SELECT client_id, idcommessa, valid_from, snapshot_hour AS valid_to, valore_ordine,
           totale_preventivo_commerciale
    FROM (SELECT client_id, idcommessa, valore_ordine, totale_preventivo_commerciale, island,
                 min(snapshot_hour) AS valid_from, max(step) + 1 AS step
          FROM (SELECT *, step - row_number() OVER (
                              PARTITION BY client_id, idcommessa, valore_ordine,
                                           totale_preventivo_commerciale ORDER BY step) AS island
                FROM kept)
          GROUP BY ALL)
    LEFT JOIN calendar USING (client_id, step)
"""


def snapshot_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per snapshot, flagging snapshots that appear truncated."""
    return snapshots.OrderSnapshots(_read_raw_history(spark, data_dir)).control_totals()


SNAPSHOT_VOLUME_ALERTS_SQL = f"""
    SELECT *, lag(raw_rows) OVER tenant AS previous_raw_rows,
           total_value - lag(total_value) OVER tenant AS value_change,
           coalesce(2 * raw_rows < lag(raw_rows) OVER tenant, false) AS cut_short
    FROM (SELECT client_id, snapshot_hour, count(*) AS raw_rows, count(kept) AS clean_rows,
                 coalesce(sum(kept), 0) AS total_value
          FROM (SELECT *, IF(NOT is_leading AND valore_ordine > 0, valore_ordine, NULL) AS kept
                FROM {PARSED_HISTORY})
          GROUP BY ALL)
    WINDOW tenant AS (PARTITION BY client_id ORDER BY snapshot_hour)
"""
