"""Reconciliation and integrity reports on the tables extracted from the source systems."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    substring_index,
    when,
)

from ledgerlake.functions.amounts import TOTAL_TYPE, total
from ledgerlake.functions.text import normalize_code
from ledgerlake.operators.cleaning import ORDER_ID, VALUE_COLUMN
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.hierarchy import roll_up
from ledgerlake.operators.joins import LookupTable

_ACCOUNT_KEY_COLUMNS = ["client_id", "account_id"]


class ForeignKey(NamedTuple):
    """A column that references ids in another table of the same tenant."""

    name: str
    table: str
    column: str
    target_table: str


ERP_FOREIGN_KEYS = (
    ForeignKey(
        "transaction_account", "transaction_details", "account_id", "finance_accounts"
    ),
    ForeignKey(
        "transaction_customer", "transaction_details", "customer_id", "customer_masters"
    ),
    ForeignKey("complex_customer", "complex_table", "customer_id", "customer_masters"),
    ForeignKey("simple_complex", "simple_table", "id", "complex_table"),
)


def find_orphan_references(
    load_table: Callable[[str], DataFrame],
    foreign_keys: Sequence[ForeignKey] = ERP_FOREIGN_KEYS,
) -> DataFrame:
    """Return foreign key values missing from the tenant's target table, with their row counts."""

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        key_columns = ["client_id", col(foreign_key.column).alias("missing_id")]
        references = (
            load_table(foreign_key.table)
            .where(col(foreign_key.column).isNotNull())
            .groupBy(*key_columns)
        )
        target_ids = (
            load_table(foreign_key.target_table).select(*key_columns).distinct()
        )
        return (
            references.agg(count("*").alias("row_count"))
            .join(target_ids, ["client_id", "missing_id"], "left_anti")
            .select(lit(foreign_key.name).alias("reference_name"), "*")
        )

    return reduce(DataFrame.unionByName, map(find_orphans, foreign_keys))


def _debit_credit_aggregates() -> list[Column]:
    amount = col("amount")
    return [
        total(when(amount > 0, amount)).alias("debit_total"),
        total(when(amount < 0, -amount)).alias("credit_total"),
    ]


def unbalanced_journals(ledger_lines: DataFrame) -> DataFrame:
    """Return journal entries whose debits and credits differ or that have a null amount."""
    return (
        ledger_lines.where("journal_id IS NOT NULL")
        .groupBy("client_id", "journal_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("amount").isNull()).alias("missing_amounts"),
            *_debit_credit_aggregates(),
        )
        .withColumn("difference", col("debit_total") - col("credit_total"))
        .where("difference != 0 OR missing_amounts > 0")
    )


def order_ledger_reconciliation(
    orders: DataFrame, ledger_lines: DataFrame
) -> DataFrame:
    """Reconcile each job order's cleaned value with the amount billed in the ledger.

    Both sides are unioned and summed in one aggregation, which avoids join fan-out on duplicate ids.
    """
    order_amounts = orders.select(
        "client_id", ORDER_ID, col(VALUE_COLUMN).cast(TOTAL_TYPE).alias("ordered")
    )
    credit_amount = -coalesce("amount", lit(0)).cast(TOTAL_TYPE)
    billed_amounts = ledger_lines.select(
        "client_id", ORDER_ID, credit_amount.alias("billed")
    )
    ordered_value = col("ordered_value")
    billed_value = col("billed_value")
    status = (
        when(billed_value.isNull(), "not_billed")
        .when(ordered_value.isNull(), "no_order")
        .when(billed_value < ordered_value, "under_billed")
        .when(billed_value > ordered_value, "over_billed")
        .otherwise("matched")
    )
    return (
        order_amounts.unionByName(billed_amounts, allowMissingColumns=True)
        .where(col(ORDER_ID).isNotNull())
        .groupBy("client_id", ORDER_ID)
        .agg(
            F.sum("ordered").alias("ordered_value"),
            F.sum("billed").alias("billed_value"),
        )
        .withColumn("status", status)
    )


def monthly_account_balances(ledger_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the trial balance: debits, credits and closing balance per account and active month."""
    month = substring_index(col("posting_date").cast("string"), "-", 2)
    cumulative_window = Window.partitionBy(*_ACCOUNT_KEY_COLUMNS).orderBy(
        "posting_month"
    )
    return (
        ledger_lines.where(
            "account_id IS NOT NULL AND posting_date IS NOT NULL AND amount IS NOT NULL"
        )
        .groupBy(*_ACCOUNT_KEY_COLUMNS, month.alias("posting_month"))
        .agg(*_debit_credit_aggregates())
        .withColumn(
            "closing_balance",
            F.sum(expr("debit_total - credit_total")).over(cumulative_window),
        )
        .join(accounts, _ACCOUNT_KEY_COLUMNS, "left")
        .select(
            *_ACCOUNT_KEY_COLUMNS,
            "posting_month",
            "account_code",
            "account_type",
            "debit_total",
            "credit_total",
            "closing_balance",
        )
    )


def account_tree_rollup(ledger_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's own balance and its subtree balance in the chart of accounts."""
    balances = ledger_lines.groupBy(*_ACCOUNT_KEY_COLUMNS).agg(
        total(col("amount")).alias("amount")
    )
    nodes = accounts.join(balances, _ACCOUNT_KEY_COLUMNS, "left").selectExpr(
        "client_id",
        "account_id AS node",
        "parent_account_id AS parent",
        "coalesce(amount, 0) AS amount",
    )
    return roll_up(nodes).selectExpr(
        "client_id",
        "node AS account_id",
        "depth",
        "in_loop",
        "amount AS own_balance",
        "total AS subtree_balance",
        "size AS subtree_accounts",
    )


def customer_identity_groups(
    customers: DataFrame, identifier_columns: Sequence[str] = ("vat_number", "email")
) -> DataFrame:
    """Group a tenant's customers that are transitively linked by shared identifiers.

    Each customer is linked only to the lowest customer id with the same identifier value, so an
    email shared by a million records produces a million edges rather than one per pair.
    """
    join_keys = ["client_id", "kind", "value"]
    identifiers = (
        customers.unpivot(
            ["client_id", "customer_id"], list(identifier_columns), "kind", "value"
        )
        .withColumn("value", normalize_code(col("value")))
        .where("value != ''")
    )
    shared_identifiers = (
        identifiers.groupBy(*join_keys)
        .agg(F.min("customer_id").alias("a"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = (
        LookupTable.of(shared_identifiers, join_keys)
        .join(identifiers, "inner")
        .where("a != customer_id")
    )

    members = connected_components(edges.withColumnRenamed("customer_id", "b"))
    groups = members.groupBy("client_id", "component").agg(
        F.min("node").alias("master"), count("*").alias("size")
    )
    members = LookupTable.of(groups, ["client_id", "component"]).join(members)
    return customers.join(
        members.withColumnRenamed("node", "customer_id"),
        ["client_id", "customer_id"],
        "left",
    ).selectExpr(
        "client_id",
        "customer_id",
        "coalesce(master, customer_id) AS master_customer_id",
        "coalesce(size, 1) AS group_size",
    )
