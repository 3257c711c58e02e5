"""Validation, balance and account suggestion queries on the ledger and its master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models import posting_accounts
from ledgerlake.operators.cleaning import filter_valid_orders
from ledgerlake.queries.sql_parts import CLEAN_ORDERS
from ledgerlake.queries.tables import (
    LEARN_BEFORE,
    TableFolder,
    read_raw_orders,
    read_table,
)
from ledgerlake.reports import ledger

_DEBITS_AND_CREDITS = """coalesce(sum(amount) FILTER (amount > 0), 0) AS debit_total,
    coalesce(sum(-amount) FILTER (amount < 0), 0) AS credit_total"""


def _read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_details")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "finance_accounts")


def erp_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the extracted tables that have no matching parent row."""
    return ledger.find_orphan_references(TableFolder(spark, data_dir).table)


ERP_ORPHAN_REFERENCES_SQL = """
    SELECT reference_name, client_id, missing_id, count(*) AS row_count
    FROM (SELECT 'transaction_account' AS reference_name, client_id, account_id AS missing_id
          FROM transaction_details ANTI JOIN finance_accounts USING (client_id, account_id)
          UNION ALL SELECT 'transaction_customer', client_id, customer_id
          FROM transaction_details ANTI JOIN customer_masters USING (client_id, customer_id)
          UNION ALL SELECT 'complex_customer', client_id, customer_id
          FROM complex_table ANTI JOIN customer_masters USING (client_id, customer_id)
          UNION ALL SELECT 'simple_complex', client_id, id
          FROM simple_table ANTI JOIN complex_table USING (client_id, id))
    WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def unbalanced_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journal entries whose debits and credits differ or that have missing amounts."""
    return ledger.unbalanced_journals(_read_ledger_lines(spark, data_dir))


UNBALANCED_JOURNALS_SQL = f"""
    SELECT client_id, journal_id, count(*) AS line_count,
           count(*) - count(amount) AS missing_amounts,
           {_DEBITS_AND_CREDITS}, coalesce(sum(amount), 0) AS difference
    FROM transaction_details WHERE journal_id IS NOT NULL
    GROUP BY ALL HAVING difference <> 0 OR missing_amounts > 0
"""


def order_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each job order's value with the amount billed in the ledger."""
    orders_df = filter_valid_orders(read_raw_orders(spark, data_dir))
    return ledger.order_ledger_reconciliation(
        orders_df, _read_ledger_lines(spark, data_dir)
    )


ORDER_LEDGER_RECONCILIATION_SQL = f"""
    SELECT client_id, idcommessa, ordered_value, billed_value,
           CASE WHEN billed_value IS NULL THEN 'not_billed'
                WHEN ordered_value IS NULL THEN 'no_order'
                WHEN billed_value = ordered_value THEN 'matched'
                WHEN billed_value < ordered_value THEN 'under_billed'
                ELSE 'over_billed' END AS status
    FROM (SELECT client_id, idcommessa, sum(valore_ordine) AS ordered_value
          FROM {CLEAN_ORDERS} GROUP BY ALL)
    FULL JOIN (SELECT client_id, idcommessa, -coalesce(sum(amount), 0) AS billed_value
               FROM transaction_details GROUP BY ALL) USING (client_id, idcommessa)
    WHERE idcommessa IS NOT NULL
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tenant's customer records into entities linked by VAT number or email."""
    return ledger.customer_identity_groups(
        read_table(spark, data_dir, "customer_masters")
    )


CUSTOMER_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE holders AS (
        SELECT client_id, customer_id, kind, nullif(upper(trim(held, ' ')), '') AS held
        FROM customer_masters UNPIVOT (held FOR kind IN (vat_number, email))
    ), links AS (
        SELECT DISTINCT client_id, a.customer_id AS member, b.customer_id AS linked
        FROM holders a JOIN holders b USING (client_id, kind, held)
    ), reached AS (
        SELECT client_id, customer_id, customer_id AS member FROM customer_masters
        UNION
        SELECT client_id, customer_id, linked FROM reached JOIN links USING (client_id, member)
    )
    SELECT client_id, customer_id, min(member) AS master_customer_id, count(*) AS group_size
    FROM reached GROUP BY ALL
"""


def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's monthly trial balance."""
    return ledger.monthly_account_balances(
        _read_ledger_lines(spark, data_dir), _read_accounts(spark, data_dir)
    )


MONTHLY_ACCOUNT_BALANCES_SQL = f"""
    SELECT client_id, account_id, posting_month, account_code, account_type, debit_total,
           credit_total,
           sum(change) OVER (PARTITION BY client_id, account_id ORDER BY posting_month)
               AS closing_balance
    FROM (SELECT client_id, account_id, strftime(posting_date, '%Y-%m') AS posting_month,
                 {_DEBITS_AND_CREDITS}, sum(amount) AS change
          FROM transaction_details
          WHERE account_id IS NOT NULL AND posting_date IS NOT NULL AND amount IS NOT NULL
          GROUP BY ALL)
    LEFT JOIN finance_accounts USING (client_id, account_id)
"""


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ledger balances through each tenant's chart of accounts."""
    return ledger.account_tree_rollup(
        _read_ledger_lines(spark, data_dir), _read_accounts(spark, data_dir)
    )


ACCOUNT_TREE_ROLLUP_SQL = """
    WITH RECURSIVE links AS (
        SELECT a.client_id, a.account_id, p.account_id AS ancestor
        FROM finance_accounts a
        JOIN finance_accounts p ON p.client_id = a.client_id AND p.account_id = a.parent_account_id
    ), ancestry AS (
        SELECT * FROM links
        UNION
        SELECT a.client_id, a.account_id, l.ancestor
        FROM ancestry a JOIN links l ON l.client_id = a.client_id AND l.account_id = a.ancestor
    ), own AS (
        SELECT client_id, account_id, coalesce(sum(amount), 0) AS own_balance
        FROM finance_accounts LEFT JOIN transaction_details USING (client_id, account_id)
        GROUP BY ALL
    ), upward AS (
        SELECT client_id, account_id, count(*) FILTER (ancestor <> account_id) AS others,
               bool_or(ancestor = account_id) AS looped
        FROM ancestry GROUP BY ALL
    ), downward AS (
        SELECT client_id, ancestor AS account_id, sum(own_balance) AS below, count(*) AS accounts
        FROM ancestry JOIN own USING (client_id, account_id)
        WHERE ancestor <> ancestry.account_id GROUP BY client_id, ancestor
    )
    SELECT client_id, account_id, coalesce(others, 0)::INT AS depth,
           coalesce(looped, false) AS in_loop, own_balance,
           own_balance + coalesce(below, 0) AS subtree_balance,
           1 + coalesce(accounts, 0) AS subtree_accounts
    FROM own LEFT JOIN upward USING (client_id, account_id)
    LEFT JOIN downward USING (client_id, account_id)
"""


def suggest_posting_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an account for each recent or unassigned ledger line, based on past postings."""
    lines_df = _read_ledger_lines(spark, data_dir)
    accounts_df = _read_accounts(spark, data_dir)
    return posting_accounts.suggest_posting_accounts(
        lines_df, accounts_df, LEARN_BEFORE
    ).lines
