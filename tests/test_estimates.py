"""Tests that compare approximate aggregates with exact results and evaluate models on held-out rows."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from ledgerlake.models.anomalies import score_order_anomalies
from ledgerlake.models.order_values import estimate_order_values
from ledgerlake.models.posting_accounts import AccountModel, suggest_posting_accounts
from ledgerlake.queries import ledger, orders
from ledgerlake.queries.sql_parts import CLEAN_ORDERS, PARSED_ORDERS, parse_date_sql
from ledgerlake.queries.tables import LEARN_BEFORE, TableFolder, read_raw_orders
from ledgerlake.reports.orders import approx_order_value_quantiles
from tests.support import to_multiset, connect_duckdb

RECENT_QUOTES = f"""(
    SELECT * FROM {PARSED_ORDERS}
    WHERE {parse_date_sql("order_date_raw")} >= '2023-10-01' AND totale_preventivo_commerciale > 0)"""
LABELLED_LINES = """(
    SELECT *, coalesce(account_code IS NOT NULL AND posting_date < '2023-10-01', false) AS teaches
    FROM transaction_details LEFT JOIN finance_accounts USING (client_id, account_id))"""


def test_approx_distinct_orders_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT client_id, coalesce(snapshot_hour, ''), count(*), count(DISTINCT idcommessa)
           FROM historical_raw_orders GROUP BY client_id, ROLLUP (snapshot_hour)"""
    )
    expected = {tuple(row[:2]): row[2:] for row in exact.fetchall()}
    actual = orders.approx_distinct_orders(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        row_count, distinct_count = expected[row.client_id, row.snapshot_hour]
        assert (row.row_count, row.scope) == (
            row_count,
            "snapshot" if row.snapshot_hour else "tenant",
        )
        assert abs(row.approx_orders - distinct_count) <= (
            max(2, 0.05 * distinct_count) if distinct_count else 0
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT client_id, list_sort(list(valore_ordine)) FROM {CLEAN_ORDERS} GROUP BY 1"
    )
    values = dict(exact.fetchall())
    actual = orders.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * len(values)
    for client_id, pct, count, value in actual:
        lower_rank = bisect_left(values[client_id], value)
        upper_rank = bisect_right(values[client_id], value)
        assert count == len(values[client_id]) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.002) * count + 1
            and upper_rank >= (pct / 100 - 0.002) * count - 1
        )


def test_quantiles_distinguish_amounts_beyond_double_precision(frame):
    base, cent = Decimal(9 * 10**15), Decimal("0.01")
    rows = [("vast", base + n * cent) for n in range(40)] + [("small", cent)]
    amounts_df = frame(rows, "client_id string, valore_ordine decimal(18,2)")
    assert to_multiset(
        approx_order_value_quantiles(amounts_df, (1, 50, 99))
    ) == to_multiset(
        [("vast", pct, 40, base + n * cent) for pct, n in ((1, 0), (50, 19), (99, 39))]
        + [("small", pct, 1, cent) for pct in (1, 50, 99)]
    )


def test_every_recent_quote_gets_a_finite_estimate(spark, data_dir):
    estimates = orders.estimate_order_values(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        f"SELECT client_id, file_name, line_no, totale_preventivo_commerciale FROM {RECENT_QUOTES}"
    )
    assert to_multiset(estimates.drop("estimated_value")) == to_multiset(
        expected.fetchall()
    )
    assert all(0 < row.estimated_value < math.inf for row in estimates.collect())


def test_estimates_beat_quote_baseline_without_label_leakage(spark, sample_dir):
    raw_df = read_raw_orders(spark, sample_dir)
    estimates, *reported_errors = estimate_order_values(raw_df, LEARN_BEFORE)
    connection = connect_duckdb(sample_dir).register("estimates", estimates.toArrow())
    model_error, quote_error = connection.sql(
        f"""SELECT median(abs(ln(estimated_value / valore_ordine))),
                   median(abs(ln(quote_total / valore_ordine)))
            FROM estimates JOIN {RECENT_QUOTES} USING (client_id, file_name, line_no)
            WHERE valore_ordine > 0"""
    ).fetchall()[0]
    assert model_error < 0.4 * quote_error
    assert reported_errors == pytest.approx([model_error, quote_error], rel=0.01)

    masked_label = expr("IF(order_date_raw < '2023-10-01', valore_ordine_raw, NULL)")
    masked_result = estimate_order_values(
        raw_df.withColumn("valore_ordine_raw", masked_label), LEARN_BEFORE
    )
    assert to_multiset(masked_result.quotes) == to_multiset(estimates)


def test_estimate_falls_back_to_quote_without_training_data(spark, awkward_dir):
    raw_df = read_raw_orders(spark, awkward_dir)
    estimates = estimate_order_values(raw_df, date(2000, 1, 1)).quotes.collect()
    assert estimates and all(
        row.estimated_value == float(row.quote_total) for row in estimates
    )


def test_every_non_training_line_gets_a_code_from_training_set(spark, data_dir):
    suggestions = ledger.suggest_posting_accounts(spark, data_dir)
    connection = connect_duckdb(data_dir)
    non_training_lines = connection.sql(
        f"SELECT client_id, transaction_id, account_code FROM {LABELLED_LINES} WHERE NOT teaches"
    )
    training_codes = connection.sql(
        f"SELECT account_code FROM {LABELLED_LINES} WHERE teaches"
    ).fetchall()
    assert to_multiset(suggestions.select(suggestions.columns[:3])) == to_multiset(
        non_training_lines.fetchall()
    )
    assert set(to_multiset(suggestions.select("suggested_code"))) <= set(training_codes)
    assert all(0 <= row.confidence <= 1 for row in suggestions.collect())


def test_suggestions_beat_majority_class_baseline(spark, sample_dir):
    majority_code = f"SELECT mode(account_code) FROM {LABELLED_LINES} WHERE teaches"
    (majority_code,) = connect_duckdb(sample_dir).sql(majority_code).fetchall()[0]
    model_accuracy, baseline_accuracy = (
        ledger.suggest_posting_accounts(spark, sample_dir)
        .selectExpr(
            "avg(int(booked_code = suggested_code))",
            f"avg(int(booked_code = '{majority_code}'))",
        )
        .first()
    )
    assert model_accuracy > baseline_accuracy + 0.5


def test_account_model_handles_zero_or_one_class(spark, awkward_dir):
    tables = TableFolder(spark, awkward_dir)
    for code in (None, "only"):
        accounts = tables.table("finance_accounts").withColumn(
            "account_code", lit(code).cast("string")
        )
        result = suggest_posting_accounts(
            tables.table("transaction_details"), accounts, LEARN_BEFORE
        )
        assert set(to_multiset(result.lines.select("suggested_code"))) == {(code,)}


def test_account_model_scales_to_twenty_thousand_classes(spark):
    lines_df = spark.range(20_000).selectExpr(
        "string(id) AS booked_code",
        "translate(id, '0123456789', 'abcdefghij') AS memo",
        "id + 1 AS amount",
        "id AS customer_id",
        "string(NULL) AS idcommessa",
    )
    predictions_df = AccountModel.fit(lines_df).predict(lines_df)
    assert predictions_df.where("suggested_code = booked_code").count() == 20_000


def test_every_clean_order_gets_a_finite_score(spark, data_dir):
    scores = orders.score_order_anomalies(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).sql(
        f"SELECT client_id, file_name, line_no FROM {CLEAN_ORDERS}"
    )
    assert to_multiset(row[:3] for row in scores) == to_multiset(expected.fetchall())
    assert all(0 <= row.anomaly_score < math.inf for row in scores)


def test_flags_misplaced_decimal_points_but_not_large_quoted_orders(frame):
    rng = random.Random(9)
    quotes = [round(rng.lognormvariate(8, 1)) + 100 for _ in range(2_000)] + [
        50_000_000
    ]
    true_values = [Decimal(round(quote * rng.uniform(0.75, 0.85))) for quote in quotes]
    # The data entry errors are synthetic.
    error_factors = {
        line_no: Decimal(10) ** rng.choice([-2, -1, 1, 2])
        for line_no in rng.sample(range(2_000), 40)
    }
    customers = [None, *"abc"]
    rows = [
        (
            "t",
            "f",
            line_no,
            None,
            rng.choice(customers),
            value * error_factors.get(line_no, 1),
            Decimal(quote),
        )
        for line_no, (value, quote) in enumerate(zip(true_values, quotes))
    ]
    unquoted_outlier = ("t", "f", -1, None, "a", Decimal(10**9), None)
    schema = (
        "client_id string, file_name string, line_no bigint, idcommessa string, "
        "customer_code string, valore_ordine decimal(18,2), "
        "totale_preventivo_commerciale decimal(18,2)"
    )

    flagged = (
        score_order_anomalies(frame([*rows, unquoted_outlier], schema))
        .where("suspicious")
        .collect()
    )

    assert {row.line_no for row in flagged} == {*error_factors, -1}
    assert all(
        row.suggested_value == true_values[row.line_no]
        for row in flagged
        if row.line_no in error_factors
    )
