from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.functions import amounts, keys, text
from tests import awkward_tables, by_hand
from tests.support import to_multiset


@pytest.fixture
def apply(frame):
    def evaluate(column_fn, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}")
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def _generate_amount_strings() -> list[str | None]:
    rng = random.Random(1)
    fragments = [*"0159,.-+eEfd \t", "00", "12345678", "nan", "Inf"]
    fuzzed = [
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(3_000)
    ]
    edge_cases = [
        "0e50",
        "1e-999999999",
        "1e999999999",
        "0" * 60 + "1",
        "0," + "9" * 60,
        "1" * 60,
    ]
    return [*awkward_tables.AMOUNTS, *edge_cases, *fuzzed]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (amounts.parse_float, by_hand.to_float),
        (amounts.parse_decimal, by_hand.to_cents),
    ],
)
def test_amount_parsing_matches_reference_implementation(
    apply, configure, ansi, parse, expected
):
    configure("spark.sql.ansi.enabled", ansi)
    texts = _generate_amount_strings()
    assert to_multiset(zip(texts, apply(parse, texts))) == to_multiset(
        zip(texts, map(expected, texts))
    )


def test_thousands_separators_are_parsed_only_if_unambiguous(apply):
    expected = {
        "1.234,56": "1234.56",
        "1,234,567.8": "1234567.80",
        "\N{EURO SIGN} -2\N{NO-BREAK SPACE}229 500,00": "-2229500.00",
        "9.999.999.999.999.999,99": "9999999999999999.99",
        "09.999.999.999.999.999,99": None,
        "1.234.567": None,
        "1.234.56": None,
        "1,234.567,89": None,
        "12.34,56": None,
        "45,10-": None,
    }
    actual = apply(amounts.parse_grouped, expected)
    assert actual == [value and Decimal(value) for value in expected.values()]


def test_float32_round_trip_matches_numpy(apply):
    rng = random.Random(2)
    values = [
        Decimal(rng.randrange(1, 10 ** rng.randint(1, 18))) / 100 for _ in range(2_000)
    ]
    float32_values = (Decimal(float(np.float32(str(value)))) for value in values)
    expected = [
        value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in float32_values
    ]
    assert apply(amounts.as_stored_in_float, values, amounts.MONEY_TYPE) == expected


def test_rejects_unknown_amount_type(spark):
    with pytest.raises(ValueError, match="amount_type"):
        amounts.parse_amount(lit("1"), "double")


def test_table_name_strips_only_last_extension(apply):
    expected = {
        "a.csv": "a",
        "x.tar.gz": "x.tar",
        "noext": "noext",
        "trail.": "trail",
        "..": "..",
    }
    expected |= {".hidden": ".hidden", "..a.b": "..a", "a\nb.c\n": "a\nb"}
    assert apply(keys.table_name, expected) == list(expected.values())


def test_run_timestamps_are_formatted_in_utc():
    run_time = datetime(2024, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    assert (text.day_stamp(run_time), text.hour_stamp(run_time)) == (
        "2023-12-31",
        "2023_12_31_23",
    )
