"""A small test data lake in which nearly every row is an edge case.

All data, including the corrupt files and the email addresses, is synthetic.
"""

from __future__ import annotations

import gzip
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.queries.tables import SCHEMAS
from tests.support import ORDER_HEADER, RUN_TIME, make_clean_table, parquet_bytes

TENANTS = ["Acme", "Acme2", "Beta", "BETA", "007", "Città 1%", "_a_b", "stranger"]
ORDER_IDS = [
    None,
    "",
    " ",
    "1",
    "01",
    "1.0",
    " 1 ",
    "a",
    "A",
    "a.0.0",
    " idcommessa ",
    "2",
    "3",
]
PARSEABLE_AMOUNTS = [
    "12,50",
    "12.5",
    " 12,5\t",
    "7",
    "7,00",
    "1234567,89",
    ",5",
    "5,",
    "+7,0",
    "1e3",
]
AMOUNTS = [
    *[*PARSEABLE_AMOUNTS, "2,5E+2"] * 3,
    *(
        None,
        "",
        " ",
        "\x0b",
        "0",
        "-0,001",
        "-5",
        "0,004",
        "0,005",
        "0,125",
        "1e-50",
        "1e39",
    ),
    *(
        "9999999999999999,99",
        "9999999999999999,995",
        "NaN",
        "-nan",
        "inf",
        "-Infinity",
        "12,5f",
    ),
    *(
        "0x1p3",
        "1_000",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "1.234,56",
        "1,234.5",
        "1.234.567",
        "n/d",
    ),
    *(
        "1.234.56",
        "12.34,56",
        "\N{EURO SIGN} -5,1",
        "1\N{NO-BREAK SPACE}000,00",
        "1.234,56\n",
    ),
]
DATE_STRINGS = [
    None,
    "",
    "2023-02-30",
    "2023-1-5",
    "05/01/2023",
    " 2023-01-05",
    "2023-01-05\n",
]
DATE_STRINGS += ["2023-01-05", "2023-09-30", "2023-10-01", "2024-02-29"] * 2
TEXTS = [
    None,
    "",
    "  ",
    "a;b",
    'say "hi"',
    '"',
    "x\r\ny\n",
    "\r",
    "\\",
    "è\U0001f600",
    "\uffee",
]
TEXTS += ["\N{BYTE ORDER MARK}x", "NULL", "#", "long " * 8_000]
# Includes a time in the North American daylight saving gap, and both extract cutoffs.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1),
    datetime(2023, 7, 1, 0, 0, 0, 1),
]
TIMESTAMPS += [
    datetime(2023, 12, 1),
    RUN_TIME - timedelta(days=7),
    RUN_TIME - timedelta(seconds=300),
]
HOURS = [
    "2023_11_01_00",
    "2023_12_03_15",
    "2023_12_15_00",
    "2023_12_20_07",
    "2024_01_02_15",
]
DECIMAL_AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.01", "-0.01", "5.00", "-5.00", "9999999999999999.99"]),
]

ORDERS_TABLE = "sales_and_accounting_raw"
FILE_NAMES = [
    f"{ORDERS_TABLE}{suffix}" for suffix in ("", ".csv", ".0000001", ".", ".csv.old")
]
FILE_NAMES += [
    "transaction_details.csv",
    "transaction_details.0000002",
    "Sales.CSV",
    ".hidden",
]
FILE_NAMES += [
    "_x.csv",
    "a b%25 [c]:*.csv",
    "città.tar.gz",
    "..",
    "~",
    "\U0001f600",
    "\uffee",
]
LEDGER_HEADER = "amount;TRANSACTION_ID;account_id;posting_date\n"
CSV_BODIES = [
    b"",
    b"\xef\xbb\xbf",
    b"\n\r\n",
    ORDER_HEADER.encode(),
    f"\N{BYTE ORDER MARK}{ORDER_HEADER}J;1;1\r\n\r\n007;12,5;x\r\n8;NaN;\r\n9;-1;1".encode(),
    f'{ORDER_HEADER}short;1\n"a;""b""\r\nc";" 3,5 ";1e3\n5" pipe;2;"x"y\n1;2;3;4\n;7;\n'.encode(),
    b'\xef\xbb\xbf"note";valore_ordine_raw;Note\ncitt\xe0;4;other\n \n"";5;\n"open;6;\n7;8;9\n',
    b"ID;id;flag;day;at\n1;1.5;True;2024-02-29;2023-01-01 23:59:59.5\n"
    b"-2;;False;;2023-01-01 00:00:00\n",
    b"id;flag;day;at\n007;true;2023-02-29;2023-01-01 24:00:00\n",
    f"{LEDGER_HEADER}1.5;1;2.0;2023-01-01\n;2.0;;\n1.555;3;;\n1;;;\n"
    "1;4; 5;\n1;5;;2023-02-30\n".encode(),
    f"{LEDGER_HEADER}-0.5;9223372036854775807;-1;\n1;9223372036854775808;;\n"
    "1;6\n1,5;7;;\n".encode(),
]
UPLOAD_BODIES = [
    *CSV_BODIES[:6],
    'Note\tIDCOMMESSA\n"a\tb"\t città\n'.encode("utf-16le"),
    b'[{"idcommessa": 7.0}, {}, {"NOTE": "\\"\\r"}]',
    b'{"note": "whole"}\n{"note": "cut',
    parquet_bytes(make_clean_table(("1", 1.5, "t"))),
]


def _build_clean_file_bodies(tenant: str) -> list[bytes]:
    valid_table = make_clean_table(
        ("1", 1.5, tenant), (None, float("nan"), tenant.upper())
    )
    tables = [
        valid_table,
        valid_table.rename_columns(
            [name.swapcase() for name in valid_table.column_names]
        ),
        valid_table.drop_columns("VALORE_ORDINE"),
        valid_table.select([1, 0, 2, 3, 4]),
        valid_table.append_column("extra", pa.array([1, 2])),
        make_clean_table(),
        make_clean_table(("2", 0.0, tenant), ("2", None, tenant), ("3", -1.0, tenant)),
        make_clean_table(("4", -1.0, "other"), ("5", 2.0, None)),
    ]
    return [*map(parquet_bytes, tables), parquet_bytes(valid_table)[:-9], b""]


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def pick_values(*choices) -> tuple:
        return tuple(rng.choice(options) for options in choices)

    def make_duplicates(count: int, *choices) -> list[tuple]:
        return [pick_values(*choices) for _ in range(count)] * 2

    def sample_keys(count: int, *choices) -> list[tuple]:
        return rng.sample(list(product(*choices)), count)

    ids = [None, *range(1, 9)]
    files = ["a", "B", "\uffee", "\U0001f600"]
    sources = ["erp", "erp/raw_data", "crm%2F"]
    raw_folders = [f"raw_data/{source}" for source in sources] + [
        "raw_data",
        "raw_data_old/erp",
    ]
    raw_folders += [
        f"historical_raw_data/{hour}" for hour in [*HOURS, "latest", f"{HOURS[0]}/deep"]
    ]
    raw_keys = [
        "/".join(key)
        for key in sample_keys(
            330, TENANTS, [*raw_folders, "data_catalog/old"], FILE_NAMES
        )
    ]
    raw_keys += [
        "readme",
        "Acme/raw_data/",
        "empty/raw_data/erp/",
        f"Acme/data_catalog/{ORDERS_TABLE}/x",
    ]
    clean_folders = ["clean_data/{}", "clean_data/{}/old", "clean_data/{}/new"]
    clean_folders += [f"historical_clean_data/{{}}/{hour}" for hour in HOURS[::2]]
    clean_names = ["a.parquet", "b [1].parquet", "_c.parquet", "_SUCCESS"]
    status_codes = [
        None,
        [],
        [200],
        [201],
        [200],
        [204, 500, 201],
        [None, 200],
        [500] * 3 + [200],
    ]
    clean_objects = [
        (
            f"{folder.format(tenant)}/{name}",
            *pick_values(TIMESTAMPS, _build_clean_file_bodies(tenant), status_codes),
        )
        for folder, tenant, name in sample_keys(
            90,
            clean_folders,
            sorted({tenant.lower() for tenant in TENANTS}),
            clean_names,
        )
    ]
    clean_objects += [
        (key, RUN_TIME, b"", [200])
        for key in ("clean_data/acme/", "clean_data/acme.txt")
    ]
    requests = [
        (
            request_id,
            *pick_values(
                TIMESTAMPS,
                [None, "", "acme", *TENANTS[:4]],
                [None, "", "erp", "a/../b"],
            ),
            *pick_values(
                [None, "", " ", "..", "a", "a", "b"],
                [None, "True", "true", "False", "False"],
            ),
            *pick_values([None, 204, 204, 200, 500], [None, *TIMESTAMPS], [None, 0, 5]),
        )
        for request_id in rng.sample(range(1000), 300)
    ]
    identifiers = [
        None,
        "",
        " ",
        "x",
        " X ",
        "a@example.test",
        "A@EXAMPLE.TEST",
        *"bcdefgh",
    ]

    return {
        "tenants": [
            (tenant, rng.choice(sources), f"drive {index}/.out")
            for index, tenant in enumerate([*TENANTS[:-1], "idle", "CLIENT_ID_MISSING"])
        ],
        ORDERS_TABLE: [
            (
                *key,
                *pick_values(
                    ORDER_IDS,
                    AMOUNTS,
                    AMOUNTS,
                    [None, "", *"abcdefghijkl"],
                    DATE_STRINGS,
                    TEXTS,
                ),
            )
            for key in [
                *sample_keys(500, TENANTS, files, range(1, 25)),
                ("single", "a", 5),
            ]
        ],
        "historical_raw_orders": [
            (
                *key,
                *pick_values(
                    ORDER_IDS[:6], ["7", "7,00", "8", "0", None], ["1", "1,0", None]
                ),
            )
            for key in [
                *sample_keys(200, TENANTS[:6], HOURS, files[:2], range(1, 8)),
                ("Acme", "2023_12_10_00", "a", 1),
                ("Beta", "2024_01_02_16", "a", 2),
                ("late", "2024_01_01_00", "a", 1),
            ]
        ],
        "customer_masters": [
            (
                *key,
                *pick_values(
                    [None, *"abcd"], TEXTS, identifiers, identifiers, DECIMAL_AMOUNTS
                ),
                *pick_values([None, True, False], TEXTS, [None, *TIMESTAMPS]),
            )
            for key in sample_keys(70, range(-3, 12), TENANTS)
        ],
        "finance_accounts": [
            (*key, *pick_values([None, "1", "2"], TEXTS, [None, "asset"], ids))
            for key in sample_keys(55, range(1, 9), TENANTS)
        ],
        "transaction_details": [
            (
                *key,
                *pick_values(
                    ids,
                    ids,
                    ids,
                    ORDER_IDS,
                    [None, date(2022, 12, 31), date(2023, 10, 1)],
                ),
                *pick_values(DECIMAL_AMOUNTS, TEXTS, [None, *TIMESTAMPS]),
            )
            for key in sample_keys(
                200, [-(2**63), *range(30), 10**12, 2**63 - 1], TENANTS
            )
        ],
        "complex_table": make_duplicates(
            40, ids, TENANTS, ids, TEXTS, [None, RUN_TIME.date()], DECIMAL_AMOUNTS
        ),
        "simple_table": make_duplicates(
            40, ids, TENANTS, TEXTS, [None, 0.1, 1e22, float("nan")], TIMESTAMPS
        ),
        "outbox_files": [
            (
                *key,
                *pick_values(
                    [True] * 9 + [False], [None, *CSV_BODIES, *CSV_BODIES[4:7] * 4]
                ),
                *pick_values([200] * 18 + [None, 403], [204] * 18 + [None, 200]),
            )
            for key in sample_keys(
                70, TENANTS, sources, [*FILE_NAMES[:5], *FILE_NAMES[8:13], ""]
            )
        ],
        "ingest_requests": requests + requests[:40],
        "raw_objects": [
            (key, *pick_values(TIMESTAMPS, CSV_BODIES)) for key in raw_keys
        ],
        "clean_objects": clean_objects,
        "drive_objects": [
            (
                f"drive {index}/{folder}/{name}",
                RUN_TIME,
                rng.choice(_build_clean_file_bodies("acme")),
            )
            for index, folder, name in sample_keys(
                30, range(4), [".out", ".out/a", ".out2"], clean_names
            )
        ],
        "mixed_uploads": [
            (
                f"{tenant}/{folder}/{index}",
                RUN_TIME,
                rng.choice([bytes, gzip.compress])(body),
            )
            for tenant, folder, (index, body) in sample_keys(
                40,
                TENANTS,
                ["raw_data/a", "raw_data/b", "other"],
                enumerate(UPLOAD_BODIES),
            )
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return data_dir
