"""Write and read tables in the raw CSV dialect."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from ledgerlake.scratch import literal_frame
from ledgerlake.sources import csv_dialect
from ledgerlake.sources.csv_blocks import BlockTable, read_blocks
from ledgerlake.sources.csv_records import describe_columns, read_records
from ledgerlake.sources.datasets import (
    ALREADY_GROUPED,
    DATASET,
    MAX_ROWS_PER_FILE,
    STAGING_COLUMN,
    write_datasets,
)
from ledgerlake.sources.filesystem import FileTree
from ledgerlake.sources.store import Store

# Exceeding this column limit usually means the files belong to different tables or aren't CSV.
MAX_COLUMNS_SETTING = "spark.ledgerlake.maxColumns"
DEFAULT_MAX_COLUMNS = 4_096

# Timestamps in raw files have no time zone.
_READ_TYPE_OVERRIDES = {"timestamp": "timestamp_ntz"}


def _cast_to_string(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        return when(value, "True").when(~value, "False")
    return (
        F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")
    )


def _cast_from_string(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    is_binary = isinstance(field.dataType, BinaryType)
    value = unhex(text) if is_binary else text.try_cast(field.dataType)
    error_message = concat(
        lit(f"{field.name} doesn't fit its type in "), col("object_key")
    )
    return when(text.isNotNull(), coalesce(value, raise_error(error_message))).alias(
        field.name
    )


class RawCsvParts:
    """Raw CSV part files, named like ``{table}.0000000``, each with a BOM and a header row."""

    suffix = ""
    always_present = True

    def save(self, df: DataFrame, path: str) -> None:
        # Joins can produce duplicate column names, so reference the columns by position.
        names = df.drop(STAGING_COLUMN).columns
        df = df.toDF(*(f"_{i}" for i in range(len(names))), STAGING_COLUMN)
        fields = df.drop(STAGING_COLUMN).schema.fields
        if any(re.search(r'[;"\r\n]', name) for name in names):
            raise ValueError(
                f"column names can't hold separators, quotes or line breaks: {names}"
            )
        # Spark has no encoding that writes a BOM, so prepend it to the first column name.
        names[0] = csv_dialect.BOM + names[0]
        values = [coalesce(_cast_to_string(field), lit("")) for field in fields]
        (
            df.select(
                *(value.alias(name) for value, name in zip(values, names)),
                STAGING_COLUMN,
            )
            .write.partitionBy(STAGING_COLUMN)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .csv(
                path,
                header=True,
                sep=csv_dialect.SEPARATOR,
                escape='"',
                lineSep="\n",
                # Quote empty values in single-column tables so they aren't read as blank lines.
                emptyValue='""' if len(fields) == 1 else "",
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        )

    def empty_part(self, schema: StructType) -> bytes:
        return f"{csv_dialect.BOM}{csv_dialect.SEPARATOR.join(schema.names)}\n".encode()

    def row_count(self, tree: FileTree, key: str) -> None:
        return None


RAW_CSV = RawCsvParts()


def dataset_folder(table: str) -> str:
    return f"{table}.csv/"


def part_prefix(table: str) -> str:
    """Return the key prefix of a table's part files.

    The part number is the only file extension, so staging assigns every part to its table.
    """
    return f"{dataset_folder(table)}{table}."


def write_raw_csv(df: DataFrame, store: Store, table: str) -> DataFrame:
    """Write ``df`` to the dataset ``{table}.csv/``, overwriting any existing one.

    Returns a DataFrame listing the part files. An empty table produces a header-only file.
    """
    schema = f"{DATASET} string, prefix string"
    target_df = literal_frame(store.spark, [(table, part_prefix(table))], schema)
    df = df.withColumn(DATASET, lit(table))
    parts_df, _ = write_datasets(store, df, target_df, RAW_CSV, ALREADY_GROUPED)
    return parts_df.select("object_key", "size_bytes")


def build_schema(columns: DataFrame, infer: bool) -> StructType:
    """Build a schema from the output of ``describe_columns``, in header order."""
    limit = int(
        columns.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS))
    )
    column_rows = columns.orderBy("position", "column_name").take(limit + 1)
    if len(column_rows) > limit:
        raise ValueError(
            f"the files name over {limit} columns; {MAX_COLUMNS_SETTING} allows more"
        )
    types = [
        _READ_TYPE_OVERRIDES.get(row.data_type, row.data_type) if infer else "string"
        for row in column_rows
    ]
    return StructType(
        [
            StructField(row.column_name, DataType.fromDDL(dtype))
            for row, dtype in zip(column_rows, types)
        ]
    )


def parse_typed_rows(
    blocks: BlockTable, schema: StructType, skip_malformed: bool = False
) -> DataFrame:
    """The blocks' records in ``schema``. A value that doesn't fit its type is an error."""
    # Header names are arbitrary, so use positional column names until the final select.
    positional_names = [f"_{i}" for i in range(len(schema))]
    well_formed = ~col("malformed")
    error_message = format_string(
        "record %d of %s is malformed", "record_no", "object_key"
    )
    return (
        read_records(blocks, ["object_key"], schema.names, into=positional_names)
        .where(
            well_formed
            if skip_malformed
            else assert_true(well_formed, error_message).isNull()
        )
        .select(*map(_cast_from_string, map(col, positional_names), schema.fields))
    )


def read_raw_csv(
    store: Store, folder: str, schema: StructType | None = None, infer: bool = False
) -> DataFrame:
    """Read all files under a folder as one table, matching columns by name.

    Without a ``schema``, columns come from the headers and are read as strings or, with ``infer``,
    as the narrowest type that fits all values. Empty strings are read as null. Malformed records
    and failed casts raise an error; use ``read_records`` for permissive parsing.
    """
    listing = store.list_files(literal_frame(store.spark, [(folder,)], "folder string"))
    blocks = read_blocks(store, listing)
    return parse_typed_rows(
        blocks, schema or build_schema(describe_columns(blocks, []), infer)
    )
