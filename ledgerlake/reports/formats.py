"""Detect the format of an uploaded file from its content, regardless of its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    greatest,
    inline,
    inline_outer,
    is_valid_utf8,
    least,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    startswith,
    struct,
    substr,
    transform,
    when,
)

from ledgerlake.functions import delimited
from ledgerlake.functions.evaluation import let
from ledgerlake.scratch import materialize
from ledgerlake.sources.csv_blocks import with_quote_state
from ledgerlake.sources.csv_dialect import BOM

# Magic bytes of binary formats. Newer Office files (OOXML) are zip archives.
_FILE_SIGNATURES = {
    b"PAR1\x15": "parquet",
    b"Obj\x01": "avro",
    b"PK\x03\x04": "zip",
    b"\xd0\xcf\x11\xe0": "xls",
    b"%PDF-": "pdf",
}
# Candidate separators in tie-break order.
SEPARATORS = (";", "\t", "|", ",")

# A separator qualifies if at least this fraction of records match the first record's field count,
# if every record has at least this many fields, or if the first record splits into plain names.
_MIN_CONSISTENCY = 0.5
_MIN_TABLE_EVIDENCE = 3
# Decimal commas also split records consistently, so the comma must lead by this margin to win.
_COMMA_PENALTY = 0.25
# Number of subsequent records to compare with the first record for header detection.
_HEADER_SAMPLE_SIZE = 20


def _field_pattern(field: Column) -> Column:
    """Return ``y`` for a year; otherwise replace digit runs with ``9``, letter runs with ``a``."""
    trimmed = btrim(field, lit('" '))
    pattern = regexp_replace(regexp_replace(trimmed, r"[\p{L}_]+", "a"), r"\d+", "9")
    return when(trimmed.rlike(r"^(19|20)\d\d\z"), "y").otherwise(pattern)


def _detect_header(separator: str) -> Column:
    """Detect whether the first record is a header, and whether it has only plain names or numbers.

    The record is treated as data if any field is a number other than a year, or contains digits
    and has the same pattern as most sampled values in its column.
    """
    records = F.slice(
        delimited.split_records(col("start"), separator), 1, _HEADER_SAMPLE_SIZE + 1
    )
    patterns = transform(
        records,
        lambda record: transform(
            delimited.split_fields(record, separator), _field_pattern
        ),
    )

    def classify_first_row(rows: Column) -> Column:
        def is_data(pattern: Column, index: Column) -> Column:
            match_count = (
                size(F.filter(rows, lambda row: get(row, index) == pattern)) - 1
            )
            matches_majority = pattern.rlike("[9y]") & (
                2 * match_count > size(rows) - 1
            )
            return pattern.rlike(r"^[+-]?9[9 .,:/+-]*\z") | matches_majority

        first_row = get(rows, 0)
        return struct(
            (size(F.filter(first_row, is_data)) == 0).alias("has_header"),
            forall(first_row, lambda pattern: pattern.rlike(r"^[a9y][a9.-]*\z")).alias(
                "is_plain"
            ),
        )

    return let(patterns, classify_first_row)


def _summarize_records(text: Column, separator: str) -> Column:
    """Count the ``records`` and separators in whole lines of text, and flag an ``open`` quote.

    The first and last records may span other blocks, so each gets its own entry in ``parts``, with
    its index in ``place``. The remaining records are aggregated by separator count.
    """

    def build_part(
        index: Column | int | None, separator_count: Column, record_count: Column | int
    ) -> Column:
        return struct(
            lit(index).cast("int").alias("place"),
            separator_count.alias("separators"),
            lit(record_count).alias("tally"),
        )

    def build_summary(masked: Column, separator_counts: Column) -> Column:
        record_count = size(separator_counts)
        inner_counts = F.slice(separator_counts, 2, greatest(record_count - 2, lit(0)))
        boundary_indices = F.slice(
            array(lit(0), record_count - 1), 1, least(record_count, lit(2))
        )
        parts = concat(
            transform(
                boundary_indices,
                lambda index: build_part(index, get(separator_counts, index), 1),
            ),
            transform(
                array_distinct(inner_counts),
                lambda n: build_part(
                    None, n, size(inner_counts) - size(array_remove(inner_counts, n))
                ),
            ),
        )
        # The trailing newline is masked only when it falls inside an unclosed quote.
        has_open_quote = text.endswith("\n") & ~masked.endswith("\n")
        return struct(
            record_count.alias("records"),
            has_open_quote.alias("open"),
            parts.alias("parts"),
        )

    return let(
        delimited.mask_quoted_fields(text, separator),
        lambda masked: let(
            delimited.count_separators(masked, separator),
            lambda counts: build_summary(masked, counts),
        ),
    )


def _profile_separator(separator: str) -> Column:
    """Profile a block with one separator for both initial states: outside and inside quotes."""
    text = col("text")
    is_first_block = col("block_no") == 0
    profile = struct(
        lit(separator).alias("separator"),
        when(is_first_block, _detect_header(separator)).alias("heading"),
        _summarize_records(text, separator).alias("_outside"),
        when(
            ~is_first_block, _summarize_records(concat(lit('"'), text), separator)
        ).alias("_inside"),
    )
    # Skip separators missing from the first record, except the default for single-column files.
    in_first_record = delimited.mask_quoted_fields(col("start"), separator).rlike(
        rf"^[\r\n]*+.*?[{separator}]"
    )
    return when(
        (lit(separator == SEPARATORS[0]) | in_first_record) & (text != ""), profile
    )


def _profile_blocks(blocks: DataFrame) -> DataFrame:
    """Reduce each block to one small row of separator profiles (``readings``) and format hints."""
    leading_bytes = col("opening")
    leading_text = col("start")
    text = col("text")
    signature = coalesce(
        *(
            when(startswith(leading_bytes, lit(magic)), name)
            for magic, name in _FILE_SIGNATURES.items()
        ),
        when(leading_text.startswith("ORC") & leading_text.contains("\0"), "orc"),
        when(leading_text.rlike(r"^\s*+<[?!\p{L}]"), "xml"),
        when(leading_text.rlike(r'^\s*+(?:\{\s*+["}]|\[\s*+[\[\]{"\d])'), "json"),
    )
    has_bom = startswith(leading_bytes, lit(BOM.encode()))

    def decode_utf8(content: Column, is_file_start: Column) -> Column:
        bom_length = when(has_bom & is_file_start, len(BOM.encode())).otherwise(0)
        return make_valid_utf8(substr(content, bom_length + 1).cast("string"))

    text_columns = {
        "start": decode_utf8(leading_bytes, lit(True)),
        "text": decode_utf8(col("body"), col("block_no") == 0),
    }
    return blocks.withColumns(text_columns).select(
        "object_key",
        "block_no",
        "compression",
        "wide_encoding",
        "error",
        signature.alias("signature"),
        has_bom.eqNullSafe(True).alias("has_bom"),
        (~is_valid_utf8(col("body").cast("string"))).alias("not_utf8"),
        text.rlike(r"[\x00-\x08\x0e-\x19]").alias("not_text"),
        text.rlike(r"(?md)^(?!\{.*\}\s*$).*\S").alias("not_json_lines"),
        array(*map(_profile_separator, SEPARATORS)).alias("readings"),
    )


def _select_best_separators(block_profiles: DataFrame) -> DataFrame:
    """Return each file's number of ``lines`` and the stats of its ``best`` separator, if any."""
    group_keys = ["object_key", "separator"]
    file_window = Window.partitionBy(*group_keys).orderBy("block_no")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    profiles = block_profiles.select("object_key", "block_no", inline("readings"))
    profiles = profiles.withColumn("_inside", coalesce("_inside", "_outside"))
    continuation = expr("int(_quoted)")
    record_offset = coalesce(
        F.sum(col("outline.records") - continuation).over(preceding_blocks), lit(0)
    )
    separator_stats = (
        with_quote_state(profiles.where("separator IS NOT NULL"), preceding_blocks)
        .withColumn("outline", expr("IF(_quoted, _inside, _outside)"))
        .withColumn("first_record", record_offset - continuation)
        .select(*group_keys, "heading", "first_record", inline_outer("outline.parts"))
        .groupBy(
            *group_keys,
            expr("first_record + place AS record"),
            expr("IF(place IS NULL, separators, NULL) AS tallied"),
        )
        .agg(F.max("heading").alias("heading"), F.sum("separators"), F.sum("tally"))
        .toDF(*group_keys, "record", "tallied", "heading", "separators", "tally")
        .groupBy(*group_keys, expr("int(coalesce(tallied, separators)) + 1 AS width"))
        .agg(
            F.max("heading").alias("heading"),
            expr("sum(IF(record IS NULL, tally, 1)) AS records"),
            expr("bool_or(record <=> 0) AS as_first"),
        )
        .groupBy(*group_keys)
        .agg(
            F.max("heading").alias("heading"),
            F.sum("records").alias("records"),
            F.min("width").alias("narrowest"),
            expr("max(width) FILTER (WHERE as_first) AS width"),
            expr("sum(records) FILTER (WHERE as_first) / sum(records) AS consistency"),
        )
    )
    is_consistent = col("consistency") >= _MIN_CONSISTENCY
    is_plain = col("heading.is_plain")
    is_tabular = is_consistent | is_plain | (col("narrowest") >= _MIN_TABLE_EVIDENCE)
    is_eligible = when(col("width") > 1, is_tabular).otherwise(is_consistent & is_plain)
    candidate = struct(
        expr("width > 1 AS has_columns"),
        expr(f"consistency - IF(separator = ',', {_COMMA_PENALTY}, 0) AS merit"),
        (-array_position(lit(list(SEPARATORS)), col("separator"))).alias("preference"),
        *("separator", "heading.has_header", "width", "records", "consistency"),
    )
    return separator_stats.groupBy("object_key").agg(
        F.max(when(is_eligible, candidate)).alias("best"),
        F.max("records").alias("lines"),
    )


def classify_formats(blocks: DataFrame) -> DataFrame:
    """Classify each file from its ``sources.unpacking`` blocks, regardless of block boundaries.

    ``format`` is ``csv``, ``json``, ``jsonl``, ``xml``, ``text``, a known binary format,
    ``binary``, ``empty``, or ``damaged`` if the file can't be unpacked. For CSV, ``separator`` is
    chosen by ``consistency``: the fraction of records with the same field count as the first.
    ``fits_raw_dialect`` indicates whether the catalog can read the whole file without conversion.
    """
    block_profiles = materialize(_profile_blocks(blocks))
    hint_columns = block_profiles.drop("object_key", "block_no", "readings").columns
    files = block_profiles.groupBy("object_key").agg(
        *(F.max(name).alias(name) for name in hint_columns)
    )
    file_format = (
        when(col("error").isNotNull(), "damaged")
        .when((col("signature") == "json") & ~col("not_json_lines"), "jsonl")
        .when(col("signature").isNotNull(), col("signature"))
        .when(col("not_text"), "binary")
        .when(col("lines").isNull(), "empty")
        .when(col("best").isNotNull(), "csv")
        .otherwise("text")
    )
    is_text = col("format").isin("csv", "json", "jsonl", "xml", "text")
    encoding = expr("coalesce(wide_encoding, IF(not_utf8, 'iso-8859-1', 'utf-8'))")
    is_raw_csv = expr(
        "(compression, encoding, separator, has_header) = ('none', 'utf-8', ';', true)"
    )
    return (
        files.join(_select_best_separators(block_profiles), "object_key", "left")
        .withColumn("format", file_format)
        .withColumn("csv", expr("IF(format = 'csv', best, NULL)"))
        .select(
            "object_key",
            "format",
            coalesce("compression", lit("none")).alias("compression"),
            when(is_text, encoding).alias("encoding"),
            "has_bom",
            "csv.separator",
            "csv.has_header",
            col("csv.width").alias("column_count"),
            expr("csv.records - int(csv.has_header) AS record_count"),
            "csv.consistency",
        )
        .withColumn("fits_raw_dialect", is_raw_csv & (col("consistency") == 1))
    )
