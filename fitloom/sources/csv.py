"""Read and write CSV files, and parse CSV records stored in a string column."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql_text import finite_or_null_sql, quoted
from fitloom.operators.cleaning import drop_duplicate_columns
from fitloom.session import cached
from fitloom.sources.folders import OutputFolder, escape_glob_path
from fitloom.sources.schemas import Schema, to_ddl

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# RFC 4180: a quote is escaped by doubling it, and spaces are part of the field.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NO_TIME_INFERENCE_OPTIONS = {
    "preferDate": "false",
    "timestampFormat": "'none'",
    "timestampNTZFormat": "'none'",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FIELD_CONTENT_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'

# Spark's casts also accept strings such as "1d", "NaN" or "2021", so validate the format first.
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Ordered narrowest to widest: inference picks the first type that fits all of a field's values.
_INFERRED_TYPES = ("empty", "bigint", "double", "string")

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_RECORDS_PER_FILE = 1_000_000


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | Literal["infer", "text"] = "infer",
    encoding: str = "UTF-8",
    multi_line: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with headers, treating empty fields as null and failing on malformed records.

    ``schema`` is ``"infer"`` (costs an extra pass over the files), ``"text"`` (all strings) or an
    explicit schema that the headers must match. ``multi_line`` allows line breaks in quoted fields
    but makes files non-splittable; set ``line_end`` to preserve those line breaks verbatim.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        header=True,
        encoding=encoding,
        multiLine=multi_line,
        mode="FAILFAST",
    )
    if isinstance(schema, str):
        return reader.csv(path, inferSchema=schema == "infer", lineSep=line_end)
    return reader.csv(
        path, schema=to_ddl(schema), enforceSchema=False, lineSep=line_end
    )


def scan_by_header(
    spark: SparkSession, path: str, normalize_header: Callable[[str], str] = str.lower
) -> DataFrame:
    """Read UTF-8 CSV files with differing headers and union them by column name.

    ``normalize_header`` maps a header field to a column name; duplicates keep the first column.
    Missing columns are null. Numeric types are inferred from all rows and widened across schemas.
    Timestamps remain strings, since inferring them would depend on the session time zone.
    """
    first_blocks = spark.read.text(path).filter("_metadata.file_block_start = 0")
    line_order = F.monotonically_increasing_id().alias("at")
    lines = first_blocks.select("_metadata.file_path", "value", line_order)
    # The driver already holds the file listing; this collect only adds one header line per file.
    paths_by_header = defaultdict(list)
    for file, header in sorted(
        lines.groupBy("file_path").agg(F.min_by("value", "at")).collect()
    ):
        paths_by_header[header].append(escape_glob_path(unquote(file)))

    def read_files(header: str) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, **_NO_TIME_INFERENCE_OPTIONS, header=True, mode="FAILFAST"
        )
        names = map(normalize_header, next(csv.reader([header])))
        return drop_duplicate_columns(
            reader.csv(paths_by_header[header], inferSchema=True).toDF(*names)
        )

    if not paths_by_header:
        raise FileNotFoundError(f"no CSV file with a header in {path}")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(read_files, paths_by_header),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers and LF line endings to a new folder; NaN becomes null."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    cleaned = df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )
    cleaned.write.options(
        **_CSV_OPTIONS,
        header=True,
        lineSep="\n",
        quoteAll=True,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def filter_data_lines(
    lines: DataFrame, header_start: str, text_col: str = "line_text"
) -> DataFrame:
    """Drop null lines, empty lines and header lines, which begin with ``header_start``."""
    text = F.col(text_col)
    return lines.filter((text != "") & ~text.startswith(header_start))


def parse_records(
    lines: DataFrame,
    schema: Schema,
    required: Sequence[str] = (),
    bare_dates: bool = False,
    text_col: str = "line_text",
) -> DataFrame:
    """Parse batch or streaming CSV lines, adding ``status`` and the typed columns of ``schema``.

    The status is ``bad_shape`` unless the line is an RFC 4180 record with the schema's number of
    fields, and ``bad_value`` if a field is invalid for its type or a ``required`` one is empty.
    Typed columns are populated only for ``ok`` lines. Strings are preserved exactly, other fields
    are trimmed of spaces, and empty fields are null. ``bare_dates`` accepts date-only values as
    midnight timestamps.
    """
    # Parse all fields of a type in one transform() to keep the query plan small for wide records.
    fields_by_type = defaultdict(list)
    value_exprs = {}
    for position, (name, dtype) in enumerate(schema.items()):
        value_exprs[name] = f"_{dtype}[{len(fields_by_type[dtype])}].value"
        fields_by_type[dtype].append(f"_fields[{position}]")
    parsed_cols = {
        f"_{dtype}": _parse_fields(fields, dtype, bare_dates)
        for dtype, fields in fields_by_type.items()
    }
    error_conditions = [
        f"exists({col_name}, f -> f.is_given AND f.value IS NULL)"
        for col_name in parsed_cols
    ]
    error_conditions += [f"{value_exprs[name]} IS NULL" for name in required]
    status = (
        F.when(F.isnull("_fields"), BAD_SHAPE)
        .when(F.expr(" OR ".join(error_conditions)), BAD_VALUE)
        .otherwise(OK)
    )
    output_exprs = (
        f"if(status = '{OK}', {value_exprs[name]}, NULL) AS {quoted(name)}"
        for name in schema
    )
    return (
        lines.withColumn("_fields", _split_record(text_col, len(schema)))
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .selectExpr(*map(quoted, lines.columns), "status", *output_exprs)
    )


def write_parsed_records(
    parsed: DataFrame, schema: Schema, folder: OutputFolder
) -> DataFrame:
    """Write parsed lines to the ``records`` and ``quarantine`` tables and return their union.

    ``records`` holds the valid, typed rows. ``quarantine`` holds rejected lines with their raw text.
    """
    with cached(parsed):
        is_ok = F.col("status") == OK
        records = folder.write("records", parsed.filter(is_ok).drop("line_text"))
        rejects = folder.write("quarantine", parsed.filter(~is_ok).drop(*schema))
    return records.unionByName(rejects.drop("line_text"), allowMissingColumns=True)


def infer_field_types(
    lines: DataFrame, n_fields: int, by: Sequence[str], text_col: str = "line_text"
) -> DataFrame:
    """Infer the narrowest type of each field, per group, from all records with ``n_fields`` fields.

    Returns ``by``, ``field_no`` (1-based), ``n_values``, ``n_missing`` and ``inferred_type``.
    """
    type_index = F.expr(f"""CASE WHEN text = '' THEN 0
                 WHEN {_build_cast_sql("text", "bigint")} IS NOT NULL THEN 1
                 WHEN {_build_cast_sql("text", "double")} IS NOT NULL THEN 2
                 ELSE 3 END""")
    return (
        lines.select(
            *by,
            F.posexplode(_split_record(text_col, n_fields)).alias("position", "text"),
        )
        .withColumn("text", F.trim("text"))
        .select(
            *by, (F.col("position") + 1).alias("field_no"), type_index.alias("type_no")
        )
        .groupBy(*by, "field_no")
        .agg(
            F.count_if(F.col("type_no") > 0).alias("n_values"),
            F.count_if(F.col("type_no") == 0).alias("n_missing"),
            F.get(F.lit(list(_INFERRED_TYPES)), F.max("type_no")).alias(
                "inferred_type"
            ),
        )
    )


def _split_record(text_col: str, n_fields: int) -> Column:
    """Split a record into fields without their enclosing quotes, or return null if malformed.

    ``from_csv`` cannot detect malformed records: it tolerates stray quotes and pads short records.
    """
    text = F.col(text_col)
    is_well_formed = text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(is_well_formed, fields)


def _parse_fields(fields: Sequence[str], dtype: str, bare_dates: bool) -> Column:
    text_expr = "field" if dtype == "string" else "trim(field)"
    struct_expr = f"struct({text_expr} != '' AS is_given, {_build_cast_sql(text_expr, dtype, bare_dates)} AS value)"
    return F.expr(f"transform(array({', '.join(fields)}), field -> {struct_expr})")


def _build_cast_sql(text_expr: str, dtype: str, bare_dates: bool = False) -> str:
    """Build SQL that casts ``text_expr`` to ``dtype``, yielding null for invalid values."""
    if dtype == "string":
        return f"""nullif(replace({text_expr}, '""', '"'), '')"""
    timestamp_pattern = (
        f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"
        if bare_dates
        else _DATE_PATTERN + _TIME_PATTERN
    )
    pattern = {
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
        "double": _DECIMAL_PATTERN,
        "timestamp_ntz": timestamp_pattern,
    }[dtype]
    cast_expr = f"try_cast({text_expr} AS {dtype})"
    checked_expr = finite_or_null_sql(cast_expr) if dtype == "double" else cast_expr
    return rf"if({text_expr} RLIKE r'\A{pattern}\z', {checked_expr}, NULL)"
