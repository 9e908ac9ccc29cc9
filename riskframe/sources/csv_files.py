"""Losslessly read and write CSV files with a header row."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskframe.functions.cells import infer_narrowest_type, missing_to_null
from riskframe.functions.names import quoted
from riskframe.functions.numeric import nan_to_null
from riskframe.sources.csv_records import (
    ends_inside_quotes,
    parse_record_fields,
    assemble_records_from_lines,
)
from riskframe.sources.schemas import TableSchema
from riskframe.storage import Folder, create_small_dataframe

# RFC 4180: quotes inside a quoted field are escaped by doubling, and whitespace is part of the value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on a header mismatch or on a row with the wrong number of fields.
STRICT_CSV_OPTIONS = {**CSV_DIALECT, "enforceSchema": False, "mode": "FAILFAST"}

_FILE_PATH_COLUMN = "_metadata.file_path"
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: TableSchema | None = None,
    num_rows: int | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with the same header, and lowercase the column names.

    Declared columns are matched by name, and other column types are inferred from all their values. All
    missing-value markers become null. An unparseable number fails the job rather than silently becoming null.
    Both LF and CRLF terminate a record, quoted text is preserved, and files of any size are split across tasks.

    ``num_rows``, intended for dry runs, fetches the first rows once in file order and parses no later records.
    """
    schema = schema or TableSchema()
    scan_df = spark.read.csv(path, **STRICT_CSV_OPTIONS)
    schema.check((name.lower() for name in scan_df.columns), path)
    if num_rows is None:
        raw_df = read_raw_fields(scan_df, [path], path)
    else:
        raw_df = create_small_dataframe(
            spark,
            islice(_iter_records(spark, path, scan_df.columns, num_rows), num_rows),
            scan_df.schema,
        )
    raw_df = raw_df.toDF(*(name.lower() for name in scan_df.columns))
    inferred_types = _infer_types(
        raw_df, [name for name in raw_df.columns if name not in schema.types]
    )
    return cast_string_columns(raw_df, schema.types | inferred_types, path)


def read_raw_fields(scan_df: DataFrame, paths: list[str], source: str) -> DataFrame:
    """Return the raw string fields of the files that ``scan_df`` reads with Spark's CSV reader.

    Files with one record per line use that reader. Only files with multiline records are reassembled from lines.
    """
    spark = scan_df.sparkSession
    unclosed_lines_df = spark.read.text(paths).filter(
        ends_inside_quotes(F.col("value"))
    )
    multiline_files = [
        file
        for (file,) in unclosed_lines_df.select(_FILE_PATH_COLUMN).distinct().collect()
    ]
    if not multiline_files:
        return scan_df
    records_df = assemble_records_from_lines(
        spark.read.text(paths, lineSep="\n").filter(
            F.col(_FILE_PATH_COLUMN).isin(multiline_files)
        )
    )
    return scan_df.filter(~F.col(_FILE_PATH_COLUMN).isin(multiline_files)).union(
        parse_record_fields(records_df, scan_df.columns, source)
    )


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def cast_string_columns(
    raw_df: DataFrame, column_types: Mapping[str, str], source: str
) -> DataFrame:
    """Cast string columns to ``column_types``. Missing values become null and unparseable values raise an error."""
    return raw_df.select(
        *(
            _checked_cast(name, column_types[name], source).alias(name)
            for name in raw_df.columns
        )
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a folder of CSV files with uppercase headers. Any previous output is moved aside, not deleted.

    Nulls are written as empty fields. ``single_file`` repartitions the result into one partition, so use it only
    for small outputs.
    """
    output_df = uppercase_column_names(df)
    output_folder = Folder(df.sparkSession, path).make_room()
    (output_df.repartition(1) if single_file else output_df).write.csv(
        output_folder.path, mode="append", **CSV_DIALECT
    )


def uppercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.upper() for name in df.columns))


def limit_scan_rows(scan_df: DataFrame, num_rows: int | None) -> DataFrame:
    """Return the first ``num_rows`` rows of a file scan by file name and position, or all rows if it is None."""
    if num_rows is None:
        return scan_df
    file_order = (
        f"_metadata.{field}" for field in ("file_name", "file_path", "file_block_start")
    )
    sort_key = F.struct(*file_order, F.monotonically_increasing_id())
    return (
        _prune_to_first_files(scan_df, num_rows)
        .withColumn("_place", sort_key)
        .orderBy("_place")
        .limit(num_rows)
        .drop("_place")
    )


def _prune_to_first_files(scan_df: DataFrame, num_rows: int) -> DataFrame:
    """Prune a scan to the first 1, 4, 16, ... files that contain enough rows, so a dry run skips the rest."""
    file_names = sorted(path.rpartition("/")[2] for path in scan_df.inputFiles())
    num_files = 1
    while num_files < len(file_names):
        pruned_df = scan_df.filter(
            F.col("_metadata.file_name") <= file_names[num_files - 1]
        )
        if pruned_df.limit(num_rows).count() == num_rows:
            return pruned_df
        num_files *= 4
    return scan_df


def _iter_records(
    spark: SparkSession, path: str, header: Sequence[str], expected_rows: int
) -> Iterator[list[str]]:
    """Lazily fetch and yield the records of the files in file name order."""

    def iter_lines(file: str) -> Iterator[str]:
        lines_df = (
            spark.read.text(path, lineSep="\n")
            .filter(F.col(_FILE_PATH_COLUMN) == file)
            .coalesce(1)
        )
        offset = 0
        while batch := lines_df.take(2 * offset + expected_rows + 1)[offset:]:
            yield from (f"{line}\n" for (line,) in batch)
            offset += len(batch)

    for (file,) in sorted(
        spark.read.load(path, "binaryFile").select(_FILE_PATH_COLUMN).collect()
    ):
        records = filter(None, csv.reader(iter_lines(file), strict=True))
        if [name.lower() for name in next(records, header)] != [
            name.lower() for name in header
        ]:
            raise ValueError(f"{file}: CSV header does not conform to {list(header)}")
        for fields in records:
            if len(fields) == len(header):
                yield fields
            elif len(fields) > 1 or fields[0].strip():
                raise ValueError(f"{file}: MALFORMED record: {fields}")


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the types of ``columns``. Infinity, which ``write_csv`` can emit, counts as a floating-point value."""
    type_exprs = [
        infer_narrowest_type(
            F.regexp_replace(
                missing_to_null(F.col(quoted(name))), _INFINITY_PATTERN, "0.0"
            )
        )
        for name in columns
    ]
    return dict(zip(columns, raw_df.agg(*type_exprs).first())) if columns else {}


def _checked_cast(name: str, data_type: str, source: str) -> Column:
    raw_value = F.col(quoted(name))
    if data_type == "string":
        return missing_to_null(raw_value)
    # Missing-value markers are only checked for the few values that do not parse as a number.
    parsed_value = (
        nan_to_null(raw_value.try_cast(data_type))
        if data_type == "double"
        else raw_value.try_cast(data_type)
    )
    error_message = F.concat(
        F.lit(f"{source}: column {name} is declared {data_type} but holds "), raw_value
    )
    return F.coalesce(
        parsed_value,
        F.when(missing_to_null(raw_value).isNotNull(), F.raise_error(error_message)),
    )
