"""Read input tables by name from a folder of Parquet tables or CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.names import quoted
from riskframe.session import run_concurrently
from riskframe.sources.csv_files import limit_scan_rows, read_csv
from riskframe.sources.schemas import LOAN_TABLES, SCHEMAS, TableSchema
from riskframe.storage import Folder

Tables = dict[str, DataFrame]

# Globs that identify a folder's format; a Parquet table may be partitioned into ``column=value`` folders.
_FORMAT_GLOBS = {"parquet": "{*.parquet,*=*}", "csv": "*.csv*"}
FORMATS = tuple(_FORMAT_GLOBS)


def read_table(
    spark: SparkSession, folder: str, name: str, num_rows: int | None = None
) -> DataFrame:
    """Read table ``name``, or its first ``num_rows`` rows, with lowercase column names and the declared types."""
    schema = SCHEMAS.get(name, TableSchema())
    path, file_format = locate_input(spark, folder, name)
    if file_format == "csv":
        return read_csv(spark, path, schema, num_rows)
    df = limit_scan_rows(spark.read.parquet(path), num_rows)
    schema.check((column.lower() for column in df.columns), path)
    target_dtypes = [
        (column.lower(), schema.types.get(column.lower(), dtype))
        for column, dtype in df.dtypes
    ]
    if target_dtypes == df.dtypes:
        return df
    return df.selectExpr(
        *(
            f"CAST({quoted(old)} AS {dtype}) AS {quoted(new)}"
            for old, (new, dtype) in zip(df.columns, target_dtypes)
        )
    )


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = LOAN_TABLES,
    num_rows: int | None = None,
) -> Tables:
    """Read several input tables concurrently. Defaults to the eight loan tables."""
    return run_concurrently(
        spark,
        {name: partial(read_table, spark, folder, name, num_rows) for name in names},
    )


def locate_input(
    spark: SparkSession, folder: str, name: str, formats: Sequence[str] = FORMATS
) -> tuple[str, str]:
    """Return an input's path and format, matching ``name.FORMAT`` or a ``name`` folder case-insensitively."""
    parent = Folder(spark, folder)
    case_insensitive_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in name
    )
    entries = {
        entry.lower(): parent / entry
        for entry in parent.names(f"{case_insensitive_glob}*")
    }
    for file_format in formats:
        if path := entries.get(f"{name}.{file_format}"):
            return path, file_format
        if name in entries and Folder(spark, entries[name]).last_name(
            _FORMAT_GLOBS[file_format]
        ):
            return entries[name], file_format
    raise FileNotFoundError(
        f"{folder} has no {' or '.join(formats)} input named {name}"
    )
