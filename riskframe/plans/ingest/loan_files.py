"""Convert the eight input CSV files to Parquet so that downstream jobs benefit from column pruning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.combine import union_tables
from riskframe.operators.profiling import column_profile
from riskframe.session import run_concurrently
from riskframe.sources.csv_files import read_csv
from riskframe.sources.schemas import SCHEMAS, TableSchema
from riskframe.sources.tables import locate_input
from riskframe.storage import write_table

STRICT_SCHEMAS = {name: schema.strict() for name, schema in SCHEMAS.items()}
LOAD_METRICS = ("row_count", "null_count", "min_value", "max_value", "text_length")


def load_csv_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    schemas: Mapping[str, TableSchema] = STRICT_SCHEMAS,
) -> DataFrame:
    """Write ``NAME.parquet`` for every input, replacing any previous load, and return a profile of the output.

    All inputs and their declared columns are validated before the first table is replaced.
    """

    def read_input(name: str) -> DataFrame:
        path, _ = locate_input(spark, input_folder, name, formats=["csv"])
        return read_csv(spark, path, schemas[name])

    def write_and_profile(name: str, df: DataFrame) -> DataFrame:
        return column_profile(
            write_table(df, f"{output_folder}/{name}.parquet"), LOAD_METRICS
        )

    tables = run_concurrently(
        spark, {name: partial(read_input, name) for name in schemas}
    )
    profiles = run_concurrently(
        spark,
        {name: partial(write_and_profile, name, df) for name, df in tables.items()},
    )
    return union_tables(profiles, "table_name")
