"""Ingest branch applications, which arrive as raw CSV lines with varying schemas and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.csv_lines import (
    STATUS_OK,
    number_and_limit_records,
    infer_column_types,
    parse_records,
)
from riskframe.sources.schemas import APPLICANT_KEY, SCHEMAS, TARGET
from riskframe.sources.tables import read_table
from riskframe.storage import ScratchFolder, write_table

CSV_LINES_TABLE = "application_csv_lines"
DRY_RUN_RECORD_LIMIT = 1000
BRANCH_COLUMNS = (
    APPLICANT_KEY,
    TARGET,
    "flag_own_car",
    "occupation",
    "days_birth",
    "days_employed",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "cnt_fam_members",
)


def load_branch_files(lines_df: DataFrame, output_folder: str) -> dict[str, DataFrame]:
    """Write and return the typed ``applications`` and a ``quarantine`` of invalid lines with rejection reasons."""
    declared_types = SCHEMAS["application_train"].types
    parsed_df = parse_records(
        lines_df, {name: declared_types[name] for name in BRANCH_COLUMNS}, APPLICANT_KEY
    ).persist()
    is_valid = F.col("verdict") == STATUS_OK
    outputs = {
        "applications": parsed_df.filter(is_valid).drop("line_text", "verdict"),
        "quarantine": parsed_df.filter(~is_valid).drop(*BRANCH_COLUMNS),
    }
    try:
        return {
            name: write_table(df, f"{output_folder}/{name}")
            for name, df in outputs.items()
        }
    finally:
        parsed_df.unpersist()


def csv_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the branch files and return every record's validation status, with typed values for valid records."""
    outputs = load_branch_files(
        read_table(spark, folder, CSV_LINES_TABLE),
        ScratchFolder(spark, "branch-files").path,
    )
    valid_df = outputs["applications"].withColumn("verdict", F.lit(STATUS_OK))
    return (
        outputs["quarantine"]
        .drop("line_text")
        .unionByName(valid_df, allowMissingColumns=True)
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each branch file. String columns are treated as categorical downstream."""
    return infer_column_types(read_table(spark, folder, CSV_LINES_TABLE))


def csv_head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 1,000 records of each branch file for a quick dry run."""
    return number_and_limit_records(
        read_table(spark, folder, CSV_LINES_TABLE), DRY_RUN_RECORD_LIMIT
    )
