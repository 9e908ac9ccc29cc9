"""Parse CSV files that landed as a table of raw lines (``file_name``, ``line_no``, ``line_text``).

Line 1 of each file is its header, and schemas may differ between files. Lines are processed independently, so
even a very large file is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.cells import (
    infer_narrowest_type,
    missing_to_null,
    split_cells,
    strict_cast,
)
from riskframe.functions.names import sql_literal
from riskframe.operators.combine import broadcast_if_small
from riskframe.operators.ordering import top_k, with_running_aggregate

STATUS_OK = "ok"
_SLICE_BITS = 16


def number_and_limit_records(
    lines_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Add a 1-based ``record_no`` within each file, and keep each file's first ``limit`` records if it is set."""
    if limit is None:
        line_bucket = F.shiftright("line_no", _SLICE_BITS)
        numbered_df = with_running_aggregate(
            _filter_data_lines(lines_df),
            "sum",
            F.lit(1),
            ["file_name"],
            ["line_no"],
            line_bucket,
        )
    else:
        numbered_df = top_k(
            _filter_data_lines(lines_df), limit, ["file_name"], ["line_no"], "running"
        )
    return numbered_df.selectExpr(
        "file_name", "line_no", "bigint(running) AS record_no", "line_text"
    )


def parse_records(
    lines_df: DataFrame, column_types: Mapping[str, str], key_column: str
) -> DataFrame:
    """Return every record with its validation status in ``verdict`` and, if that is "ok", its typed values.

    The error statuses, in order of precedence, are "malformed" (invalid quoting or more fields than the header),
    "bad_number" and "no_id". Headers match case-insensitively in any order; absent columns and fields are null.
    """
    headers_df = _extract_headers(lines_df).withColumn(
        "header", F.transform("header", lambda name: F.lower(name))
    )
    index_exprs = (
        f"int(array_position(header, {sql_literal(name)})) - 1 AS _{name}_at"
        for name in column_types
    )
    raw_df = _split_into_fields(
        lines_df,
        headers_df.selectExpr("file_name", "size(header) AS width", *index_exprs),
    ).select(
        "file_name",
        "line_no",
        "line_text",
        _is_well_formed().alias("well_formed"),
        *(
            missing_to_null(F.get("cells", f"_{name}_at")).alias(f"_{name}")
            for name in column_types
        ),
    )
    typed_df = raw_df.withColumns(
        {
            name: strict_cast(F.col(f"_{name}"), data_type)
            for name, data_type in column_types.items()
        }
    )
    has_cast_error = F.expr(
        " OR ".join(
            f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in column_types
        )
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(has_cast_error, "bad_number")
        .when(F.col(key_column).isNull(), "no_id")
        .otherwise(STATUS_OK)
    )
    return typed_df.withColumn("verdict", status).select(
        "file_name",
        "line_no",
        "line_text",
        "verdict",
        *(
            F.when(F.col("verdict") == STATUS_OK, F.col(name)).alias(name)
            for name in column_types
        ),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and column with its ``inferred_type`` and counts of present and missing values.

    Inference uses all well-formed records, so a single non-numeric value makes a column a string.
    """
    headers_df = _extract_headers(lines_df)
    raw_value = F.col("text")
    column_stats_df = (
        _split_into_fields(
            lines_df, headers_df.select("file_name", F.size("header").alias("width"))
        )
        # Put the condition inside the generator: a separate filter would make Spark split each line again.
        .select(
            "*",
            F.explode(F.when(_is_well_formed(), F.sequence(F.lit(1), "width"))).alias(
                "column_no"
            ),
        )
        .withColumn("text", missing_to_null(F.try_element_at("cells", "column_no")))
        .groupBy("file_name", "column_no")
        .agg(
            infer_narrowest_type(raw_value).alias("inferred_type"),
            F.count(raw_value).alias("value_count"),
            F.count_if(raw_value.isNull()).alias("missing_count"),
        )
    )
    return (
        headers_df.select("file_name", F.posexplode("header"))
        .selectExpr("file_name", "pos + 1 AS column_no", "col AS column_name")
        .join(column_stats_df, ["file_name", "column_no"], "left")
        .fillna({"inferred_type": "double", "value_count": 0, "missing_count": 0})
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no = 1").select(
        "file_name", split_cells(F.col("line_text")).alias("header")
    )


def _split_into_fields(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    records_df = _filter_data_lines(lines_df).join(
        broadcast_if_small(layouts_df), "file_name"
    )
    return records_df.withColumn("cells", split_cells(F.col("line_text")))


def _is_well_formed() -> Column:
    return F.col("cells").isNotNull() & (F.size("cells") <= F.col("width"))
