"""Parse multiline CSV records, whose quoted fields contain line breaks.

Spark's ``multiLine`` mode is avoided because it rewrites line breaks inside fields and reads each file in a single
task. Here any mix of LF and CRLF outside quotes terminates records, and quoted content is preserved exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.cells import split_cells
from riskframe.operators.ordering import with_running_aggregate
from riskframe.storage import materialize

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}"
_LINES_PER_SLICE = 1_000_000


def ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
    )


def assemble_records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Build ``record`` and ``is_header`` from an LF-delimited text scan. Files of any size are split across tasks.

    A line continues the current record if the preceding lines left a quoted field open.
    """
    line = F.col("value")
    closes_quoted_field = F.concat(F.lit('"'), line).rlike(rf"\A{_RECORD_PATTERN}\r?\z")
    toggles_quote_state = (F.regexp_count(line, F.lit('"')) % 2 == 1) & (
        ends_inside_quotes(line) | closes_quoted_field
    )
    numbered_df = lines_df.select(
        "value",
        toggles_quote_state.cast("long").alias("toggles"),
        F.col("_metadata.file_path").alias("file"),
        F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
        ).alias("place"),
    )
    line_bucket = F.expr(
        f"struct(place.file_block_start, place.line DIV {_LINES_PER_SLICE})"
    )
    running_sum_df = with_running_aggregate(
        materialize(numbered_df, "lines"),
        "sum",
        F.col("toggles"),
        ["file"],
        ["place"],
        line_bucket,
    )
    start_flags_df = running_sum_df.selectExpr(
        "value", "file", "place", "1 - (running - toggles) % 2 AS starts"
    )
    running_sum_df = with_running_aggregate(
        materialize(start_flags_df, "lines"),
        "sum",
        F.col("starts"),
        ["file"],
        ["place"],
        line_bucket,
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    records_df = running_sum_df.groupBy("file", "running").agg(
        F.array_join(sorted_lines, "\n").alias("record")
    )
    record = F.regexp_replace("record", r"\r\z", "").alias("record")
    return materialize(
        records_df.select(record, F.expr("running = 1 AS is_header")), "records"
    )


def split_files_into_records(files_df: DataFrame) -> DataFrame:
    """Build ``record`` and ``is_header`` from a scan with one whole file per row. Supports streaming DataFrames."""
    pattern = rf"\G(?:\A\x{{FEFF}})?+((?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}?+[^\n]*?)\r?(?:\n|\z)"
    records_df = files_df.select(
        F.posexplode(F.regexp_extract_all("value", F.lit(pattern), 1))
    )
    return records_df.selectExpr("col AS record", "pos = 0 AS is_header")


def parse_record_fields(
    records_df: DataFrame, header: Sequence[str], source: str
) -> DataFrame:
    """Split records into string columns. Skip blank records; fail on a header mismatch or a malformed record."""
    record, fields = F.col("record"), F.col("cells")
    lowercase_fields = F.transform(fields, lambda name: F.lower(name))
    header_matches = F.when(
        F.col("is_header"), lowercase_fields == F.lit([name.lower() for name in header])
    )
    is_valid = record.rlike(rf"\A{_RECORD_PATTERN}\z") & header_matches.otherwise(
        F.size(fields) == len(header)
    )
    error_reason = F.when(F.col("is_header"), "CSV header does not conform").otherwise(
        "MALFORMED record"
    )
    error_expr = F.raise_error(F.concat_ws(": ", F.lit(source), error_reason, record))
    is_data_row = F.when(is_valid, ~F.col("is_header")).otherwise(error_expr)
    rows_df = records_df.withColumn("cells", split_cells(record)).filter(
        F.when(record.rlike(r"[^\x00- ]"), is_data_row)
    )
    return rows_df.select(
        *(F.get(fields, index).alias(name) for index, name in enumerate(header))
    )
