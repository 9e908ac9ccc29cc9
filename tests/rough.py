"""Build a copy of the input tables with synthetic data quality issues injected for testing."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources.schemas import LOAN_TABLES

LOG_TABLES = (
    "application_csv_lines",
    "validation_curves",
    "fold_importances",
    "tuning_trials",
)
TABLES_ALLOWING_DUPLICATES = (
    "bureau_balance",
    "installments_payments",
    "pos_cash_balance",
    "validation_curves",
)
NON_NULL_COLUMN_PREFIXES = (
    "sk_id_",
    "file_",
    "line_",
    "run_",
    "fold",
    "round_",
    "feature",
    "importance",
    "search_",
    "trial_",
)
EDGE_CASE_TEXTS = [
    None,
    "nan",
    "",
    " ",
    "NA",
    "ACTIVE",
    "a`b.c",
    "${x}",
    'say "hi",\nbye',
    "Café",
    "😀",
    "￮",
]
EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.nan,
    0.0,
    -0.0,
    -3.5,
    math.inf,
    -math.inf,
]
EDGE_CASE_CSV_LINES = [
    '"',
    ",,,",
    '1,"a"b',
    '9,0,a"b,"",1e3,+2,.5,5.,-0,1',
    "99999999999999999999,1",
    "1,3000000000",
    " 1",
]


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in (*LOAN_TABLES, *LOG_TABLES):
        pq.write_table(
            inject_dirty_data(name, pq.read_table(f"{source_dir}/{name}.parquet"), rng),
            target_dir / f"{name}.parquet",
        )


def inject_dirty_data(table_name: str, table: pa.Table, rng: random.Random) -> pa.Table:
    """Inject nulls, NaN, infinities, zeros, edge-case strings and duplicate rows, then randomize the row order."""
    rows = table.to_pylist()
    for field in table.schema:
        edge_cases = {
            pa.string(): EDGE_CASE_TEXTS,
            pa.float64(): EDGE_CASE_NUMBERS,
        }.get(field.type, [None])
        for row in rows if not field.name.startswith(NON_NULL_COLUMN_PREFIXES) else []:
            if rng.random() < 0.08:
                row[field.name] = rng.choice(edge_cases)
    if table_name == "application_csv_lines":
        header = next(row for row in rows if row["line_no"] == 1)
        rows += [
            {**header, "line_no": 10**6 + n, "line_text": text}
            for n, text in enumerate(EDGE_CASE_CSV_LINES)
        ]
        rows.append(
            {
                "file_name": "header_only.csv",
                "line_no": 1,
                "line_text": 'sk_id_curr,"A,B"',
            }
        )
    if table_name in TABLES_ALLOWING_DUPLICATES:
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)
