"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskframe.storage import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "\x00",
    "É é \N{NO-BREAK SPACE}x",
    "😀 漢字 😀",
    "1 2 3",
    "x" * 70_000,
]
# Column names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "id",
    "KEY",
    "salt",
    "spans",
    "cut",
    "found",
    "fields",
    "hash",
    "root",
    "content",
    "draw",
    "a.b",
)


def table(spark, rows, schema="doc_id long, text string"):
    return create_small_dataframe(spark, rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_row_counts(df, *columns):
    """Collect the rows as a multiset, asserting that any conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if CONFLICTING_COLUMNS[-1] in row
    )
    return Counter(tuple(row[column] for column in columns or row) for row in rows)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def doc_id_sort_key(doc_id):
    return float("inf") if doc_id is None else doc_id


def read_parquet_rows(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
