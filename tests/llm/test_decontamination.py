from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import words
from riskframe.llm.decontamination import Benchmark
from tests.compare import get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    table,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    *((i, generate_text(i, 9, vocabulary=4)) for i in (2, 10, 11)),
    *[
        (2, "Straße, É!"),
        (30, "lonely"),
        (31, "LONELY"),
        (None, "no id here"),
        (40, None),
        (41, "?!"),
    ],
]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + i, generate_text(100 + i, i, vocabulary=4)) for i in range(80)),
    *[(None, "so STRAßE_É ends"), (7, "straße é"), (8, "Lonely."), (8, "Lonely.")],
    *[(9, "no id"), (9, "here no-id-here")],
]


def compute_expected_contamination(text, window):
    doc_words = extract_words(text, WORD_PATTERN, lower=True)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = extract_words(item_text, WORD_PATTERN, lower=True)
        size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                matched_positions |= set(range(start, start + size))
                item_ids |= {str(item_id)} - {"None"}
    return len(doc_words), len(matched_positions), ",".join(sorted(item_ids))


def compute_actual_contamination(spark, **options):
    annotated_df = Benchmark(
        table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA), window=4, **options
    ).annotate(table(spark, DOCS))
    return collect_row_counts(
        annotated_df.withColumn("items", F.array_join("item_ids", ",")),
        "doc_id",
        "n_words",
        "n_hit",
        "items",
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10_000, 90], ids=["whole", "in parts"])
def test_annotations_match_brute_force_ngram_comparison(spark, max_broadcast_bytes):
    expected = Counter(
        (doc_id, *compute_expected_contamination(text, 4)) for doc_id, text in DOCS
    )
    assert (
        compute_actual_contamination(spark, max_broadcast_bytes=max_broadcast_bytes)
        == expected
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: values.view(np.uint64) % 5)
    assert compute_actual_contamination(spark) == Counter(
        (doc_id, *compute_expected_contamination(text, 4)) for doc_id, text in DOCS
    )


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    benchmark = Benchmark(
        table(spark, [(1, "what is the answer")], ITEM_SCHEMA), window=3
    )
    docs_df = table(
        spark,
        [
            (1, "Quiz:\n What is THE answer? Né. Is the answer"),
            (2, "what is it"),
            (3, None),
        ],
    )
    assert collect_row_counts(benchmark.remove_spans(docs_df), "text") == {
        ("Quiz:\n Né. ",): 1,
        ("what is it",): 1,
        (None,): 1,
    }
    clean_df = benchmark.remove_documents(docs_df)
    assert (clean_df.columns, collect_row_counts(clean_df, "doc_id")) == (
        docs_df.columns,
        {(2,): 1, (3,): 1},
    )
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
