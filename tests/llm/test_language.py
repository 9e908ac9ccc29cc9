import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jobs
from riskframe.llm.language import LanguageModel, code_lengths, context_trees
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    read_parquet_rows,
    table,
)

SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "the cat and the other cat sat on the mat"),
    ("en", "then that is that"),
    ("en", "then that is that"),
    ("de", "die Katze saß über der Matte und der Straße"),
    ("de", None),
    (None, "zzzz zzzz"),
]


def compute_ppm_code_length(examples, text, order):
    """Return the code length of `text` in bits, computed byte by byte using PPM method C with exclusions."""
    counts = defaultdict(Counter)
    for example in examples:
        for pos, byte in enumerate(example):
            for context_length in range(min(pos, order) + 1):
                counts[example[pos - context_length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for context_length in range(min(pos, order), -1, -1):
            if symbol_counts := counts.get(text[pos - context_length : pos]):
                total = sum(
                    count
                    for symbol, count in symbol_counts.items()
                    if symbol not in excluded
                ) + len(symbol_counts)
                bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
                if byte in symbol_counts:
                    break
                excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    trees = context_trees(
        LanguageModel.fit(table(spark, EXAMPLES, SCHEMA), order).counts
    )
    texts = [
        "the mat sat",
        "",
        "t",
        "über die Straße",
        "\x00\x00😀 the",
        "then that is that",
    ]
    for language, bits in zip(
        trees, code_lengths(pa.array(texts), trees, order), strict=True
    ):
        examples = [
            text.encode() for label, text in EXAMPLES if label == language and text
        ]
        assert bits.tolist() == pytest.approx(
            [compute_ppm_code_length(examples, text.encode(), order) for text in texts]
        )


def test_pruned_tree_respects_max_grams_and_probabilities_sum_to_one(spark):
    counts = LanguageModel.fit(table(spark, EXAMPLES, SCHEMA), 2, max_grams=60).counts
    assert 0 < counts.num_rows <= 60
    for tree in context_trees(counts).values():
        for context in (b"", b"t", b"th", b"qq"):
            ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_predict_handles_edge_cases_ties_and_reloaded_models(spark, tmp_path):
    tied_examples = [("en2", text) for label, text in EXAMPLES if label == "en"]
    LanguageModel.fit(table(spark, EXAMPLES + tied_examples, SCHEMA)).save(
        spark, str(tmp_path / "model")
    )
    mostly_german = "the cat " * 2000 + "über der Straße " * 9000
    docs = table(
        spark,
        enumerate([*EDGE_CASE_TEXTS, "the other cat sat on the mat", mostly_german]),
    )
    predictions = collect_row_counts(
        LanguageModel.load(spark, str(tmp_path / "model")).predict(docs),
        "text",
        "lang_pred",
        "lang_score",
    )
    prediction_by_text = {
        text: (language, score) for text, language, score in predictions
    }
    assert {
        text for text in prediction_by_text if prediction_by_text[text] == ("und", 0)
    } == {*EDGE_CASE_TEXTS[:4], "\x00", "1 2 3"}
    assert prediction_by_text["the other cat sat on the mat"] == (
        "en",
        pytest.approx(0.5),
    )
    assert prediction_by_text[mostly_german] == ("de", 1)
    assert set(
        collect_row_counts(
            LanguageModel.fit(table(spark, [], SCHEMA)).predict(docs), "lang_pred"
        )
    ) == {("und",)}


def test_held_out_accuracy(spark, small_data):
    true_labels = {row["doc_id"]: row["lang"] for row in read_parquet_rows(small_data)}
    rows = jobs.predicted_languages(spark, small_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
