from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from riskframe.llm import buckets, words
from riskframe.llm.substring_dedup import remove_repeated_passages
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    apply_random_edits,
    doc_id_sort_key,
    generate_text,
    table,
    extract_words,
)

PASSAGE = generate_text("passage", 60)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *((100 + i, generate_text(i, 2 * i, vocabulary=2)) for i in range(40)),
    *(
        (200 + i, f"{generate_text(i, 8)}\n{PASSAGE}  {generate_text(-i, 5)}")
        for i in range(150)
    ),
    *(
        (400 + i, apply_random_edits(generate_text("base", 80), i, 2))
        for i in range(10)
    ),
    *[
        (500, generate_text("own", 20) * 3),
        (501, generate_text("twin", 20)),
        (501, generate_text("twin", 20)),
        (501, generate_text("twin", 30)),
    ],
    *[
        (None, PASSAGE),
        (None, generate_text("nameless", 20)),
        (None, generate_text("nameless", 25)),
    ],
    *[(-1, "la " * 30), (9, "la " * 9000)],
]


def compute_expected_dedup(window):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(ROWS, key=lambda row: doc_id_sort_key(row[0])):
        doc_words, removed_positions = extract_words(text), set()
        for start in range(len(doc_words) - window + 1):
            if first_doc_by_ngram.setdefault(
                tuple(doc_words[start : start + window]), doc_id_sort_key(doc_id)
            ) < doc_id_sort_key(doc_id):
                removed_positions |= set(range(start, start + window))
        yield doc_id, len(doc_words), len(removed_positions), tuple(
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        )


def compute_actual_dedup(spark, **options):
    deduplicated_df = remove_repeated_passages(table(spark, ROWS), **options)
    rows = collect_row_counts(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    ).elements()
    return Counter((*fields, tuple(extract_words(text))) for *fields, text in rows)


@pytest.mark.parametrize("window", [1, 13])
def test_dedup_matches_brute_force(spark, window):
    assert compute_actual_dedup(spark, window=window) == Counter(
        compute_expected_dedup(window)
    )


@pytest.mark.parametrize("local_fan_out", [1, 32])
def test_multi_pass_bucketing_matches_brute_force(spark, monkeypatch, local_fan_out):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", 6)
    monkeypatch.setattr(buckets, "MAX_LOCAL_FAN_OUT", local_fan_out)
    assert compute_actual_dedup(
        spark, window=6, minimiser=2, bucket_bytes=4000
    ) == Counter(compute_expected_dedup(6))


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: values.view(np.uint64) % 5)
    assert compute_actual_dedup(spark, window=6) == Counter(compute_expected_dedup(6))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = table(spark, [(1, "a b c"), (2, " Title\n\na  b\tc\nThe  end\n"), (3, None)])
    rows = remove_repeated_passages(docs, window=3).orderBy("doc_id").collect()
    actual = [(row.text, row.removed_spans) for row in rows]
    assert actual == [("a b c", []), (" Title\n\nThe  end\n", [(1, 4)]), (None, [])]


def test_window_shuffle_files_are_deleted_before_text_shuffle(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    texts = [generate_text(i % 40, 2000) for i in range(50)]
    docs = table(spark, list(enumerate(texts)))
    existing_files = list_shuffle_files()
    deduplicated_df = remove_repeated_passages(docs)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < sum(map(len, texts)) / 4
    )
    assert deduplicated_df.filter("n_removed = n_words").count() == 10
