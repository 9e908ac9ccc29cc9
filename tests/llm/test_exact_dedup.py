import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm.exact_dedup import ExactDuplicates, md5_bytes, without_white_space
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    doc_id_sort_key,
    table,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[
        (5, "a b"),
        (4, "ab"),
        (9, "a\tb"),
        (1, "AB"),
        (2, "cd"),
        (2, "cd"),
        (2, "ef"),
        (None, "c d"),
        (None, "gh"),
    ],
    *[
        (None, "😀😀"),
        (20, "😀😀"),
        (21, "a\N{NO-BREAK SPACE}b"),
        (30, "x" * 69_999 + "y"),
    ],
    *((doc_id, "one text many times") for doc_id in range(1000, 1300)),
]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.length], ids=["md5", "colliding"]
)
def test_duplicate_groups_match_grouping_by_normalized_text(spark, content_hash):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), doc_id_sort_key(row[0]))
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    duplicates = ExactDuplicates(
        table(spark, ROWS),
        without_white_space,
        True,
        {"length": F.length},
        content_hash,
    )
    assert collect_row_counts(duplicates.report()) == Counter(
        (doc_id, group[0][0], len(group), rank == 0, len(content))
        for content, group in groups.items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert collect_row_counts(duplicates.deduplicated(), "doc_id", "text") == Counter(
        group[0] for group in groups.values()
    )


def test_defaults_compare_raw_text_and_keep_lowest_id(spark):
    docs_df = table(spark, [(3, "a b"), (2, "a b"), (1, "ab"), (7, None), (8, "")])
    deduplicated_df = ExactDuplicates(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == {(1,): 1, (2,): 1, (7,): 1}
