import pytest

from riskframe.llm import key_filter
from riskframe.llm.exact_dedup import ExactDuplicates
from riskframe.llm.key_filter import filter_by_keys
from tests.compare import get_physical_plan
from tests.llm.documents import EDGE_CASE_TEXTS, collect_row_counts, table


@pytest.mark.parametrize(
    ("broadcast_rows", "filter_words"), [(1000, 0), (0, 1000), (0, 4), (0, 1)]
)
def test_all_filter_strategies_return_same_rows(
    spark, monkeypatch, broadcast_rows, filter_words
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(key_filter, "MAX_FILTER_WORDS", filter_words)
    df = spark.range(600).selectExpr(
        "nullif(id % 300, 1) AS key", "id AS word", "'own' AS bits"
    )
    keys_df = spark.range(0, 330, 3).toDF("key")
    for keep_matches in (True, False):
        filtered_df = filter_by_keys(df, keys_df, keep_matches)
        assert filtered_df.columns == df.columns
        assert sorted(row[1:] for row in filtered_df.collect()) == [
            (n, "own") for n in range(600) if (n % 3 == 0) == keep_matches
        ]


def test_bloom_filter_dedup_matches_broadcast_without_python_udfs(spark, monkeypatch):
    docs = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS * 2),
            (None, "nameless"),
            (90, "twice"),
            (90, "twice"),
        ],
    )
    expected = collect_row_counts(
        ExactDuplicates(docs).deduplicated(), "doc_id", "text"
    )
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_ROWS", 0)
    deduplicated_df = ExactDuplicates(docs).deduplicated()
    assert (
        collect_row_counts(deduplicated_df, "doc_id", "text") == expected
        and deduplicated_df.columns == docs.columns
    )
    assert "bit_or" in get_physical_plan(
        deduplicated_df
    ) and "Python" not in get_physical_plan(deduplicated_df)
