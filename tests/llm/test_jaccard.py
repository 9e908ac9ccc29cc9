import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from riskframe.llm import buckets
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.skew import salted_join
from riskframe.storage import create_small_dataframe
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    apply_random_edits,
    doc_id_sort_key,
    generate_text,
    table,
    extract_words,
)

LONG_TEXT_WORDS = generate_text("long", 400).split()
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *(
        (100 + i, apply_random_edits(generate_text(i % 3, 70), i, i % 4))
        for i in range(120)
    ),
    *(
        (300 + 7 * i % 20, " ".join(LONG_TEXT_WORDS[5 * i : 5 * i + 90]))
        for i in range(20)
    ),
    *((400 + i, generate_text(i, 1 + i % 9, vocabulary=3)) for i in range(60)),
    *[
        (500, generate_text("edge", 23)),
        (501, generate_text("edge", 20)),
        (502, generate_text("edge", 23).upper()),
        (503, "É"),
        (504, "é"),
    ],
    *[
        (600, generate_text("twin", 40)),
        (600, generate_text("twin", 40)),
        (600, generate_text("other", 40)),
        (601, generate_text("other", 41)),
    ],
    *[(None, generate_text("twin", 41)), (None, generate_text("nameless", 30))],
]


def shingles(text, width):
    words = extract_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def compute_connected_components(edges, nodes):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(("width", "percent", "fan_out"), [(4, 85, 512), (2, 50, 3)])
def test_join_matches_brute_force_pairwise_comparison(
    spark, monkeypatch, width, percent, fan_out
):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(buckets, "MAX_LOCAL_FAN_OUT", 2)
    rows = sorted(ROWS, key=lambda row: doc_id_sort_key(row[0]))
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(rows)), 2)
    }
    edges = [
        pair
        for pair, (intersection, union) in sizes.items()
        if intersection and 100 * intersection >= percent * union
    ]
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    roots = compute_connected_components(edges, range(len(rows)))

    join = JaccardJoin(table(spark, ROWS), width, percent / 100, tile_rows=7)
    assert collect_row_counts(join.classes()) == Counter(
        (ids[i], len(shingle_sets[i]), ids[representatives[i]]) for i in roots
    )
    assert collect_row_counts(
        join.pairs(), "left_id", "right_id", "intersection", "union"
    ) == Counter(
        (ids[a], ids[b], *sizes[a, b])
        for a, b in edges
        if (representatives[a], representatives[b]) == (a, b)
    )
    assert collect_row_counts(join.components()) == Counter(
        (ids[i], len(shingle_sets[i]), ids[roots[i]]) for i in roots
    )


def test_deduplicates_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    verified_pairs = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, df: verified_pairs.extend(df.collect())
        or original_verify(join, df),
    )
    near_duplicates = [
        (i, apply_random_edits(generate_text("base", 200), i, 1))
        for i in range(1, 1500)
    ]
    unrelated_rows = [(2000, generate_text("other", 50)), (2001, None), (2002, None)]
    docs_df = table(spark, [near_duplicates[0], *near_duplicates, *unrelated_rows])
    assert collect_row_counts(
        JaccardJoin(docs_df).deduplicated(), "doc_id", "text"
    ) == Counter([near_duplicates[0], *unrelated_rows])
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(near_duplicates)


def test_connected_components_on_random_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
    ]
    roots = compute_connected_components(
        edges, {node for edge in edges for node in edge}
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert collect_row_counts(components_df) == {
        (node, root): 1 for node, root in roots.items() if node != root
    }


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    skewed_df = (
        spark.range(9000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key").hint("merge")
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(9000).selectExpr("id AS key", "-id AS value"),
        "key",
        spread="id",
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("value") == -F.col("key")))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 9000
        and max(count for _, count in partition_counts) < 2500
    )
