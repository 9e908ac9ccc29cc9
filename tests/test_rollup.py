import math
import random
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators.combine import (
    join_rollups,
    join_packed_rollups,
    semi_join,
    union_tables,
)
from riskframe.operators.encoding import Vocabulary
from riskframe.operators.features import FeatureTable
from riskframe.operators.partial_rollup import PartialRollup
from riskframe.operators.rollup import (
    rollup,
    rollup_with_categories,
    row_count,
    build_statistics,
)
from riskframe.sources import rollup_table
from riskframe.sources.rollup_table import RollupTable
from riskframe.storage import create_small_dataframe
from tests.compare import assert_same_table

ALL_AGGREGATIONS = {"x": ["min", "max", "mean", "sum", "var", "size", "nunique"]}
MERGEABLE_AGGREGATIONS = [
    *build_statistics(
        {"x": ["min", "max", "mean", "sum", "var"], "part": ["nunique", "sum", "var"]}
    ),
    row_count("all"),
]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 0 is hot, key 1 has a large mean, and keys 90-93 have constant, infinite or null values."""
    rng = random.Random(1)
    pairs = [
        (rng.choice([0, 0, rng.randrange(2, 30)]), rng.choice([None, rng.random()]))
        for _ in range(400)
    ]
    pairs += [(1, 1e6 + rng.random()) for _ in range(40)]
    pairs += [(90, 1e6 / 3)] * 9 + [
        (91, -math.inf),
        (91, 1),
        (92, math.inf),
        (92, -math.inf),
        (93, None),
        (None, 1),
    ]
    return create_small_dataframe(
        spark,
        [(*pair, rng.randrange(5)) for pair in pairs],
        "id int, x double, part int",
    )


def test_rollup_aggregates_small_groups(spark):
    pairs = [
        (1, 1),
        (1, 3),
        (1, None),
        (2, None),
        (2, None),
        (3, 7),
        (4, math.inf),
        (4, -math.inf),
        (None, 1),
    ]
    result = rollup(
        create_small_dataframe(spark, pairs, "id int, x double"),
        "id",
        build_statistics(ALL_AGGREGATIONS),
    )
    assert sorted(result.frame.collect()) == [
        (1, 1, 3, 2, 4, 2, 3, 2),
        (2, None, None, None, 0, None, 2, 0),
        (3, 7, 7, 7, 7, None, 1, 1),
        (4, -math.inf, math.inf, None, None, None, 2, 2),
    ]


def test_numeric_and_one_hot_aggregates_match_pandas(rows):
    df = rows.where("id NOT IN (1, 91, 92)").selectExpr(
        "id", "x", "get(array('a', 'B', 'b'), part) AS c"
    )
    agg_funcs = ["min", "max", "mean", "sum", "var"]
    result = rollup_with_categories(
        df, "id", build_statistics({"x": agg_funcs}), Vocabulary.fit(df), hows=agg_funcs
    )
    actual = (
        result.long()
        .toPandas()
        .pivot(index="id", columns="feature", values="feature_value")
    )

    groups = pd.get_dummies(df.toPandas(), dummy_na=True, dtype=float).groupby("id")
    assert len(actual.columns) == 5 * len(agg_funcs)
    for agg_func in agg_funcs:
        expected = groups.agg(agg_func).add_suffix(f"_{agg_func}")
        np.testing.assert_allclose(actual[expected.columns], expected, atol=1e-12)


def test_conditional_aggregation_matches_join_with_filtered_rollup(rows):
    actual = rollup(
        rows,
        "id",
        [row_count("all"), *build_statistics(ALL_AGGREGATIONS, "some", "part = 1")],
    )
    filtered_rollup = rollup(
        rows.where("part = 1"), "id", build_statistics(ALL_AGGREGATIONS, "some")
    )
    expected = join_rollups(
        rollup(rows, "id", [row_count("all")]), [filtered_rollup], "id"
    )
    assert_same_table(actual.frame.toArrow(), expected.frame.toArrow())


def test_pack_then_join_matches_join_then_pack(spark, rows):
    parent = FeatureTable.of(
        spark.range(20, 100).selectExpr("int(id) AS id", "id * 2 AS own"), ["own"]
    )
    children = [
        rollup(
            rows.where(F.col("part") == n),
            "id",
            build_statistics(ALL_AGGREGATIONS, f"p{n}"),
        )
        for n in (0, 1)
    ]
    packed_df = join_packed_rollups(
        parent.packed(), [child.packed() for child in children], "id"
    )
    assert packed_df.count() == 80
    assert_same_table(
        packed_df.toArrow(), join_rollups(parent, children, "id").packed().toArrow()
    )


def test_union_matches_columns_by_name(spark):
    dfs = {
        1: create_small_dataframe(spark, [(1, 2)], "a int, b int"),
        2: create_small_dataframe(spark, [(3, 4)], "c int, a int"),
    }
    assert union_tables(dfs, "fold").collect() == [(1, 1, 2, None), (2, 4, None, 3)]


def test_semi_join_does_not_duplicate_rows(spark):
    assert semi_join(
        spark.range(5), create_small_dataframe(spark, zip([1, 1, 7]), "id long"), "id"
    ).collect() == [(1,)]


def test_partial_aggregates_match_full_rollup(rows):
    partial_rollup = PartialRollup(["id"], MERGEABLE_AGGREGATIONS)
    partials_by_split = {
        n: partial_rollup.pieces(rows.where(F.pmod(F.hash("x", "part"), 3) == n))
        for n in range(3)
    }
    partials_df = union_tables(partials_by_split, "third").drop("third")
    expected = rollup(rows, "id", MERGEABLE_AGGREGATIONS).frame.toArrow()
    assert_same_table(partial_rollup.finish(partials_df).toArrow(), expected)
    assert_same_table(
        partial_rollup.finish(partial_rollup.merge(partials_df)).toArrow(), expected
    )


def test_incremental_merge_matches_full_rebuild_after_each_delivery(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(rollup_table, "MAX_LAYERS", 3)
    table = RollupTable(
        spark, str(tmp_path), PartialRollup(["id"], MERGEABLE_AGGREGATIONS)
    )
    for delivery_id in range(5):
        assert table.merge(
            table.rollup.pieces(rows.where(F.col("part") == delivery_id)), delivery_id
        )
        assert not table.merge(table.rollup.pieces(rows), 0)
        expected = rollup(
            rows.where(F.col("part") <= delivery_id), "id", MERGEABLE_AGGREGATIONS
        )
        assert_same_table(table.read().toArrow(), expected.frame.toArrow())


def test_single_key_merge_reads_and_compacts_only_its_bucket(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(rollup_table, "MAX_LAYERS", 3)
    table = RollupTable(spark, str(tmp_path), PartialRollup(["id"], [row_count("all")]))
    single_key_df = table.rollup.pieces(rows.where("id = 93"))
    table.merge(single_key_df, 0)
    (target_bucket,) = (
        bucket_dir.name for bucket_dir in tmp_path.glob("*/pieces/bucket=*")
    )
    table.merge(table.rollup.pieces(rows), 1)
    other_bucket_files = [
        file
        for file in tmp_path.glob("*/pieces/*/*.parquet")
        if file.parent.name != target_bucket
    ]
    for file in other_bucket_files:
        # Deliberately corrupt the other buckets so that reading any of them fails.
        file.write_text("unreadable")
    expected = dict(table.read().collect()) | {93: 4}
    assert (
        other_bucket_files
        and table.merge(single_key_df, 2)
        and table.merge(single_key_df, 3)
    )
    superseded_layers = [path for path in table.superseded() if "/layer-" in path]
    for layer in superseded_layers:
        shutil.rmtree(layer)
    assert len(superseded_layers) == 2 and dict(table.read().collect()) == expected


def test_merge_writes_only_affected_keys(spark, rows, tmp_path):
    table = RollupTable(
        spark, str(tmp_path), PartialRollup(["id"], MERGEABLE_AGGREGATIONS)
    )
    table.merge(table.rollup.pieces(rows), 1)
    table.merge(table.rollup.pieces(rows.where("id = 1")), 2)
    table.merge(table.rollup.pieces(rows.limit(0)), 3)
    layer_row_counts = [
        spark.read.parquet(str(layer / "features")).count()
        for layer in sorted(tmp_path.glob("layer-*"))
    ]
    assert layer_row_counts == [table.read().count(), 1, 0]


def test_merge_is_idempotent_for_out_of_order_deliveries(spark, rows, tmp_path):
    table = RollupTable(spark, str(tmp_path), PartialRollup(["id"], [row_count("all")]))
    partials_df = table.rollup.pieces(rows.where("id = 93"))
    assert [
        table.merge(partials_df, delivery_id) for delivery_id in (3, 1, 3, 2, 1, 2)
    ] == [True, True, False, True, False, False]
    assert table.read().collect() == [(93, 3)]


def test_merge_batch_allows_only_last_or_next_batch_of_same_stream(
    spark, rows, tmp_path
):
    table = RollupTable(spark, str(tmp_path), PartialRollup(["id"], [row_count("all")]))
    partials_df = table.rollup.pieces(rows.where("id = 93"))
    assert [
        table.merge_batch(partials_df, "one", batch_id) for batch_id in (0, 1, 1)
    ] == [True, True, False]
    for stream_id, batch_id in [("one", 0), ("one", 3), ("other", 1), ("other", 2)]:
        with pytest.raises(ValueError, match="cannot take batch"):
            table.merge_batch(partials_df, stream_id, batch_id)


def test_merge_rejects_mismatched_aggregations(spark, rows, tmp_path):
    table = RollupTable(spark, str(tmp_path), PartialRollup(["id"], [row_count("all")]))
    table.merge(table.rollup.pieces(rows), 1)
    mismatched_table = RollupTable(
        spark, str(tmp_path), PartialRollup(["id"], MERGEABLE_AGGREGATIONS)
    )
    with pytest.raises(ValueError, match="other statistics"):
        mismatched_table.merge(mismatched_table.rollup.pieces(rows), 2)


def test_failed_merge_preserves_last_committed_state(spark, rows, tmp_path):
    partial_rollup = PartialRollup(["id"], MERGEABLE_AGGREGATIONS)
    table = RollupTable(spark, str(tmp_path), partial_rollup)
    table.merge(partial_rollup.pieces(rows.where("part < 2")), 1)
    snapshot = table.read().toArrow()

    def simulate_failure(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        RollupTable(spark, str(tmp_path), partial_rollup, simulate_failure).merge(
            partial_rollup.pieces(rows.where("part >= 2")), 2
        )
    assert_same_table(table.read().toArrow(), snapshot)
    assert table.merge(partial_rollup.pieces(rows.where("part >= 2")), 2)
    assert_same_table(
        table.read().toArrow(),
        rollup(rows, "id", MERGEABLE_AGGREGATIONS).frame.toArrow(),
    )
