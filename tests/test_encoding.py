import pytest
from pyspark.sql import functions as F

from riskframe.operators import encoding, ordering
from riskframe.operators.encoding import (
    Vocabulary,
    apply_codes,
    fit_codes,
    indicator_array,
    one_hot,
    one_hot_array,
)
from riskframe.plans.features.applications import (
    application_indicators,
    application_one_hot,
    stacked_applications,
)
from riskframe.storage import materialize, create_small_dataframe
from tests.compare import assert_same_table

PARAMETRIZE_ENCODERS = pytest.mark.parametrize("encode", [one_hot, one_hot_array])


def collect_indicators(encoded):
    return [row[0] for row in encoded.frame.select(indicator_array(encoded)).collect()]


def test_vocabulary_sorts_strings_by_code_point_and_integers_by_value(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [("b", 10, None), ("B", 2, None), ("10", 9, None)],
        "t string, n int, e string",
    )
    vocabulary = Vocabulary.fit(df, ["t", "n", "e"])
    assert vocabulary.values == {"t": ["10", "B", "b"], "n": [2, 9, 10], "e": []}
    vocabulary.save(spark, str(tmp_path / "vocabulary"))
    assert list(
        Vocabulary.load(spark, str(tmp_path / "vocabulary")).values.items()
    ) == list(vocabulary.values.items())


def test_fit_raises_when_cardinality_exceeds_limit(spark, session_setting):
    session_setting(encoding.WIDTH_SETTING, 5)
    with pytest.raises(ValueError, match="over 5 values"):
        Vocabulary.fit(spark.range(6), ["id"])


@PARAMETRIZE_ENCODERS
def test_null_is_encoded_only_when_null_category_is_enabled(spark, encode):
    df = create_small_dataframe(spark, zip(["b", "a", None, "nan"]), "c string")
    without_null, with_null = (
        encode(df, Vocabulary.fit(df), null_category) for null_category in (False, True)
    )
    assert without_null.names == with_null.names == ["c_a", "c_b", "c_nan"]
    assert collect_indicators(without_null) == [
        [0, 1, 0],
        [1, 0, 0],
        [0, 0, 0],
        [0, 0, 1],
    ]
    assert collect_indicators(with_null) == [[0, 1, 0], [1, 0, 0], [0, 0, 1], [0, 0, 1]]


@PARAMETRIZE_ENCODERS
def test_unseen_categories_encode_as_zeros(spark, encode):
    df = create_small_dataframe(spark, zip(["z", "a"]), "c string")
    assert collect_indicators(
        encode(df, Vocabulary({"c": ["a"]}), null_category=True)
    ) == [[0, 0], [1, 0]]


@PARAMETRIZE_ENCODERS
def test_edge_case_categories_preserve_feature_names_and_can_be_materialized(
    spark, encode
):
    values = sorted(
        [
            "Clerk",
            "clerk",
            "Clerk ",
            "a.b",
            "a`b",
            "it's",
            "${x}",
            "",
            "Café",
            "Café",
            "x" * 700,
        ]
    )
    df = create_small_dataframe(spark, enumerate(values), "id int, c string")
    encoded = encode(df, Vocabulary.fit(df)).wide()
    assert encoded.names == [f"c_{value}" for value in values]
    nonzero_df = encoded.long().filter("feature_value = 1")
    assert sorted((row.id, row.feature) for row in nonzero_df.collect()) == list(
        enumerate(encoded.names)
    )
    assert sorted(materialize(encoded.frame, "test").collect()) == sorted(
        encoded.frame.collect()
    )


def test_sparse_application_one_hot_matches_wide_format(spark, rough_data, monkeypatch):
    wide = application_indicators(stacked_applications(spark, rough_data))
    nonzero_df = (
        wide.long()
        .filter("feature_value = 1")
        .select("source_file", "sk_id_curr", "feature")
    )
    indicator_index = (F.array_position(F.lit(wide.names), F.col("feature")) - 1).cast(
        "int"
    )
    expected_df = nonzero_df.withColumns(
        {"indicator_no": indicator_index, "indicator_count": F.lit(len(wide.names))}
    )
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 10)
    assert_same_table(
        application_one_hot(spark, rough_data).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("inline_codes", [256, 1], ids=["looked up", "joined"])
def test_label_codes_are_assigned_in_order_of_first_appearance(
    spark, monkeypatch, inline_codes
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CODES", inline_codes)
    rows = [
        (4, "Y", None),
        (2, "N", None),
        (3, None, None),
        (1, "Y", None),
        (5, "", None),
        (6, "new", "new"),
    ]
    df = create_small_dataframe(spark, rows, "id int, a string, b string").repartition(
        3
    )
    codes_df = fit_codes(df.filter("id < 6"), ["a", "b"], F.col("id"))
    assert sorted(codes_df.collect(), key=lambda row: row.code) == [
        ("a", "Y", 0),
        ("a", "N", 1),
        ("a", "", 2),
    ]
    encoded_rows = sorted(apply_codes(df, ["a", "b"], codes_df).collect())
    assert [row.a for row in encoded_rows] == [0, 1, -1, 0, 2, -1]
    assert {row.b for row in encoded_rows} == {-1}
