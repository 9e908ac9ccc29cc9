import math

import pytest

from riskframe.operators.cleaning import CleaningRule, audit_rules, apply_cleaning_rules
from riskframe.operators.features import FeatureTable
from riskframe.operators.narrowing import apply_downcasts, infer_downcasts
from riskframe.operators.profiling import key_audit, missing_profile, value_ranges
from riskframe.storage import create_small_dataframe

DEBT_RULES = [
    CleaningRule("debt", "below", 0, replacement=0),
    CleaningRule("debt", "above", 50),
]


@pytest.fixture
def debts(spark):
    return create_small_dataframe(
        spark, zip([-5, 0, 50, 51, None, math.nan]), "debt double"
    )


def test_thresholds_are_exclusive_and_missing_values_are_not_zero_filled(debts):
    cleaned_df = apply_cleaning_rules(debts, DEBT_RULES)
    assert [row.debt for row in cleaned_df.collect()] == [0, 0, 50, None, None, None]
    assert (
        apply_cleaning_rules(cleaned_df, DEBT_RULES).collect() == cleaned_df.collect()
    )


def test_audit_counts_exclude_null_and_nan(debts):
    assert audit_rules(debts, DEBT_RULES).collect() == [
        ("debt", "below", 0, 4, 1),
        ("debt", "above", 50, 4, 1),
    ]
    assert [
        row.hit_count for row in audit_rules(debts.limit(0), DEBT_RULES).collect()
    ] == [0, 0]


def test_rejects_unknown_comparison():
    with pytest.raises(ValueError, match="comparison"):
        CleaningRule("debt", "near", 0)


def test_missing_profile_ranks_before_rounding_and_omits_complete_columns(spark):
    rows = [
        (None if n == 0 else n, "", math.nan if n < 8 else math.inf) for n in range(16)
    ]
    df = create_small_dataframe(spark, rows, "a int, b string, c double")
    profile_df = missing_profile({"t": df, "empty": df.limit(0)})
    assert sorted(profile_df.collect()) == [
        ("t", "a", 1, 6.2, 2),
        ("t", "c", 8, 50.0, 1),
    ]


def test_value_ranges_exclude_nan_and_include_infinity(spark):
    rows = [(math.nan, None, "x"), (-math.inf, None, "y"), (2, None, "z")]
    df = create_small_dataframe(spark, rows, "a double, b int, c string")
    assert value_ranges(df).collect() == [
        ("a", "double", -math.inf, 2, 2),
        ("b", "int", None, None, 0),
    ]


def test_key_audit(spark):
    rows = [(1, math.nan), (1, math.nan), (1, None), (1, None), (9, 1), (9, 2)]
    child_df = create_small_dataframe(spark, rows, "id int, x double")
    parent_df = create_small_dataframe(spark, zip([1, 2, 2, 3]), "id int")
    assert key_audit(child_df, parent_df, "id").first() == (6, 2, 4, 2, 2, 2)
    assert key_audit(child_df.limit(0), parent_df, "id").first() == (0, 0, 0, 0, 3, 0)


def test_downcast_uses_exclusive_type_bounds(spark):
    cases = {
        "a bigint": ([-127, 126], "tinyint"),
        "b bigint": ([0, 127], "smallint"),
        "c bigint": ([-128, 0], "smallint"),
        "d bigint": ([0, 32767], "int"),
        "e bigint": ([0, 2**60 + 1], "bigint"),
        "f bigint": ([None, None], "bigint"),
        "g double": ([0.5, math.inf], "float"),
        "h double": ([1e39, math.inf], "double"),
        "i double": ([None, None], "float"),
    }
    df = create_small_dataframe(
        spark, zip(*(values for values, _ in cases.values())), ", ".join(cases)
    )
    downcast_df = apply_downcasts(
        df, infer_downcasts(FeatureTable.of(df, df.columns).packed(), df.dtypes)
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        dtype for _, dtype in cases.values()
    ]
    assert downcast_df.collect() == df.collect()
