"""End-to-end tests for the feature matrix: physical plan, output formats and CLI commands."""

import re

import pytest
from pyspark.sql import functions as F

from riskframe import cli
from riskframe.operators.features import get_feature_names
from riskframe.plans.features.installments import installment_features
from riskframe.plans.features.matrix import (
    build_matrix,
    load_matrix,
    store_training_matrix,
)
from riskframe.plans.ingest.branch_files import csv_head_rows
from riskframe.sources.csv_files import write_csv
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.tables import read_tables
from tests.compare import assert_same_table, get_physical_plan


@pytest.fixture(scope="module")
def csv_data(spark, tiny_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    for name, df in read_tables(spark, tiny_data).items():
        write_csv(df, str(output_dir / f"{name}.csv"))
    return str(output_dir)


def test_plan_shuffles_each_table_by_applicant_once_without_broadcasts(
    spark, tiny_data
):
    plan = get_physical_plan(load_matrix(spark, tiny_data).vectors())
    # One shuffle each for the applications, the five history tables, and the monthly bureau balances.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(sk_id_curr#\d+L, \d+\)", plan)) == 7
    )
    assert not re.search("Broadcast|SinglePartition|Python|Window", plan)


def test_hot_keys_are_reduced_before_shuffle(spark, tiny_data):
    installments_plan = get_physical_plan(installment_features(spark, tiny_data))
    assert (
        "partial_" in installments_plan
        and "collect_" not in installments_plan
        and "instalment_no" not in installments_plan
    )
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(csv_head_rows(spark, tiny_data))
    )


def test_csv_and_parquet_inputs_produce_same_training_matrix(
    spark, tiny_data, csv_data, tmp_path
):
    from_parquet = store_training_matrix(spark, tiny_data)
    store_training_matrix(spark, csv_data, str(tmp_path))
    from_csv = spark.read.parquet(str(tmp_path))
    assert (
        get_feature_names(from_csv)
        == get_feature_names(from_parquet)
        == sorted(get_feature_names(from_parquet))
    )
    assert_same_table(from_csv.toArrow(), from_parquet.toArrow())


def test_downcasting_preserves_values_within_float_precision(spark, rough_data):
    matrix = load_matrix(spark, rough_data)
    assert_same_table(
        matrix.vectors(narrow=True).toArrow(),
        matrix.vectors().toArrow(),
        tolerance=1e-7,
    )


def test_undeclared_columns_become_features_and_empty_history_tables_yield_nulls(
    spark, tiny_data
):
    tables = read_tables(spark, tiny_data)
    extra_columns = {"points": F.lit(2), "colour": F.lit("red")}
    for name in ("application_test", "credit_card_balance"):
        tables[name] = tables[name].withColumns(extra_columns)
    for name in ("bureau", "bureau_balance", "pos_cash_balance"):
        tables[name] = tables[name].limit(0)
    long_df = build_matrix(tables).wide().long()
    max_by_feature = dict(
        long_df.groupBy("feature").agg(F.max("feature_value")).collect()
    )
    assert [
        max_by_feature[name]
        for name in ("points", "colour_red", "cc_points_max", "cc_colour_red_mean")
    ] == [2, 1, 2, 1]
    assert (
        max_by_feature["pos_count"]
        is max_by_feature["buro_month_status_nan_mean_mean"]
        is None
    )


def test_cli_load_and_audit(spark, csv_data, tmp_path):
    cli.main(["load", csv_data, str(tmp_path / "tables")])
    cli.main(["audit", str(tmp_path / "tables"), str(tmp_path / "audit")])
    assert spark.read.parquet(str(tmp_path / "audit/input_key_audit")).count() == 6


def test_lenient_load_with_renamed_columns_preserves_feature_count(
    spark, tiny_data, tmp_path
):
    for name, df in read_tables(spark, tiny_data).items():
        renamed_df = df.withColumnsRenamed(
            {column: f"own_{column}" for column in SCHEMAS[name].optional}
        )
        write_csv(renamed_df, str(tmp_path / "in" / f"{name.upper()}.csv"))
    args = ["load", str(tmp_path / "in"), str(tmp_path / "tables")]
    with pytest.raises(ValueError, match="lacks the declared columns"):
        cli.main(args)
    cli.main([*args, "--lenient"])
    assert len(load_matrix(spark, str(tmp_path / "tables")).features) == len(
        load_matrix(spark, tiny_data).features
    )


def test_cli_features_with_row_limit_and_downcasting(spark, csv_data, tmp_path):
    cli.main(["features", csv_data, str(tmp_path), "--num-rows", "20", "--narrow"])
    matrix_df, catalog_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("matrix", "catalog")
    )
    non_downcast_columns = [
        name for name, dtype in matrix_df.dtypes if dtype in ("bigint", "double")
    ]
    assert (
        matrix_df.count() == 40
        and matrix_df.dropna(how="all", subset=non_downcast_columns).isEmpty()
    )
    assert set(matrix_df.columns[3:]) == {
        row.column_name for row in catalog_df.collect()
    }


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("cross-validate --trees 2 --plain-folds", "out_of_fold", 100),
        ("search --method gp --trials 1 --trees 2", "trials", 3),
    ],
)
def test_cli_cross_validation_and_hyperparameter_search(
    spark, csv_data, tmp_path, job, table, rows
):
    cli.main([*job.split(), "--num-rows", "100", csv_data, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / table)).count() == rows
