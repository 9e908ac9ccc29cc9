"""Features derived from the loan application tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.functions.numeric import ratio
from riskframe.operators.cleaning import (
    CleaningRule,
    apply_cleaning_rules,
    replace_nan_with_null,
)
from riskframe.operators.combine import union_tables
from riskframe.operators.encoding import (
    Vocabulary,
    apply_codes,
    categorical_columns,
    fit_codes,
    indicator_array,
    one_hot_array,
    sparse_one_hot,
)
from riskframe.operators.features import Feature, FeatureTable, numeric_columns
from riskframe.session import run_concurrently
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    NON_FEATURE_COLUMNS,
)
from riskframe.sources.tables import Tables, read_table, read_tables
from riskframe.storage import ScratchFolder

SOURCE_COLUMN = "source_file"
OWNERSHIP_FLAGS = ("flag_own_car", "flag_own_realty")
INTEGER_CATEGORICAL_COLUMNS = (
    "region_rating_client",
    "region_rating_client_w_city",
    "hour_appr_process_start",
)

# New applications may contain an invalid city rating; replace it with the middle rating.
NEW_APPLICATION_RULES = (
    CleaningRule("region_rating_client_w_city", "equals", -1, replacement=2),
)

# Sentinel values meaning "unknown", and known data entry errors.
SENTINEL_VALUE_RULES = (
    CleaningRule("days_employed", "equals", 365243),
    CleaningRule("amt_income_total", "equals", 117_000_000),
    CleaningRule("obs_30_cnt_social_circle", "equals", 348),
    CleaningRule("obs_60_cnt_social_circle", "equals", 344),
    CleaningRule("amt_req_credit_bureau_qrt", "equals", 261),
)

# Affordability ratios, as (numerator, denominator).
RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}


@dataclass(frozen=True)
class ApplicationEncoding:
    """Fitted encoding state for application features. Save it to encode new applications consistently."""

    vocabulary: Vocabulary
    flag_codes: DataFrame

    @classmethod
    def fit(
        cls, applications: DataFrame, categories: bool = True
    ) -> ApplicationEncoding:
        """Fit the encoding. If ``categories`` is False, the vocabulary is empty and all features are numeric."""
        empty_vocabulary = Vocabulary(
            dict.fromkeys(_indicator_columns(applications), ())
        )
        jobs = {
            "vocabulary": lambda: (
                fit_application_vocabulary(applications)
                if categories
                else empty_vocabulary
            ),
            "flag_codes": lambda: fit_codes(
                applications, OWNERSHIP_FLAGS, _row_order()
            ),
        }
        return cls(**run_concurrently(applications.sparkSession, jobs))

    def features(
        self, applications: DataFrame, null_category: bool = False
    ) -> FeatureTable:
        """Build label-encoded flags, numeric columns with sentinels nulled, their ratios and one-hot indicators."""
        cleaned = apply_cleaning_rules(
            apply_codes(applications, OWNERSHIP_FLAGS, self.flag_codes),
            SENTINEL_VALUE_RULES,
        )
        cleaned = cleaned.withColumns(
            {name: ratio(*map(F.col, operands)) for name, operands in RATIOS.items()}
        )
        numeric_cols = numeric_columns(
            cleaned, exclude=[*NON_FEATURE_COLUMNS, *self.vocabulary.values]
        )
        encoded = one_hot_array(cleaned, self.vocabulary, null_category)
        return FeatureTable(
            encoded.frame,
            (*map(Feature, numeric_cols, numeric_cols), *encoded.features),
        )

    def save(self, path: str) -> None:
        self.vocabulary.save(self.flag_codes.sparkSession, f"{path}/vocabulary")
        self.flag_codes.write.parquet(f"{path}/flag_codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ApplicationEncoding:
        return cls(
            Vocabulary.load(spark, f"{path}/vocabulary"),
            spark.read.parquet(f"{path}/flag_codes"),
        )


def union_applications(tables: Tables) -> DataFrame:
    """Union the training applications with the test applications, if present in ``tables``."""
    splits = {"train": replace_nan_with_null(tables["application_train"])}
    if "application_test" in tables:
        splits["test"] = apply_cleaning_rules(
            tables["application_test"], NEW_APPLICATION_RULES
        )
    return union_tables(splits, SOURCE_COLUMN)


def fit_application_vocabulary(applications: DataFrame) -> Vocabulary:
    return Vocabulary.fit(applications, _indicator_columns(applications))


def build_application_features(
    tables: Tables, null_category: bool = False, categories: bool = True
) -> FeatureTable:
    """Build application features, fitting the encoding on all applications in ``tables``."""
    applications = union_applications(tables)
    return ApplicationEncoding.fit(applications, categories).features(
        applications, null_category
    )


def application_indicators(applications: DataFrame) -> FeatureTable:
    """One-hot encode applications into a 0/1 column per category value, listing those columns as features."""
    return one_hot_array(applications, fit_application_vocabulary(applications)).wide()


def encode_new_applications(
    applications: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return a fixed-width indicator array and the count of out-of-vocabulary values for each application."""
    columns = list(vocabulary.values)
    encoded = one_hot_array(
        apply_cleaning_rules(applications, NEW_APPLICATION_RULES),
        vocabulary,
        keep=columns,
    )
    non_null_count = sum(
        F.col(quoted(column)).isNotNull().cast("int") for column in columns
    )
    in_vocabulary_count = F.size(F.array_remove("indicators", 0))
    return encoded.frame.withColumn("indicators", indicator_array(encoded)).select(
        APPLICANT_KEY,
        "indicators",
        (non_null_count - in_vocabulary_count).alias("unseen_values"),
    )


def stacked_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return all applications unioned by column name, with the invalid city rating in the test set corrected."""
    return union_applications(read_tables(spark, folder, APPLICATION_TABLES))


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric application features: label-encoded flags, cleaned values and affordability ratios."""
    return build_application_features(
        read_tables(spark, folder, APPLICATION_TABLES), categories=False
    ).frame


def application_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``application_indicators`` in sparse format, with one row per non-zero indicator."""
    applications = stacked_applications(spark, folder)
    return sparse_one_hot(
        applications, _indicator_columns(applications), [SOURCE_COLUMN, APPLICANT_KEY]
    )


def factorize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode flags, occupation and employer sector by first appearance across training and test rows."""
    columns = [*OWNERSHIP_FLAGS, "occupation", "employer_sector"]
    applications = stacked_applications(spark, folder).select(
        SOURCE_COLUMN, APPLICANT_KEY, *columns
    )
    return apply_codes(
        applications, columns, fit_codes(applications, columns, _row_order())
    )


def one_hot_saved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a vocabulary on the training set, save and reload it, then use it to encode the test applications."""
    path = ScratchFolder(spark, "vocabulary") / "applications"
    fit_application_vocabulary(read_table(spark, folder, "application_train")).save(
        spark, path
    )
    return encode_new_applications(
        read_table(spark, folder, "application_test"), Vocabulary.load(spark, path)
    )


def _indicator_columns(applications: DataFrame) -> list[str]:
    """Return the categorical columns to one-hot encode. Ownership flags are label-encoded instead."""
    return categorical_columns(
        applications.drop(SOURCE_COLUMN, *OWNERSHIP_FLAGS), INTEGER_CATEGORICAL_COLUMNS
    )


def _row_order() -> Column:
    """Return a sort key ordering training rows before test rows, then by ID. A single number keeps ``min`` cheap."""
    return F.expr(
        f"CAST({APPLICANT_KEY} AS DECIMAL(21)) + IF({SOURCE_COLUMN} = 'train', 0, {2**64})"
    )
