"""Build the feature matrix: one row per applicant, with application features and five history rollups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.operators.combine import join_rollups, join_packed_rollups
from riskframe.operators.features import (
    CATEGORY,
    VECTOR_COLUMN,
    Feature,
    FeatureTable,
    prepare_model_input,
    split_by_label,
    get_feature_names,
)
from riskframe.operators.narrowing import (
    TYPE_CHANGE_SCHEMA,
    TypeChange,
    apply_downcasts,
    infer_downcasts,
)
from riskframe.operators.profiling import missing_features
from riskframe.plans.features.applications import (
    SOURCE_COLUMN,
    build_application_features,
)
from riskframe.plans.features.bureau import build_bureau_features
from riskframe.plans.features.cards import build_card_features
from riskframe.plans.features.installments import build_installment_features
from riskframe.plans.features.pos_cash import build_pos_cash_features
from riskframe.plans.features.previous import build_previous_features
from riskframe.session import run_concurrently
from riskframe.sources.schemas import (
    APPLICANT_KEY,
    LOAN_TABLES,
    TARGET,
    TRAINING_TABLES,
)
from riskframe.sources.tables import Tables, read_tables
from riskframe.storage import materialize, create_small_dataframe, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatrixOptions:
    """Matrix build options: ``num_rows`` limits each input to its first rows; ``narrow`` downcasts numeric types."""

    num_rows: int | None = None
    narrow: bool = False


@dataclass(frozen=True)
class FeatureMatrix:
    """The feature tables of the matrix before joining. Applicants absent from a history table get nulls for it."""

    application: FeatureTable
    history: Sequence[FeatureTable]

    @property
    def features(self) -> list[Feature]:
        """All features sorted by name, matching their order in the feature vectors."""
        feature_tables = (self.application, *self.history)
        return sorted(
            (feature for table in feature_tables for feature in table.features),
            key=lambda f: f.name,
        )

    def wide(self) -> FeatureTable:
        """Return the matrix in wide format, with one typed column per feature."""
        return join_rollups(self.application, self.history, APPLICANT_KEY).wide()

    def packed(self) -> DataFrame:
        """Return the matrix with all feature values packed unchanged into one array column."""
        return join_packed_rollups(
            self.application.packed(),
            [table.packed() for table in self.history],
            APPLICANT_KEY,
        )

    def vectors(self, narrow: bool = False) -> DataFrame:
        """Return the model input: one array ordered by feature name, with infinities treated as missing."""
        if narrow:
            packed_df = (
                self.narrowed()[0]
                .packed()
                .withColumn(APPLICANT_KEY, F.col(APPLICANT_KEY).cast("bigint"))
            )
        else:
            packed_df = self.packed()
        return prepare_model_input(
            packed_df, [feature.name for feature in self.features]
        )

    def narrowed(self) -> tuple[FeatureTable, list[TypeChange]]:
        """Downcast the ID, 64-bit features and indicators; return the wide table and the type changes."""
        wide_table = self.wide()
        dtypes = dict(wide_table.frame.dtypes)
        columns = [*(feature.column for feature in wide_table.features), APPLICANT_KEY]
        values_df = self.packed().withColumn(
            VECTOR_COLUMN,
            F.array_append(VECTOR_COLUMN, F.col(APPLICANT_KEY).cast("double")),
        )
        indicator_columns = {feature.column for feature in wide_table.of_kind(CATEGORY)}
        type_changes = [
            change
            for change in infer_downcasts(
                values_df, [(column, dtypes[column]) for column in columns]
            )
            if change.old_type in ("bigint", "double")
            or change.column_name in indicator_columns
        ]
        return (
            replace(wide_table, frame=apply_downcasts(wide_table.frame, type_changes)),
            type_changes,
        )

    def catalog(self) -> DataFrame:
        rows = [
            (f.name, f.kind, f.origin, index, f.column)
            for index, f in enumerate(self.features)
        ]
        schema = "feature string, kind string, origin string, feature_no int, column_name string"
        return create_small_dataframe(self.application.frame.sparkSession, rows, schema)


def build_history_features(
    tables: Tables, categories: bool = True
) -> list[FeatureTable]:
    """Build the five per-applicant rollups, fitting their vocabularies concurrently if ``categories`` is set."""
    builders = {
        "bureau": lambda: build_bureau_features(
            tables["bureau"], tables["bureau_balance"], categories=categories
        ),
        "previous_application": lambda: build_previous_features(
            tables["previous_application"], categories=categories
        ),
        "pos_cash_balance": lambda: build_pos_cash_features(
            tables["pos_cash_balance"], categories=categories
        ),
        "installments_payments": lambda: build_installment_features(
            tables["installments_payments"]
        ),
        "credit_card_balance": lambda: build_card_features(
            tables["credit_card_balance"], categories=categories
        ),
    }
    rollups = run_concurrently(tables["bureau"].sparkSession, builders)
    return [rollup.from_origin(origin) for origin, rollup in rollups.items()]


def build_matrix(tables: Tables, categories: bool = True) -> FeatureMatrix:
    """Build the matrix. If ``tables`` has no ``application_test``, encodings are fitted on training rows only."""
    components = run_concurrently(
        tables["application_train"].sparkSession,
        {
            "application": lambda: build_application_features(
                tables, categories=categories
            ).from_origin("application"),
            "history": lambda: build_history_features(tables, categories),
        },
    )
    return FeatureMatrix(**components)


def load_matrix(
    spark: SparkSession, folder: str, categories: bool = True
) -> FeatureMatrix:
    """Build the matrix from all eight inputs in ``folder``; ``categories=False`` keeps only numeric features."""
    return build_matrix(read_tables(spark, folder), categories)


def store_vectors(
    spark: SparkSession, folder: str, options: MatrixOptions = MatrixOptions()
) -> DataFrame:
    """Materialize the feature vectors of all applicants, for jobs that read them repeatedly."""
    return _store_with_names(_build_vectors(spark, folder, LOAN_TABLES, options))


def store_training_matrix(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    options: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """Write labelled vectors and feature names from the seven training inputs to ``path`` or scratch storage."""
    labelled_df, _ = split_by_label(
        _build_vectors(spark, folder, TRAINING_TABLES, options), TARGET
    )
    return _store_with_names(labelled_df, path)


def write_matrix(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: MatrixOptions = MatrixOptions(),
) -> None:
    """Write the wide ``matrix`` table and a ``catalog`` table that maps features to columns."""
    matrix = build_matrix(
        read_tables(spark, input_folder, LOAN_TABLES, options.num_rows)
    )
    write_table(
        (matrix.narrowed()[0] if options.narrow else matrix.wide()).frame,
        f"{output_folder}/matrix",
    )
    write_table(matrix.catalog(), f"{output_folder}/catalog")


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return every applicant's numeric features, the part of the matrix whose column names are not data-dependent."""
    wide_table = load_matrix(spark, folder, categories=False).wide()
    return wide_table.frame.selectExpr(
        SOURCE_COLUMN,
        APPLICANT_KEY,
        TARGET,
        *(quoted(f.column) for f in wide_table.features),
    )


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full feature vector of every labelled applicant, built without the test applications."""
    return store_training_matrix(spark, folder)


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every model feature with its kind, source table and vector index."""
    return load_matrix(spark, folder).catalog().drop("column_name")


def matrix_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the features with missing values after cleaning and joining, most frequently missing first."""
    return missing_features(load_matrix(spark, folder).packed())


def matrix_numeric_downcast(spark: SparkSession, folder: str) -> DataFrame:
    """Report the value range and narrowest type of the ID and of each 64-bit numeric feature."""
    _, type_changes = load_matrix(spark, folder, categories=False).narrowed()
    return create_small_dataframe(spark, type_changes, TYPE_CHANGE_SCHEMA)


def _build_vectors(
    spark: SparkSession, folder: str, table_names: Sequence[str], options: MatrixOptions
) -> DataFrame:
    matrix = build_matrix(read_tables(spark, folder, table_names, options.num_rows))
    return matrix.vectors(options.narrow).select(APPLICANT_KEY, TARGET, VECTOR_COLUMN)


def _store_with_names(vectors_df: DataFrame, path: str | None = None) -> DataFrame:
    stored_df = (
        write_table(vectors_df, path) if path else materialize(vectors_df, "vectors")
    )
    log.info(
        "feature matrix: %d rows, %d feature columns",
        stored_df.count(),
        len(get_feature_names(stored_df)),
    )
    return stored_df
