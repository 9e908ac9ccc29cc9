"""Assign labelled rows to shuffled cross-validation folds of equal size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import key_hash, integer_divide
from riskframe.operators.ordering import with_running_aggregate

_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class KFoldSplitter:
    """A deterministic k-fold split. If ``stratified``, each class is split separately to preserve class proportions."""

    count: int = 5
    seed: int = 42
    stratified: bool = False

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.count}"
            )

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    def assign(self, df: DataFrame, key: str, label: str) -> DataFrame:
        """Return the labelled rows with their ``fold`` and ``fold_size`` (per class, if stratified).

        Rows are ranked by a seeded hash of their unique key and assigned round-robin, so fold sizes differ by
        at most 1 and the result is independent of row order and partitioning. The high bits of the hash
        distribute the ranking across tasks.
        """
        num_slices = _SLICES_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ranked_df = with_running_aggregate(
            df.filter(F.col(label).isNotNull()).withColumn(
                "_draw", key_hash(F.col(key), self.seed)
            ),
            "sum",
            F.lit(1),
            group=[label] if self.stratified else [],
            order=["_draw", key],
            slice_by=F.shiftright("_draw", 64 - num_slices.bit_length()),
        )
        fold = (F.col("running") - 1) % self.count + 1
        fold_size = integer_divide(F.col("total") - fold, self.count) + 1
        assigned_df = ranked_df.withColumns(
            {"fold": fold.cast("int"), "fold_size": fold_size}
        )
        return assigned_df.drop("_draw", "running", "total")
