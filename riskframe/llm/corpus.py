"""Document keys for operators that compare documents, including those with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import column_names, quoted
from riskframe.llm.key_filter import filter_by_keys
from riskframe.storage import materialize

KEY_TYPE = "struct<id: long, version: long>"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))


def get_document_id(key_column: str) -> Column:
    """Extract the document id from a key column, converting the sentinel back to null."""
    return F.nullif(F.col(key_column)["id"], F.lit(_NULL_ID_SENTINEL))


class Corpus:
    """Documents with a composite ``key`` that sorts by id. The maximum 64-bit integer is the sentinel for a null id.

    Rows with the same id and text share a key and get the same result from every operator. Other rows with a
    duplicate or null id differ in the key's ``version``, a hash of the text. If the constructor finds that all ids
    are distinct, the version is a constant 0, which compresses away in a shuffle.
    """

    def __init__(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ):
        self.docs, self.spark = docs, docs.sparkSession
        self.id = F.col(quoted(id_column)).cast("long")
        self.text = text_or_empty(text_column)
        self._distinct_ids = docs.agg(
            F.count("*") == F.count_distinct(self.id)
        ).first()[0]
        version = F.lit(0).cast("long") if self._distinct_ids else F.xxhash64(self.text)
        self.key = F.struct(
            F.coalesce(self.id, F.lit(_NULL_ID_SENTINEL)), version
        ).cast(KEY_TYPE)

    def texts(self) -> DataFrame:
        """Return the key's ``id`` and ``version`` with the ``text``, all non-null."""
        return self.docs.select(self.key.alias("key"), self.text.alias("text")).select(
            "key.*", "text"
        )

    def text_bytes(self) -> int:
        return self.docs.agg(F.sum(F.octet_length(self.text))).first()[0] or 0

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Anti-join the documents against the ``key`` column of ``keys_df``, returning one full row per document."""
        (key_column,) = column_names(["key"], self.docs.columns)
        excluded_keys = materialize(
            keys_df.select(F.col("key").alias(key_column)), "dropped"
        )
        filtered_df = filter_by_keys(
            self.docs.withColumn(key_column, self.key), excluded_keys, keep=False
        )
        return (
            filtered_df
            if self._distinct_ids
            else filtered_df.dropDuplicates([key_column])
        ).drop(key_column)
