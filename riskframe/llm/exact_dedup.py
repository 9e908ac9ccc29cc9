"""Find equal texts by a 128-bit hash of their content, with built-in functions only.

Rows are grouped by hash without their texts. Texts are read again only for groups of several rows, and compared
byte by byte there, so a hash collision never makes two texts copies of each other. Both steps combine equal rows
before they shuffle, and a group's result returns to its rows salted, so one text may fill much of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.corpus import Corpus
from riskframe.llm.key_filter import filter_by_keys
from riskframe.llm.skew import salted_join
from riskframe.storage import materialize

ColumnFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Delete spaces, tabs and line ends. Spaces go first and apart, as that is much faster than matching each."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]", "")


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


class ExactDuplicates:
    """The groups of documents whose contents, their texts after ``normalize``, are equal.

    Of each group the row with the smallest id stays; with ``prefer_longest``, the smallest id among the rows with
    the most code points in the original text. A null text is empty and a null id is the greatest. Repeated rows
    each count, and only one of them is kept. ``describe`` names further result columns, made from the content.
    """

    def __init__(
        self,
        docs: DataFrame,
        normalize: ColumnFunction = lambda text: text,
        prefer_longest: bool = False,
        describe: Mapping[str, ColumnFunction] | None = None,
        content_hash: ColumnFunction = md5_bytes,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._corpus = corpus = Corpus(docs, id_column, text_column)
        self._describe = describe or {}
        rows = docs.select(
            corpus.id.alias("doc_id"),
            corpus.key.alias("key"),
            (-F.length(corpus.text) if prefer_longest else F.lit(0)).alias(
                "preference"
            ),
            corpus.text.alias("text"),
        )

        def hashed(df: DataFrame) -> DataFrame:
            return df.withColumn("content", normalize(F.col("text"))).withColumn(
                "hash", content_hash(F.col("content"))
            )

        self._members = self._grouped(hashed(rows).withColumn("variant", F.lit(1)))
        suspects = filter_by_keys(
            rows, self._members.filter("group_size > 1").select("key"), keep=True
        )
        contents = hashed(suspects).select("hash", "content").distinct()
        numbered = contents.withColumn(
            "variant",
            F.row_number().over(Window.partitionBy("hash").orderBy("content")),
        )
        collisions = materialize(numbered.filter("variant > 1"), "collisions")
        if not collisions.isEmpty():
            told_apart = (
                hashed(rows)
                .join(collisions, ["hash", "content"], "left")
                .fillna({"variant": 1})
            )
            self._members = self._grouped(told_apart)

    def report(self) -> DataFrame:
        """One row per input row: ``doc_id``, the ``keep_id`` of its group, ``group_size`` and ``kept``."""
        return self._members.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            F.expr("row_no = keeper.row_no AS kept"),
            *(
                F.col(f"described_{place}").alias(name)
                for place, name in enumerate(self._describe)
            ),
        )

    def deduplicated(self) -> DataFrame:
        """The rows that stay, with all their columns."""
        return self._corpus.without(self._members.filter("key != keeper.key"))

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """The rows without texts, each with its group's size and ``keeper``."""
        described = enumerate(
            function(F.col("content")) for function in self._describe.values()
        )
        narrow = rows.select(
            "doc_id",
            "key",
            "preference",
            F.struct("hash", "variant").alias("group"),
            F.monotonically_increasing_id().alias("row_no"),
            *(column.alias(f"described_{place}") for place, column in described),
        )
        narrow = materialize(narrow, "hashes")
        keeper = F.min(F.struct("preference", "key", "row_no", "doc_id"))
        groups = narrow.groupBy("group").agg(
            F.count("*").alias("group_size"), keeper.alias("keeper")
        )
        return materialize(
            salted_join(narrow, groups, "group", spread="row_no").drop("group"),
            "copies",
        )
