"""Jobs that run each operator over a corpus folder and return a report with one row per document or sequence.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
Reports contain digests instead of texts and lists, so that runs are cheap to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import quality
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.decontamination import Benchmark
from riskframe.llm.exact_dedup import ExactDuplicates, without_white_space
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.language import LanguageModel
from riskframe.llm.packing import pack_sequences
from riskframe.llm.personal_data import detect_pii
from riskframe.llm.sharding import ShardTable
from riskframe.llm.substring_dedup import remove_repeated_passages
from riskframe.llm.tasks import with_struct_fields
from riskframe.llm.tokenization import Tokenizer

NUM_SHARDS = 256
CORE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Return the DuckDB SQL that defines the named job's output. It expects the tables to be registered as views."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, each followed by an end-of-document token, into training sequences of 2,048 tokens."""
    return pack_sequences(read_corpus_table(spark, folder), Tokenizer.load(spark))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = with_struct_fields(
        read_corpus_table(spark, folder),
        Tokenizer.load(spark).round_trip(F.col("text")),
    )
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_corpus_table(spark, folder)
    held_out = _in_fold(1, of=3)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "bits_per_byte"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace. The longest text in each group is kept."""
    docs = read_corpus_table(spark, folder)
    return ExactDuplicates(
        docs,
        without_white_space,
        prefer_longest=True,
        describe={"text_sha256": _digest},
    ).report()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items matched."""
    benchmark = Benchmark(read_corpus_table(spark, folder, "benchmark"), window=10)
    return benchmark.annotate(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fit_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fit the quality model, holding out a quarter of the labels."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_in_fold(2, of=4))
    return quality.QualityModel.fit(read_corpus_table(spark, folder), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the quality threshold."""
    score = fit_quality_model(spark, folder).score(F.col("text")).alias("score")
    scored = read_corpus_table(spark, folder).select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents. Report removed word counts and a digest of the remaining words."""
    docs = remove_repeated_passages(
        read_corpus_table(spark, folder).select("doc_id", "text"), window=13
    )
    space_delimited = F.regexp_replace(text_or_empty("text"), r"[\x09-\x0D]", " ")
    normalized_text = F.trim(F.regexp_replace(space_delimited, "  +", " "))
    return docs.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text).alias("kept_sha256")
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot and shard, using its text as the shard key if its id is null."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    return (
        ShardTable(range(NUM_SHARDS))
        .assign(read_corpus_table(spark, folder), key)
        .select("doc_id", "slot", "shard")
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component at Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, folder), width=4, threshold=0.85
    ).components()


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest for the four core PII kinds, plus the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        _digest(serialize_spans(filter_spans(*CORE_PII_KINDS))).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)
