"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Every stage takes a session, the previous stage's output, and the corpus directory. All but the last return a
subset of their input rows, unmodified. Null texts are treated as empty, duplicate rows are kept at most once, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import text_or_empty
from riskframe.llm.decontamination import Benchmark
from riskframe.llm.exact_dedup import ExactDuplicates, without_white_space
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.jobs import fit_quality_model, read_corpus_table
from riskframe.llm.tasks import with_struct_fields
from riskframe.llm.tokenization import Tokenizer
from riskframe.storage import ScratchFolder, scratch_scope, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality model on the labelled documents in ``sf_dir`` and drop the documents it rejects."""
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return ExactDuplicates(
        docs, without_white_space, prefer_longest=True
    ).deduplicated()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item of the benchmark in ``sf_dir``."""
    return Benchmark(
        read_corpus_table(spark, sf_dir, "benchmark"), window=10
    ).remove_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` (including EOS), ``n_tokens`` and the round-trip check ``restores_text``."""
    encoded = with_struct_fields(
        docs.select("doc_id", "text"), Tokenizer.load(spark).round_trip(F.col("text"))
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text")).alias("restores_text"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate results are written as Parquet to the shared checkpoint directory. A stage's temporary tables and
    its input checkpoint are deleted as soon as its output is written.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, stage in filter_stages:
        output_dir = ScratchFolder(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_dir / "documents")
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return final_stage(spark, docs, sf_dir)
