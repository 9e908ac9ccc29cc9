import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskframe.llm import jobs
from tests.compare import assert_same_table, run_sql
from tests.llm.documents import EDGE_CASE_TEXTS, apply_random_edits, read_parquet_rows

JOBS_WITH_SQL = [
    jobs.exact_copy_groups,
    jobs.benchmark_contamination,
    jobs.repeated_passages,
    jobs.near_copy_components,
]
JOBS_WITHOUT_SQL = [
    jobs.packed_sequences,
    jobs.token_round_trips,
    jobs.predicted_languages,
    jobs.quality_scores,
    jobs.shard_placement,
    jobs.personal_data_spans,
]


def write_corpus(source_dir, output_dir, **overrides):
    for name in ("documents", "labels", "benchmark"):
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        output_table = (
            pa.Table.from_pylist(overrides[name], source_table.schema)
            if name in overrides
            else source_table
        )
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(spark, small_data, job):
    assert_same_table(
        job(spark, small_data).toArrow(),
        run_sql(jobs.sql_definition(job.__name__), small_data),
    )


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_SQL, *JOBS_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tiny_data, tmp_path, job):
    assert (
        job(
            spark,
            write_corpus(tiny_data, tmp_path, documents=[], labels=[], benchmark=[]),
        ).collect()
        == []
    )


def test_pipeline_filters_expected_documents_at_each_stage(
    spark, library, small_data, tmp_path
):
    documents = read_parquet_rows(small_data)
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(small_data, "labels")
        if row["quality"] == 1
    }
    # Reversing the word order of high-quality documents yields unique texts that still pass the quality filter.
    texts = sorted(
        {row["text"] for row in documents if row["doc_id"] in high_quality_ids}, key=len
    )[-40::10]
    first, second, third, fourth = (" ".join(text.split()[::-1]) for text in texts)
    expected_kept = [(9001, first + "\n"), (9002, second), (None, fourth)]
    expected_dropped = [
        (9000, first),
        (9002, second),
        (9003, apply_random_edits(second, 0, 3)),
        (9004, f"{third} {read_parquet_rows(small_data, 'benchmark')[0]['text']}"),
        (9005, "!! ".join(third.upper().split())),
    ]
    injected_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            *expected_kept,
            *expected_dropped,
            *enumerate(EDGE_CASE_TEXTS, 8000),
        ]
    ]
    rows = corpus_pipeline.run(
        spark, write_corpus(small_data, tmp_path, documents=documents + injected_docs)
    ).collect()

    tokens_by_doc = {row.doc_id: row.token_ids for row in rows}
    assert len(tokens_by_doc) == len(rows) and all(row.restores_text for row in rows)
    injected_tokens = {
        doc_id: ids
        for doc_id, ids in tokens_by_doc.items()
        if doc_id is None or doc_id >= 9000
    }
    assert injected_tokens == {
        doc_id: library.encode(text, add_eos=True) for doc_id, text in expected_kept
    }
    assert len(high_quality_ids & set(tokens_by_doc)) > 0.7 * len(high_quality_ids)
