from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.packing import (
    PackingConfig,
    best_fit_decreasing,
    pack_sequences,
    write_packs,
)
from tests.compare import get_physical_plan
from tests.llm.documents import EDGE_CASE_TEXTS, read_parquet_rows, table


def iter_validated_segments(sequences, config):
    """Validate each sequence's padding and position IDs, and yield its segments as (doc_id, offset, token_ids)."""
    for row in sequences.toArrow().to_pylist():
        num_tokens, bounds = row["n_tokens"], list(pairwise(row["cu_seqlens"]))
        pad_length = config.sequence_length - num_tokens
        assert row["input_ids"][num_tokens:] == [config.pad_id] * pad_length
        assert (
            row["position_ids"]
            == [pos for start, end in bounds for pos in range(end - start)]
            + [0] * pad_length
        )
        for (start, end), doc_id, offset in zip(
            bounds, row["doc_ids"], row["doc_offsets"], strict=True
        ):
            yield doc_id, offset, tuple(row["input_ids"][start:end])


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), min_size=1)
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    ) == sorted(bin_loads)


def test_splits_only_oversized_documents_and_preserves_all_tokens(spark):
    rows = [(size, list(range(1, size + 1))) for size in (*range(40), 500)] + [
        (None, [7]),
        (3, [1, 2, 3]),
        (99, None),
    ]
    config = PackingConfig(sequence_length=16, pad_id=-1, pack_tokens=128)
    sequences = pack_sequences(
        table(spark, rows, "doc_id long, token_ids array<int>"), packing=config
    )
    expected = [
        (doc_id, offset, tuple(ids[offset : offset + 16]))
        for doc_id, ids in rows
        for offset in range(0, len(ids or []), 16)
    ]
    assert Counter(iter_validated_segments(sequences, config)) == Counter(expected)
    assert (
        sequences.select("pack_id", "sequence_no").distinct().count()
        == sequences.count()
    )
    assert "Exchange" not in get_physical_plan(sequences)


def test_packed_corpus_round_trips_with_minimal_padding(spark, library, small_data):
    sequences = jobs.packed_sequences(spark, small_data)
    unpacked = defaultdict(list)
    for doc_id, _, ids in sorted(iter_validated_segments(sequences, PackingConfig())):
        unpacked[doc_id] += ids
    assert unpacked == {
        row["doc_id"]: library.encode(row["text"] or "", add_eos=True)
        for row in read_parquet_rows(small_data)
    }
    assert sum(map(len, unpacked.values())) > 0.98 * 2048 * sequences.count()


def test_written_npy_files_match_packed_sequences(spark, tokenizer, tmp_path):
    docs = table(spark, enumerate(EDGE_CASE_TEXTS))
    config = PackingConfig(512, pack_tokens=4096)
    output_dir = str(tmp_path / "packs")
    index_df = write_packs(docs, output_dir, tokenizer, config)
    sequences = pack_sequences(docs, tokenizer, config)
    assert sorted(index_df.collect()) == sorted(
        sequences.select(index_df.columns).collect()
    )
    for row in sequences.collect():
        for name in ("input_ids", "position_ids", "cu_seqlens"):
            values = np.load(f"{output_dir}/{row.pack_id}.{name}.npy", mmap_mode="r")[
                row.sequence_no
            ].tolist()
            assert values == row[name] + row[name][-1:] * (len(values) - len(row[name]))
    with pytest.raises(FileExistsError):
        write_packs(docs, output_dir, tokenizer, config)
