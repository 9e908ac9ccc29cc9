import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm import jobs
from riskframe.llm.piece_codec import Decoder, Encoder
from riskframe.llm.piece_model import SentencePieceModel
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    read_parquet_rows,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r\n",
    "the",
    "ing",
    "a",
    "==",
    "-",
    ".",
    "é",
    "ción",
    "<s>",
    "<0x41>",
    "😀",
    "7",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)


@pytest.fixture(scope="module")
def codec(model_file):
    model = SentencePieceModel.parse(Path(model_file).read_bytes())
    return Encoder(model), Decoder(model)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5),
    begin=st.booleans(),
    end=st.booleans(),
)
def test_encode_matches_sentencepiece(codec, library, texts, begin, end):
    expected = [
        library.encode(text or "", add_bos=begin, add_eos=end) for text in texts
    ]
    assert (
        codec[0].encode(pa.array(texts, pa.string()), begin, end).to_pylist()
        == expected
    )


def test_encode_matches_sentencepiece_on_adjacent_pieces_and_tied_scores(
    codec, library
):
    pieces = [
        library.id_to_piece(token_id) for token_id in range(259, library.vocab_size())
    ]
    texts = [left + right for left, right in zip(pieces, pieces[1:])]
    texts += [character * count + "x" for character in " =-.a*" for count in range(70)]
    assert codec[0].encode(pa.array(texts), False, False).to_pylist() == library.encode(
        texts
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 270) | st.integers(0, 31_999)),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(codec, library, sequences):
    assert codec[1].decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_decode_handles_control_token_inside_character_and_rejects_out_of_range_id(
    codec, library
):
    interrupted_utf8_ids = [243, 162, 2, 155, 131]
    assert codec[1].decode(pa.array([interrupted_utf8_ids])).to_pylist() == [
        library.decode(interrupted_utf8_ids)
    ]
    with pytest.raises(ValueError, match="token ids"):
        codec[1].decode(pa.array([[32_000]]))


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="not a merge"):
        SentencePieceModel.parse(b"")


def test_tokenizer_round_trips_edge_case_texts(spark, tokenizer):
    docs = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    decoded_df = docs.withColumn(
        "decoded", tokenizer.decode(tokenizer.encode(F.col("text")))
    )
    assert collect_row_counts(decoded_df, "text", "decoded") == {
        (text, text or ""): 2 for text in EDGE_CASE_TEXTS
    }
    assert docs.select(tokenizer.decode(F.lit(None))).first()[0] == ""


def test_round_trip_report_matches_sentencepiece(spark, library, small_data):
    expected = {}
    for row in read_parquet_rows(small_data):
        ids = library.encode(row["text"] or "", add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        expected[
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        ] = 1
    assert collect_row_counts(jobs.token_round_trips(spark, small_data)) == expected
