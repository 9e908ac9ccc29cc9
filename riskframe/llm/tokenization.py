"""SentencePiece encoding and decoding as column functions. No shuffle is required."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.arrays import list_offsets, slice_by_size, to_struct
from riskframe.llm.piece_codec import Decoder, Encoder
from riskframe.llm.piece_model import SentencePieceModel
from riskframe.llm.tasks import WorkerSingleton, make_text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

_IDS_PER_BLOCK = 1 << 20


class Tokenizer:
    """A BPE tokenizer whose output matches the sentencepiece library with sampling disabled.

    ``begin`` and ``end`` add the BOS and EOS ids to every text. A null text is encoded as an empty string, which
    yields no other ids, and a null list decodes to an empty string. An out-of-vocabulary id raises an error. Texts
    are never truncated. Decoding is lossless, except that the whitespace marker U+2581 decodes to a space.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: SentencePieceModel,
        begin: bool = False,
        end: bool = True,
    ):
        self.vocabulary_size = len(model.pieces)
        self._begin, self._end = begin, end
        self._encoder = WorkerSingleton(spark, partial(Encoder, model))
        self._decoder = WorkerSingleton(spark, partial(Decoder, model))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | None = None,
        begin: bool = False,
        end: bool = True,
    ) -> Tokenizer:
        """Load a model file from the client's filesystem. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls(spark, SentencePieceModel.parse(model_path.read_bytes()), begin, end)

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts. This is the equivalent of ``encode`` for use inside a task."""
        return self._encoder.get().encode(texts, self._begin, self._end)

    def encode(self, text: Column) -> Column:
        return make_text_udf(self.encode_block, "array<int>")(text.cast("string"))

    def decode(self, token_ids: Column) -> Column:
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(
                    np.diff(list_offsets(id_lists)), _IDS_PER_BLOCK
                ):
                    yield self._decoder.get().decode(id_lists[row_slice])

        return F.arrow_udf(decode, "string")(token_ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single pass, returning a struct of ``token_ids`` and the ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = self.encode_block(texts)
            return to_struct(
                token_ids=token_ids, decoded=self._decoder.get().decode(token_ids)
            )

        return make_text_udf(encode_and_decode, "token_ids array<int>, decoded string")(
            text.cast("string")
        )
