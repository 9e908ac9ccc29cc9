import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import jobs
from riskframe.llm.byte_network import ByteNetwork
from riskframe.llm.quality import QualityModel, QualityTrainingConfig
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    table,
)

TINY_NETWORK = ByteNetwork(embedding=3, width=3, filters=4, stride=5, hidden=3)
SHORT_TRAINING_CONFIG = QualityTrainingConfig(steps=40)
LABEL_SCHEMA = "doc_id long, quality int"


def make_float64_weights():
    return {
        name: values.astype(float)
        for name, values in TINY_NETWORK.initial_weights(
            np.random.default_rng(1)
        ).items()
    }


def test_gradients_match_finite_differences():
    texts = pa.array(["some longer text, é", "", "ab", "aaaaaaaaaaaaaaaaa", None])
    labels = np.array([1, 0, 1, 0, 1])
    weights = make_float64_weights()
    rng = np.random.default_rng(2)

    def compute_loss(weight_overrides):
        probabilities = TINY_NETWORK.probabilities(weights | weight_overrides, texts)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    for name, gradient in TINY_NETWORK.gradients(weights, texts, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-14
        ), name


@pytest.mark.parametrize("size", [7, 8, 12, 13, 3000])
def test_chunks_cover_every_convolution_window(size):
    text_bytes = np.random.default_rng(size).integers(0, 128, size, np.uint8)
    weights = make_float64_weights()
    windows = np.array(
        [
            weights["embedding"][text_bytes[start : start + 3]].ravel()
            for start in range(size - 2)
        ]
    )
    max_pooled = TINY_NETWORK.features(
        weights, pa.array(["before", text_bytes.tobytes().decode(), "after"])
    )[1, TINY_NETWORK.filters :]
    assert max_pooled == pytest.approx((windows @ weights["filters"].T).max(axis=0))


def test_fit_ignores_invalid_labels_and_row_order_and_score_uses_full_text(
    spark, tmp_path
):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40)
            + ("" if doc_id % 2 else "$$$ ### " * (10 + doc_id)),
        )
        for doc_id in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    model = QualityModel.fit(
        table(spark, rows), table(spark, labels, LABEL_SCHEMA), SHORT_TRAINING_CONFIG
    )
    dirty_labels_df = table(
        spark,
        [*labels[::-1], *labels, (None, 1), (3, None), (4, 7), (999, 0)],
        LABEL_SCHEMA,
    )
    QualityModel.fit(
        table(spark, [(None, "x"), *rows[::-1], *rows]),
        dirty_labels_df,
        SHORT_TRAINING_CONFIG,
    ).save(spark, str(tmp_path))
    reloaded_model = QualityModel.load(spark, str(tmp_path))
    assert all(
        np.array_equal(values, reloaded_model.weights[name])
        for name, values in model.weights.items()
    )

    docs = table(
        spark,
        [
            (1, generate_text(77, 3000)),
            (2, generate_text(77, 3000) + "$$$ ### " * 50_000),
        ],
    )
    assert collect_row_counts(model.keep_good(docs), "doc_id") == {(1,): 1}
    scored_df = table(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "score", model.score(F.col("text"))
    )
    scores = dict(list(collect_row_counts(scored_df, "text", "score")))
    assert all(0 <= score <= 1 for score in scores.values()) and scores[
        None
    ] == pytest.approx(scores[""])


def test_score_is_one_half_when_all_training_texts_exceed_max_bytes(spark):
    docs = table(spark, [(1, "too long for the sample")])
    model = QualityModel.fit(
        docs, table(spark, [(1, 1)], LABEL_SCHEMA), QualityTrainingConfig(max_bytes=5)
    )
    assert docs.select(model.score(F.col("text"))).first()[0] == 0.5


def test_held_out_accuracy_on_both_classes(spark, large_data):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(large_data, "labels")
    }
    rows = jobs.quality_scores(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.97
