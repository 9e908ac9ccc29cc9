"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are then sent to the
executors, which score each text in full without a shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.llm.byte_network import ByteNetwork, Weights
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.tasks import make_text_udf
from riskframe.storage import Folder, create_small_dataframe

QUALITY_THRESHOLD = 0.7

_MODEL_FILE = "quality_model.json"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling and optimizer settings for training.

    The sample is selected by a seeded hash and holds at most ``max_rows`` untruncated texts, totalling at most
    ``max_bytes``.
    """

    max_rows: int = 4096
    max_bytes: int = 32 << 20
    steps: int = 256
    batch_size: int = 16
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    network: ByteNetwork
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: QualityTrainingConfig = QualityTrainingConfig(),
        network: ByteNetwork = ByteNetwork(),
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels``, joined by id. The result is independent of row order.

        Other labels and null ids are ignored, duplicate rows count once, and null text is treated as empty. With no
        training examples, every score is 0.5.
        """
        doc_id = F.col(quoted(id_column)).alias("id")
        label = F.col(quoted(label_column))
        texts = docs.select(doc_id, text_or_empty(text_column).alias("text"))
        valid_labels = labels.filter(label.isin(0, 1)).select(
            doc_id, label.cast("int").alias("label")
        )
        sample = _sample_training_data(texts, valid_labels, config)
        return cls(
            network,
            _train(
                network,
                sample["text"].combine_chunks(),
                sample["label"].to_numpy(),
                config,
            ),
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, based only on the row's full text. Null is scored as empty text."""
        score_udf = make_text_udf(
            lambda texts: pa.array(self.network.probabilities(self.weights, texts)),
            "double",
        )
        return score_udf(text.cast("string"))

    def keep_good(
        self,
        docs: DataFrame,
        threshold: float = QUALITY_THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows with a quality score of at least ``threshold``."""
        return docs.filter(self.score(F.col(quoted(text_column))) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        weights = {name: values.tolist() for name, values in self.weights.items()}
        Folder(spark, path).publish_text(
            _MODEL_FILE,
            json.dumps({"network": asdict(self.network), "weights": weights}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        payload = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        weights = {
            name: np.array(values, np.float32)
            for name, values in payload["weights"].items()
        }
        return cls(ByteNetwork(**payload["network"]), weights)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, config: QualityTrainingConfig
) -> pa.Table:
    """Select the sample by hash and size before fetching its texts, so that unsampled text is never shuffled."""
    texts = texts.withColumn("draw", F.xxhash64(F.lit(config.seed), "id", "text"))
    candidates = (
        texts.select("id", "draw", F.octet_length("text").alias("size"))
        .join(labels, "id")
        .drop("id")
        .distinct()
    )
    selected, remaining_bytes = [], config.max_bytes
    for row_hash, size, label in (
        candidates.orderBy("draw", "label").limit(config.max_rows).collect()
    ):
        if size <= remaining_bytes:
            selected.append((row_hash, label))
            remaining_bytes -= size
    selected_df = F.broadcast(
        create_small_dataframe(texts.sparkSession, selected, "draw long, label int")
    )
    sample = texts.join(selected_df, "draw").drop("id").distinct().toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")])


def _train(
    network: ByteNetwork,
    texts: pa.Array,
    labels: np.ndarray,
    config: QualityTrainingConfig,
) -> Weights:
    """Train with Adam on shuffled mini-batches, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(config.seed)
    weights = network.initial_weights(rng)
    if not len(texts):
        return weights | {"output": np.zeros_like(weights["output"])}
    weights["centre"] = network.features(weights, texts[: 16 * config.batch_size]).mean(
        axis=0
    )
    num_samples = config.steps * config.batch_size
    order = np.concatenate(
        [
            rng.permutation(len(texts))
            for _ in range(math.ceil(num_samples / len(texts)))
        ]
    )
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, batch_indices in enumerate(
        order[:num_samples].reshape(config.steps, -1), 1
    ):
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            weights, texts.take(batch_indices), labels[batch_indices]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
