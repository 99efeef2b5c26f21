"""Document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from attrition.llm.batches import (
    to_binary_array,
    flatten_bytes,
    broadcast_model,
    with_arrow_columns,
)
from attrition.llm.network import Network, fit_temperature
from attrition.llm.random_indexing import RandomIndexing, WordVectors
from attrition.llm.rows import unique_column_name
from attrition.operators.records import sample_by_hash
from attrition.runtime import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model that scores documents using only their text."""

    vectors: WordVectors
    network: Network

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add `output_col` with the probability that `text` is high quality, replacing any existing column of that name.

        Every word of the text is used. Null, empty and blank texts score 0, since they have no training
        value. Identical texts get identical scores, and all rows and other columns are preserved.
        """
        model = broadcast_model(documents.sparkSession, self)
        return with_arrow_columns(
            documents,
            "text",
            f"{output_col} DOUBLE",
            lambda texts: [model.value.probabilities(texts)],
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least `threshold`, leaving their columns unchanged."""
        score_col = unique_column_name(documents, "score")
        return (
            self.score(documents, score_col)
            .filter(col(score_col) >= threshold)
            .drop(score_col)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = self.vectors.pool(texts)
        return (
            self.network.probabilities(features)[:, 1] * features.any(axis=1)
        ).round(12)


@dataclass(frozen=True)
class QualityClassifier:
    """Trains word vectors on all documents, and the network on at most `max_examples` labelled ones.

    The final network is trained on all sampled examples. Its temperature is calibrated by
    cross-validation with `folds` folds.
    """

    indexing: RandomIndexing = RandomIndexing()
    max_examples: int = 50_000
    folds: int = 4
    hidden_units: int = 32
    steps: int = 2000
    penalty: float = 1e-3
    seed: int = 42

    def fit(self, documents: DataFrame, labels: DataFrame) -> QualityModel:
        """Train a model from `labels`, which assigns a `quality` of 1 or 0 to some `doc_id`s.

        Other label values and labels with no matching document are ignored. Multiple labels for a
        document are resolved by majority vote, with ties going to 1. If there are no training
        examples, every text that contains words scores 1.
        """
        vectors = self.indexing.fit(documents)
        features, classes = self._examples(documents, labels, vectors)
        if not len(classes):
            logger.warning(
                "No document has a label to learn from, so none with words will be rejected"
            )
            return QualityModel(
                vectors, Network.constant(features.shape[1], [-np.inf, 0.0])
            )
        return QualityModel(vectors, self._calibrated_network(features, classes))

    def _calibrated_network(self, features: np.ndarray, classes: np.ndarray) -> Network:
        targets = np.eye(2)[classes]
        hyperparams = {
            "hidden_units": self.hidden_units,
            "steps": self.steps,
            "penalty": self.penalty,
            "seed": self.seed,
        }
        network = Network.fit(features, targets, **hyperparams)
        if len(classes) < self.folds:
            return network
        logits = np.empty_like(targets)
        fold_ids = np.argsort(np.argsort(classes, kind="stable")) % self.folds
        for held_out in (fold_ids == fold for fold in range(self.folds)):
            logits[held_out] = Network.fit(
                features[~held_out], targets[~held_out], **hyperparams
            ).logits(features[held_out])
        # Label smoothing keeps the temperature above zero even if no example is misclassified.
        smoothing = 1 / (len(classes) + 2)
        return replace(
            network,
            temperature=fit_temperature(
                logits, targets * (1 - 2 * smoothing) + smoothing
            ),
        )

    def _examples(
        self, documents: DataFrame, labels: DataFrame, vectors: WordVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        valid_labels_df = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
        majority_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.round(avg("quality")).cast("int").alias("quality")
        )
        matched_labels_df = majority_labels_df.join(
            documents.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels_df = sample_by_hash(
            materialize(matched_labels_df),
            self.max_examples,
            xxhash64("doc_id", lit(self.seed)),
        )

        broadcast_vectors = broadcast_model(documents.sparkSession, vectors)
        num_features = 2 * self.indexing.dimensions

        def extract_features(texts: pa.Array) -> list[pa.Array]:
            return [
                to_binary_array(
                    broadcast_vectors.value.pool(texts).ravel(),
                    num_features * np.arange(len(texts) + 1),
                )
            ]

        texts_df = documents.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        features_df = with_arrow_columns(
            texts_df, "text", "features BINARY", extract_features, keep_source=False
        )
        # Deduplicate to one example per `doc_id`.
        examples = features_df.groupBy("doc_id", "quality").agg(
            F.max("features").alias("features")
        )
        examples = examples.toArrow().sort_by("doc_id")
        feature_matrix = (
            flatten_bytes(examples["features"])[0]
            .view(np.float32)
            .reshape(-1, num_features)
        )
        has_words = feature_matrix.any(axis=1)
        return feature_matrix[has_words], examples["quality"].to_numpy()[has_words]
