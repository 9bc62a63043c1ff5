"""Train, save and load the quality model, and use it to score or filter documents. Text is never shuffled."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.quality.network import Network, calibrate_temperature, fit_network
from tillwatch.llm.quality.word_vectors import (
    FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)
from tillwatch.llm.tables import select_id_and_text
from tillwatch.llm.words import make_text_udf

# Maximum number of labelled documents used to fit the network, sampled by a hash of their ids.
MAX_EXAMPLES = 30_000

# One in N examples is held out for temperature calibration. Splitting by text hash keeps duplicates in the same split.
_CALIBRATION_MODULUS = 6

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network. About 13 MB regardless of corpus size."""

    word_vectors: np.ndarray
    network: Network

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the text is high quality. Null text is scored as an empty string."""
        broadcast_vectors = spark.sparkContext.broadcast(self.word_vectors)
        network = self.network
        score_udf = make_text_udf(
            lambda texts: pa.array(
                network.probabilities(pool_word_vectors(texts, broadcast_vectors.value))
            ),
            "double",
        )
        return score_udf(text.cast("string"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table to a new directory."""
        arrays = {"word_vectors": self.word_vectors, **self.network._asdict()}
        columns = {
            "name": list(arrays),
            "shape": pa.array(
                [np.shape(array) for array in arrays.values()], pa.list_(pa.int64())
            ),
            "values": [np.ravel(array).astype(np.float64) for array in arrays.values()],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        table = spark.read.parquet(path).select("name", "shape", "values").toArrow()
        arrays = {
            name.as_py(): values.values.to_numpy().reshape(shape.as_py())
            for name, shape, values in zip(*table.columns)
        }
        return cls(arrays.pop("word_vectors").astype(np.float32), Network(**arrays))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all documents, then fit the network to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Features come from the text only. Labels that are null, out of range, conflicting or without a matching
    document are ignored, and examples are deduplicated by id. Unless both classes are present, every text is
    scored with the smoothed positive rate, which is 0.5 when there are no examples.
    """
    docs = select_id_and_text(docs)
    vectors = learn_word_vectors(docs, seed)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    features_udf = make_text_udf(
        lambda texts: pa.array(
            map(
                bytes,
                pool_word_vectors(texts, broadcast_vectors.value).astype(np.float32),
            )
        ),
        "binary",
    )

    labelled = docs.join(
        F.broadcast(_sample_labels(docs, labels, max_examples, seed)), "doc_id"
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    featurized = labelled.select(
        "doc_id",
        "quality",
        is_holdout.alias("calibrates"),
        features_udf("text").alias("features"),
    )
    examples = featurized.groupBy("doc_id").agg(
        F.min(F.struct("features", "quality", "calibrates")).alias("first")
    )
    examples = examples.select("doc_id", "first.*").toArrow().sort_by("doc_id")

    features = (
        np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
        .reshape(-1, FEATURES)
        .astype(float)
    )
    quality = examples["quality"].to_numpy()
    holdout_mask = examples["calibrates"].to_numpy()
    network = fit_network(features[~holdout_mask], quality[~holdout_mask], seed)
    return QualityModel(
        vectors,
        calibrate_temperature(network, features[holdout_mask], quality[holdout_mask]),
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    consistent_labels = valid_by_doc.agg(F.avg("quality").alias("quality")).filter(
        F.col("quality").isin(0, 1)
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return matched_labels.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(max_examples)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for each input row.

    Null and empty texts are scored as having no words, and long texts are not truncated. Identical texts get the
    same score; duplicate rows and null ids are kept. Other columns are ignored, and empty input returns no rows.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts as high quality, with all columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) >= threshold)
