"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text that the good dictionary shortens more is likely good.
A logistic fit turns the normalised difference of the two compressed sizes into a
probability; it also sees the size without a dictionary and the length, because
repetitive and very short texts compress alike under both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112_640
#: Labelled rows of each label that a fit reads at most: for the dictionaries and for the calibration.
DICTIONARY_ROWS, CALIBRATION_ROWS = 2_000, 6_000
THRESHOLD = 0.7


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()
    centre: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    share: float = 0.5

    def measure(self) -> Callable[[str | None], list[float]]:
        """A function from a whole text to the inputs of the calibration."""
        with_good, with_bad = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d)) if d else zstandard.ZstdCompressor(level=3)
            for d in (self.good, self.bad)
        )
        plain = zstandard.ZstdCompressor(level=3)

        def inputs(text: str | None) -> list[float]:
            data = (text or "").encode()
            good, bad, alone = (len(c.compress(data)) for c in (with_good, with_bad, plain))
            size = len(data) + 1
            return [(bad - good) / max(good, bad), good / size, bad / size, alone / size, float(np.log(size))]

        return inputs

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of inputs."""
        if not self.weights:
            return np.full(len(inputs), self.share)
        z = (inputs - np.array(self.centre)) / np.array(self.scale)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + z @ np.array(self.weights[1:]), -500, 500)))


def calibrate(inputs: np.ndarray, labels: np.ndarray, steps: int = 50) -> dict[str, tuple[float, ...]]:
    """Logistic regression by Newton's method with a slight ridge."""
    centre, scale = inputs.mean(0), inputs.std(0) + 1e-9
    rows = np.c_[np.ones(len(inputs)), (inputs - centre) / scale]
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
        curve = rows.T @ (rows * (p * (1 - p) + 1e-6)[:, None]) + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (labels - p) - 0.01 * weights)
    return {"weights": tuple(weights), "centre": tuple(centre), "scale": tuple(scale)}


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from labelled documents; `labels` has doc_id and quality (1 good, 0 bad, null unknown).

    At most `DICTIONARY_ROWS` and `CALIBRATION_ROWS` rows of each label are read, chosen by a
    hash of doc_id, and no row serves both purposes. Where one label is missing, every
    text gets the share of good labels as its score, or 0.5 without any label.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    order, most = [F.xxhash64("doc_id"), F.col("doc_id")], DICTIONARY_ROWS + CALIBRATION_ROWS
    # each task keeps its first rows of a label, so the labels are never sorted as a whole
    good, bad = (known.where(F.col("quality") == label).orderBy(*order).limit(most) for label in (1, 0))
    rows = good.union(bad).withColumn("place", F.row_number().over(Window.partitionBy("quality").orderBy(*order)))
    # few labels are shared out as many are: one in four goes to the dictionaries
    share = DICTIONARY_ROWS / (DICTIONARY_ROWS + CALIBRATION_ROWS)
    rows = rows.withColumn("teaches", F.floor(F.col("place") * share) > F.floor((F.col("place") - 1) * share))
    chosen = documents.select("doc_id", "text").join(F.broadcast(rows), "doc_id")  # bounded by the two limits

    texts = {0: [], 1: []}
    for r in chosen.where("teaches").select("quality", "text").toLocalIterator():
        texts[r.quality].append((r.text or "").encode())
    model = QualityModel(build_dictionary(texts[1]), build_dictionary(texts[0]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inputs = model.measure()
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "inputs": [inputs(text) for text in batch["text"]]})

    measured = chosen.where("not teaches").select("quality", "text").mapInPandas(measure, "quality int, inputs array<double>")
    found = measured.toPandas()
    if found["quality"].nunique() < 2:
        return QualityModel(b"", b"", share=float(found["quality"].mean()) if len(found) else 0.5)
    fitted = calibrate(np.stack(found["inputs"]), found["quality"].to_numpy(float))
    return QualityModel(model.good, model.bad, **fitted)


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """`documents` with score (0 to 1, higher is better) and predicted (1 from `threshold` on).

    Only the whole text counts; a null text scores like an empty one. Columns named score or
    predicted are replaced, all others stay.
    """
    schema = documents.drop("score", "predicted").schema.add("score", "double").add("predicted", "integer")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = model.measure()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = model.scores(np.array([inputs(text) for text in texts]).reshape(-1, 5))
            added = {"score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype("int32"))}
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])

    return documents.drop("score", "predicted").mapInArrow(score, schema)
