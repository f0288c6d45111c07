"""A classifier of text quality: logistic regression on hashed word n-grams.

Features are the hashed one- and two-word n-grams of a text, where runs of
punctuation count as words, and how often its three-word n-grams repeat.  A
feature weighs the root of its share, so that long and short texts are alike.
Training takes one labelled text after the other and updates the weights by
follow-the-regularised-leader with a learning rate for each feature; a score is
a sparse dot product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import words
from tillscope.llm.tables import read, small_side, without, written

#: Features; the first ones are kept for the constant and for repeats.
FEATURES = 1 << 18
RESERVED = 16
#: Labelled texts that a model is fitted on at most, drawn by a hash of their id.
TRAINING_ROWS = 20_000


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, feature numbers and values of each text; an empty one has the constant only."""
    for block in words.blocks(texts, words.WITH_PUNCTUATION):
        one, two, three = (words.ngrams(block.hashes, n) for n in (1, 2, 3))
        for i, (start, end) in enumerate(zip(block.edges[:-1], block.edges[1:])):
            grams = np.concatenate([one[start:end], two[start : max(start, end - 1)]])
            numbers, counts = np.unique(grams % np.uint64(FEATURES - RESERVED), return_counts=True)
            _, times = np.unique(three[start : max(start, end - 2)], return_counts=True)
            often = np.minimum(np.log2(times).astype(np.int64), RESERVED - 2)
            share = np.bincount(often, weights=times, minlength=RESERVED - 1) / max(1, times.sum())
            repeats = np.flatnonzero(share)
            yield (
                block.first + i,
                np.concatenate([[0], repeats + 1, numbers.astype(np.int64) + RESERVED]).astype(np.int32),
                np.sqrt(np.concatenate([[1.0], share[repeats], counts / max(1, len(grams))])).astype(np.float32),
            )


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = sorted(features(batch.column("text")), key=lambda x: x[0])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("label"),
                pa.array([x[1].tobytes() for x in found], pa.binary()),
                pa.array([x[2].tobytes() for x in found], pa.binary()),
            ],
            ["doc_id", "label", "numbers", "shares"],
        )


def ftrl_weights(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    rate: float = 0.5,
    smooth: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    epochs: int = 4,
) -> np.ndarray:
    """Weights from (label, feature numbers, values), in an order shuffled by a fixed seed."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at) -> np.ndarray:
        slack = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * slack / ((smooth + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, at, value = rows[i]
            w = weights(at)
            gradient = (_probability(w @ value) - label) * value
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / rate * w
            n[at] = squared
    return weights(slice(None)).astype(np.float32)


def _probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for i, label, numbers, shares in zip(*(x.to_pylist() for x in batch.columns)):
            rows.append((i, label, np.frombuffer(numbers, np.int32), np.frombuffer(shares, np.float32)))
    rows.sort(key=lambda x: (x[0], x[1]))
    weights = ftrl_weights([x[1:] for x in rows])
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from (doc_id, label) rows with label 0 or 1 and the texts in ``docs``.

    At most about ``max_rows`` labels are used, drawn by a hash of doc_id; a
    repeated or contradictory label counts once, as its largest, and so does the
    text of a repeated doc_id.  Null ids and labels are ignored; without any label
    all weights are zero.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    labels = written(labels, "labels")
    share = min(1.0, max_rows / max(1, labels.count()))
    drawn = labels.where(F.abs(F.xxhash64("doc_id") % 1_000_000) < math.ceil(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(small_side(drawn, max_rows), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int"
    rows = texts.withColumn("label", F.col("label").cast("int")).mapInArrow(_as_rows, f"{kinds}, numbers binary, shares binary")
    weights = rows.repartition(1).mapInArrow(_fit, "weights binary").first()
    return np.frombuffer(weights[0], np.float32) if weights else np.zeros(FEATURES, np.float32)


def scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every document's probability of label 1: (doc_id, score)."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch))
            for row, numbers, shares in features(batch.column("text")):
                found[row] = _probability(sent.value[numbers] @ shares)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


#: Rows kept out of training, so that scores on them show the model's accuracy.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"


def _fitted(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    known = labels.where(f"not ({HELD_OUT})").select("doc_id", F.col("quality").alias("label"))
    return fit(docs, known)


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model fitted on labels (doc_id, quality) finds poor.

    All rows with the doc_id of a poor one go.  A row without a doc_id stays.
    """
    return without(docs, scores(docs, _fitted(docs, labels)).where("score < 0.5").select("doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out third."""
    docs = read(spark, data_dir, "documents")
    scored = scores(docs, _fitted(docs, read(spark, data_dir, "labels")))
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
