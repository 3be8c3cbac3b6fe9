"""Scores the quality of documents from random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector. A word's own
vector is the sum of those of its neighbours in the training texts, so words
used alike come out alike, in one pass and without a matrix of word pairs. A
document is the average of its words' vectors. A two-layer network in numpy
turns that into a probability, which a temperature calibrates.

Marks and capitals are part of the words: "The", "THE" and "!!" differ. They
tell shouting, symbol noise and word lists from prose, and so do words that
repeat at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.common import fold, held, run_folder, staged, unused
from tablefeed.sources.tables import read_table

WORD_BITS = 14
DIMENSIONS = 64
NONZERO = 4
REACH = 2
SAMPLE_ROWS = 20_000
FIT_TASKS = 8
HIDDEN = 32
EPOCHS = 60
BATCH = 256
RATE = 0.003
ACCEPT = 0.7
KEEP = 0.5
PIECE_WORDS = 1 << 17

TOKENS = re.compile(rb"[a-zA-Z\x80-\xff]+|[0-9]+|[^a-zA-Z0-9\x80-\xff\s]+|\n")
# One row per hashed word, and two for words that repeat one just before them.
ROWS = (1 << WORD_BITS) + 2


def word_rows(text: str | None) -> np.ndarray:
    """The row of every word, number, run of marks and line end of a text.

    A word equal to the one before it, or to the one before that, gets a row
    that stands for the repetition.
    """
    found = TOKENS.findall(text.encode("utf-8", "replace")) if text else []
    rows = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % (ROWS - 2)
    again = rows.copy()
    for shift in (2, 1):
        again[shift:][rows[shift:] == rows[:-shift]] = ROWS - shift
    return again


def index_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the places and signs of its random vector's few nonzero entries."""
    rng = np.random.default_rng(seed)
    shape = (ROWS, NONZERO)
    return rng.integers(0, DIMENSIONS, shape), rng.choice([-1.0, 1.0], shape)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: for every word row, the sum of its neighbours' random vectors."""
    held(("quality",), dict)
    places, signs = index_vectors()
    sums = np.zeros(ROWS * DIMENSIONS)
    for batch in batches:
        for text in batch.column(0):
            rows = word_rows(text.as_py())
            for low in range(0, len(rows), PIECE_WORDS):
                piece = rows[low : low + PIECE_WORDS + REACH]
                for shift in range(1, REACH + 1):
                    for word, near in ((piece[:-shift], piece[shift:]), (piece[shift:], piece[:-shift])):
                        np.add.at(sums, (word[:, None] * DIMENSIONS + places[near]).ravel(), signs[near].ravel())
    yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["sums"])


def pooled(vectors: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """The average word vector of each text; zero for texts without words."""
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    for place, text in enumerate(texts):
        rows = word_rows(text)
        for low in range(0, len(rows), PIECE_WORDS):
            result[place] += vectors[rows[low : low + PIECE_WORDS]].sum(axis=0)
        result[place] /= max(len(rows), 1)
    return result


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good."""
        inputs = (pooled(self.vectors, texts) - self.centre) / self.spread
        return _sigmoid(_forward(self.layers, inputs)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(layers: list[np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _train(inputs: np.ndarray, truth: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Fit the two layers with Adam on the cross-entropy."""
    layers = [
        rng.normal(0, np.sqrt(2 / DIMENSIONS), (DIMENSIONS, HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN),
        np.zeros(1),
    ]
    mean, square, steps = [0 * x for x in layers], [0 * x for x in layers], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(truth))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            hidden, out = _forward(layers, inputs[batch])
            error = (_sigmoid(out) - truth[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [inputs[batch].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            steps += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                corrected = np.sqrt(square[i] / (1 - 0.999**steps)) + 1e-8
                layers[i] = layers[i] - RATE * mean[i] / (1 - 0.9**steps) / corrected
    return layers


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> QualityModel:
    """Train on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, good``) marks 0 or 1.

    Documents with conflicting labels are left out. At most ``sample_rows``
    labelled documents are used, chosen by a hash of their id; this bounds what
    is sent to every executor. Their whole texts are read. One in five is held
    back to set the temperature. With labels of one kind only, the score is constant.
    """
    spark = docs.sparkSession
    marks = labels.where("good is not null and doc_id is not null").groupBy(F.col("doc_id").alias("marked"))
    marks = marks.agg(F.min("good").alias("good"), F.max("good").alias("other")).where("good = other")
    chosen = marks.select("marked", "good").orderBy(F.xxhash64("marked"), "marked").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("marked"))
    # An id may repeat in docs; one of its texts is enough.
    rows = rows.groupBy("marked").agg(F.min("good").alias("good"), F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = staged(rows.select("text", "good").repartition(FIT_TASKS, F.xxhash64("text")), run_folder(spark, "quality"), "sample")

    parts = rows.select("text").coalesce(FIT_TASKS).mapInArrow(_context_sums, "sums binary")
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    for part in parts.toLocalIterator():  # one task's sums at a time keep the driver small
        vectors += np.frombuffer(part[0], np.float32).reshape(vectors.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)

    shared = spark.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pooled(shared.value, batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.tolist(), pa.list_(pa.float32())), batch.column(1).cast(pa.float64())], ["found", "good"]
            )

    examples = rows.mapInArrow(features, "found array<float>, good double").toArrow()
    truth = examples["good"].to_numpy()
    if not len(truth):
        inputs = np.zeros((0, DIMENSIONS))
    else:
        inputs = np.stack([row.values.to_numpy() for row in examples["found"]]).astype(float)
    # The order of collected rows can change between runs; the training must not.
    order = np.lexsort([*inputs.T, truth])
    inputs, truth = inputs[order], truth[order]
    centre = inputs.mean(axis=0) if len(truth) else np.zeros(DIMENSIONS)
    spread = inputs.std(axis=0) + 1e-6 if len(truth) else np.ones(DIMENSIONS)
    inputs = (inputs - centre) / spread

    rng = np.random.default_rng(seed)
    held, train = np.split(rng.permutation(len(truth)), [len(truth) // 5])
    layers = _train(inputs[train], truth[train], rng)
    out = _forward(layers, inputs[held])[1] if len(held) else np.zeros(0)

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(out / temperature), 1e-9, 1 - 1e-9)
        return -float(np.mean(truth[held] * np.log(p) + (1 - truth[held]) * np.log(1 - p)))

    temperature = min(np.geomspace(0.25, 20, 100), key=loss) if len(held) else 1.0
    return QualityModel(vectors, centre.astype(np.float32), spread.astype(np.float32), layers, float(temperature))


def quality_score(spark: SparkSession, text: str, model: QualityModel) -> Column:
    """The probability that a text is good; null and empty texts score like one of unknown words only."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held(("quality",), dict)
        for texts in batches:
            yield pa.array(shared.value.scores(texts.to_pylist()).astype(float), pa.float64())

    return F.arrow_udf(score, "double")(text)


def _documents_with_score(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Add the score; documents whose id falls in the third of four folds never train the model."""
    training = labels.where(~F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)))
    model = fit(docs, training.select("doc_id", F.col("quality").alias("good")))
    return docs.withColumn(name, quality_score(docs.sparkSession, "text", model))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents`` by what ``labels`` marks as good; a quarter never trains the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = _documents_with_score(docs, read_table(spark, folder, "labels"), "score")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, accept: float = KEEP) -> DataFrame:
    """Drop documents that score below ``accept``, and those without any word; columns stay as they are."""
    score = unused(docs, "score")[0]
    scored = _documents_with_score(docs, labels, score)
    return scored.where((F.col(score) >= accept) & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))).select(*docs.columns)
