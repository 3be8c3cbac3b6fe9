"""Language identification from averaged hashed subword embeddings.

A text's letters are read as byte n-grams that stay within a word. Each n-gram
hashes to an embedding; their average goes through one linear softmax layer.
Both are trained by stochastic gradient descent in numpy. As the layer is
linear, a trained model reduces to one small table of scores per n-gram bucket,
so classifying a text is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.common import fold, run_folder, staged
from tablefeed.sources.tables import read_table

UNDETERMINED = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 6
BATCH = 32
RATE = 0.05
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_ROWS = 384_000
TARGET_PRECISION = 0.99
BLOCK = 1 << 20

# ASCII letters and bytes of other characters are kept, all else separates words.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters_of(text: str | None) -> bytes:
    """The lower-cased words of a text between single spaces; a lone space if it has no letter."""
    if not text or not (text.isalpha() or any(map(str.isalpha, text))):
        return b" "
    return b" %b " % b" ".join(text.lower().encode("utf-8", "replace").translate(LETTER_BYTES).split())


def buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length, the bucket at every position; 0 where the n-gram would cross a space.

    ``data`` ends with three bytes of padding.
    """
    a, b, c, d = (data[i : len(data) - 3 + i].astype(np.uint32) for i in range(4))
    three = a | b << 8 | c << 16
    four = three | d << 24
    inner = b != 32
    shift = 32 - BUCKET_BITS
    found = []
    for code, seed, whole in ((three, 2654435761, inner), (four, 2246822519, inner & (c != 32))):
        code = code * np.uint32(seed)
        code = (code ^ code >> 15) * np.uint32(2654435769) >> shift
        found.append(np.where(whole, np.maximum(code, 1), 0))
    return found


@dataclass
class LanguageModel:
    """``table`` has a row of class scores and a count of 1 per bucket; bucket 0 is all zero."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Class probabilities of texts prepared by ``letters_of``."""
        starts = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts) + b"   ", np.uint8)
        sums = np.zeros((len(texts), self.table.shape[1]))
        for low in range(0, starts[-1], BLOCK):
            high = min(low + BLOCK, starts[-1])
            first = np.searchsorted(starts, low, "right") - 1
            last = np.searchsorted(starts, high, "left")
            cuts = np.maximum(starts[first:last] - low, 0)
            for found in buckets(data[low : high + 3]):
                sums[first:last] += np.add.reduceat(self.table[found], cuts, axis=0)
        scores = sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias
        return softmax(scores / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def best_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature under which held-back rows are most likely."""
    choices = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(truth))
    losses = [-np.log(softmax(scores / t)[rows, truth] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))]) if len(truth) else 1.0


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text, and one of its lines, as distinct buckets with their counts."""
    for batch in batches:
        rows = []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            lines = [line for line in text.splitlines() if line.strip()]
            for piece in {text, *lines[len(lines) // 2 :][:1]}:
                data = np.frombuffer(letters_of(piece) + b"   ", np.uint8)
                found, counts = np.unique(np.concatenate(buckets(data)), return_counts=True)
                rows.append((lang, found[found > 0].astype(np.int32), counts[found > 0].astype(np.int32)))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        types = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "found", "counts"])


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> LanguageModel:
    """Train on the rows of ``docs`` (``lang, text``) whose language is known.

    At most about ``per_language`` different texts of each language are used,
    chosen by a hash of the text, so frequent languages don't drown rare ones.
    With very many languages each gets fewer, about ``sample_rows`` in all, but
    one at least. Whole texts are read; a text reaches the driver as at most
    ``2 ** BUCKET_BITS`` counts. One example in five is held back to set the
    temperature and the threshold.
    """
    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30))
    totals = rows.groupBy(F.col("lang").alias("known")).agg(F.count("*").alias("rows"), F.min("draw").alias("first"))
    totals = staged(totals, run_folder(docs.sparkSession, "language"), "totals")
    share = min(per_language, sample_rows / max(totals.count(), 1))
    taken = (F.col("draw") * F.col("rows") < share) | (F.col("draw") == F.col("first"))
    chosen = rows.join(totals, F.col("lang") == F.col("known")).where(taken).select("lang", "text").distinct()
    schema = "lang string, found array<int>, counts array<int>"
    examples = staged(chosen.mapInArrow(_examples, schema), run_folder(docs.sparkSession, "language"), "examples").toArrow()
    if not len(examples):
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 1)), np.zeros(0), 1.0, 1.0)

    languages = sorted(set(examples["lang"].to_pylist()))
    truth = np.array([languages.index(lang) for lang in examples["lang"].to_pylist()])
    features = [(f.values.to_numpy(), c.values.to_numpy()) for f, c in zip(examples["found"], examples["counts"], strict=True)]
    order = np.random.default_rng(seed).permutation(len(truth))
    held, train = np.split(order, [len(order) // 5])

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    def averages(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The batch's averaged embeddings, and each bucket's row and weight in them."""
        found = np.concatenate([features[i][0] for i in batch])
        owner = np.repeat(np.arange(len(batch)), [len(features[i][0]) for i in batch])
        weight = np.concatenate([features[i][1] / max(features[i][1].sum(), 1) for i in batch]).astype(np.float32)
        pooled = np.zeros((len(batch), DIMENSIONS), np.float32)
        np.add.at(pooled, owner, embeddings[found] * weight[:, None])
        return pooled, found, owner, weight

    for epoch in range(EPOCHS):
        rng.shuffle(train)
        step = RATE * (1 - epoch / EPOCHS)
        for at in range(0, len(train), BATCH):
            batch = train[at : at + BATCH]
            pooled, found, owner, weight = averages(batch)
            error = softmax(pooled @ layer + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            back = (error @ layer.T)[owner] * weight[:, None]
            layer -= step * 10 * (pooled.T @ error) / len(batch)
            bias -= step * error.mean(axis=0)
            # Averages spread a text's gradient over many buckets, hence the larger step.
            np.subtract.at(embeddings, found, step * 100 * back)

    table = np.hstack([embeddings @ layer, np.ones((1 << BUCKET_BITS, 1), np.float32)])
    table[0] = 0
    if not len(held):
        held = train
    scores = np.vstack([averages(held[i : i + BATCH])[0] for i in range(0, len(held), BATCH)]) @ layer + bias
    temperature = best_temperature(scores, truth[held])
    sure = softmax(scores / temperature)
    right, top = sure.argmax(axis=1) == truth[held], sure.max(axis=1)
    falling = np.argsort(-top)
    precise = np.flatnonzero(np.cumsum(right[falling]) / np.arange(1, len(held) + 1) >= TARGET_PRECISION)
    threshold = float(top[falling[precise[-1]]]) if len(precise) else 1.0
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, threshold)


def predict_language(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """``lang_pred, score, reliable`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0. ``reliable``
    is false below the score at which the model reaches ``TARGET_PRECISION`` on
    rows held back from training; callers that would rather have no language
    than a wrong one reject those.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            letters = [letters_of(t.as_py()) for t in texts]
            known = np.array([len(t) > 1 and bool(model.languages) for t in letters], bool)
            best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
            if known.any():
                found = model.probabilities([t for t, k in zip(letters, known, strict=True) if k])
                best[known], score[known] = found.argmax(axis=1), found.max(axis=1)
            columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score >= model.threshold))]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "reliable"])

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double,reliable:boolean>")(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every text of ``documents``; a fifth of them never trains the model."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit(docs.where(~held_out).select("lang", "text"))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(spark, "text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
