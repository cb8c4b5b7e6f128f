"""Language identification: averaged subword embeddings with a linear softmax.

Subwords are two to four adjacent letters, word ends included, hashed into a fixed number
of buckets.  A text's vector is the mean of its subwords' embeddings.  Embeddings and
classifier are trained together by stochastic gradient descent on a bounded sample of
labelled documents, on excerpts spread over each.  A fifth of the sample is kept apart to
scale the scores, so that a score of 0.9 is right nine times in ten; texts below
``min_score`` are rejected.

Every text is classified whole.  Defined cases: a null text or one without any letter is
``und`` with score 0 and rejected; without labelled documents every text is; documents
with a null language teach nothing; repeated rows are classified alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.sources.tables import read_table

BUCKETS = 1 << 15
DIMENSIONS = 24
SUBWORDS = (2, 3, 4)
BLOCK = 1 << 18            # characters hashed at a time
EXCERPT, EXCERPTS = 160, 6  # subwords of a training excerpt; excerpts of a document at most
UNKNOWN = "und"

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter; built once in each worker."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _LETTERS[0]


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of the subwords of a text, block by block."""
    if not text:
        return
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(_letters()[codes], codes, 0)
    overlap = max(SUBWORDS) - 1
    for at in range(0, len(codes), BLOCK):
        part = np.concatenate([[0] if at == 0 else [], codes[at:at + BLOCK + overlap],
                               [0] if at + BLOCK >= len(codes) else []]).astype(np.uint32)
        letter = part > 0
        out = []
        h = part * np.uint32(0x9E3779B1)
        inner = np.ones(len(part), dtype=bool)
        for n in range(2, max(SUBWORDS) + 1):
            h = (h[:-1] ^ (h[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + part[n - 1:]
            inner = inner[:-1] & (letter[n - 2:-1] if n > 2 else True)  # no word end inside
            real = inner & (letter[:len(h)] | letter[1:len(h) + 1])
            if n in SUBWORDS:
                mixed = (h[real] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - 15)
                out.append(mixed.astype(np.int32))
        yield np.concatenate(out)


@dataclass
class LanguageModel:
    """``table``: each bucket's embedding times the classifier, scaled by the temperature."""
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        total, count = np.zeros(len(self.languages)), 0
        if self.languages:
            for buckets in subwords(text):
                total += self.table[buckets].sum(axis=0)
                count += len(buckets)
        if not count:
            return UNKNOWN, 0.0
        p = _softmax(total / count + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_model(excerpts: list[tuple[str, np.ndarray, bool]], epochs: int = 8, rate: float = 4.0,
              seed: int = 7) -> LanguageModel:
    """Train on ``(language, bucket numbers, kept apart)``; those kept apart set the temperature."""
    languages = sorted({language for language, _, _ in excerpts})
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS))
    weight, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    index = {language: i for i, language in enumerate(languages)}
    train = [(index[y], x) for y, x, apart in excerpts if not apart] or [(index[y], x) for y, x, _ in excerpts]
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for i in rng.permutation(len(train)):
            y, x = train[i]
            lr = rate * (1 - step / steps)
            step += 1
            mean = embed[x].mean(axis=0)
            error = _softmax(mean @ weight + bias)
            error[y] -= 1
            back = weight @ error
            weight -= 0.1 * lr * np.outer(mean, error)
            bias -= 0.01 * lr * error
            np.subtract.at(embed, x, lr / len(x) * back)
    table = embed @ weight
    apart = [(index[y], table[x].mean(axis=0) + bias) for y, x, a in excerpts if a]
    scale = 1.0
    if apart:
        y, logits = np.array([a for a, _ in apart]), np.array([b for _, b in apart])
        loss = lambda s: -np.log(_softmax(s * logits)[np.arange(len(y)), y] + 1e-12).mean()
        scale = min(np.geomspace(0.1, 10, 41), key=loss)
    return LanguageModel(languages, (table * scale).astype(np.float32), bias * scale)


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    per_language: int = 600, documents: int = 6000) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, ``documents`` in all.

    The sample is fixed by a hash of the id and takes languages in turn, rare ones whole.
    """
    labelled = docs.select(docs[id_col].alias("id"), docs[lang_col].alias("lang"),
                           docs[text_col].alias("text")).dropna(subset=["lang"])
    order = Window.partitionBy("lang").orderBy("draw")
    picked = labelled.select("lang", F.xxhash64("id", "text").alias("draw")).distinct() \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language) \
        .orderBy("rank", "draw").limit(documents)
    chosen = labelled.join(F.broadcast(picked.select("draw").distinct()), F.xxhash64("id", "text") == F.col("draw"))

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, draw, text in zip(*(c.to_pylist() for c in batch.columns)):
                buckets = np.concatenate([*subwords(text), np.empty(0, np.int32)]).astype(np.int32)
                mixed = np.random.default_rng(abs(draw)).permutation(buckets)
                for at in range(0, min(len(mixed), EXCERPT * EXCERPTS), EXCERPT):
                    rows.append((lang, draw % 5 == 0, mixed[at:at + EXCERPT].tobytes()))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.bool_()),
                                              pa.array(columns[2], pa.binary())], names=["lang", "apart", "buckets"])

    sample = chosen.select("lang", "draw", "text").mapInArrow(excerpts, "lang string, apart boolean, buckets binary")
    rows = sorted((r["lang"], bytes(r["buckets"]), r["apart"]) for r in sample.collect())
    return fit_model([(lang, np.frombuffer(x, np.int32), apart) for lang, x, apart in rows])


def language_of(text: Column, model: LanguageModel, spark: SparkSession, min_score: float = 0.4) -> Column:
    """A struct column: ``lang``, ``score`` and whether the text is ``accepted``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64()),
             pa.array([x != UNKNOWN and s >= min_score for x, s in found], pa.bool_())],
            names=["lang", "score", "accepted"])

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from its text, learning from three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2)) == 2)
    model = train_languages(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_of(docs["text"], model, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"))
