"""Tell a text's language by the average of hashed subword embeddings under a softmax.

The model is small and linear: every run of two, three and four bytes of a text has an embedding in a
hashed table, and a softmax reads their average. It is trained by stochastic gradient descent in numpy
on a bounded sample of labelled texts. A part of that sample sets a temperature, so that a score is
the chance of being right; texts below one half are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from wattpanel.llm.memory import released
from wattpanel.llm.words import slices, text_bytes

BUCKETS = 1 << 15
_SIZES = (2, 3, 4)
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """`weights` is each subword's share in each language's logit; `scale` is one over the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    scale: float
    least_score: float


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of every run of `size` bytes."""
    code = np.full(max(0, len(data) - size + 1), size, np.uint32)
    for k in range(size):
        code = code * np.uint32(257) + data[k : k + len(code)]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def _sampled_subwords(batches, count: int):
    """`count` subwords of each text, spread evenly over all of it."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            found = np.concatenate([_subwords(_FOLD[data[a:b]], k) for k in _SIZES])
            found = found if len(found) else np.zeros(1, np.uint32)
            rows.append(found[np.linspace(0, len(found) - 1, count).astype(np.int64)].astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["subwords", "lang"])


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    rows_per_language: int = 1500, subwords: int = 384, width: int = 16, epochs: int = 6, rate: float = 4.0,
) -> LanguageModel:
    """Fit on about `rows_per_language` distinct texts of each label, chosen by a hash of the text, and
    `subwords` places spread over each whole text. Rows without text or label are left out."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = rows.select("hash", "lang").distinct().groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.5)
    share = F.create_map(*(F.lit(v) for r in counts for v in (r["lang"], min(1.0, rows_per_language / r["count"]))))
    chosen = rows.where(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    chosen = chosen.groupBy("hash", "lang").agg(F.first("text").alias("text")).select("text", "lang")
    sample = chosen.mapInArrow(released(lambda b: _sampled_subwords(b, subwords)), "subwords binary, lang string").collect()
    sample.sort(key=lambda r: (bytes(r["subwords"]), r["lang"]))
    rng = np.random.default_rng(0)
    sample = [sample[k] for k in rng.permutation(len(sample))]
    languages = sorted({r["lang"] for r in sample})
    x = np.array([np.frombuffer(r["subwords"], np.uint16) for r in sample], np.int64)
    y = np.array([languages.index(r["lang"]) for r in sample])
    held = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    table = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    head, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows_at in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            mean = table[x[rows_at]].mean(1)
            wrong = _softmax(mean @ head + bias)
            wrong[np.arange(len(rows_at)), y[rows_at]] -= 1
            wrong /= len(rows_at)
            pull = (wrong @ head.T) * (step / subwords * 8)
            head -= step * mean.T @ wrong
            bias -= 0.1 * step * wrong.sum(0)
            np.subtract.at(table, x[rows_at].ravel(), np.repeat(pull, subwords, 0))
    weights = table @ head
    check = held if held.any() else ~held
    logits = weights[x[check]].mean(1) + bias
    scales = 2.0 ** np.arange(-3, 8, 0.5)
    loss = [-np.log(_softmax(logits * s)[np.arange(check.sum()), y[check]] + 1e-9).mean() for s in scales]
    return LanguageModel(languages, weights, bias, float(scales[int(np.argmin(loss))]), 0.5)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's chance of each language, over all its subwords."""
    data = _FOLD[data]
    total, count = np.zeros((len(offsets) - 1, len(model.languages))), np.zeros(len(offsets) - 1)
    for size in _SIZES:
        found = _subwords(data, size)
        first = np.minimum(offsets[:-1], len(found))
        last = np.maximum(first, np.minimum(offsets[1:] - size + 1, len(found)))
        count += last - first
        for k in range(len(model.languages)):
            run = np.concatenate([[0.0], np.cumsum(model.weights[:, k][found], dtype=np.float64)])
            total[:, k] += run[last] - run[first]
    return _softmax((total / np.maximum(count, 1)[:, None] + model.bias) * model.scale)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `accepted`, from each whole text alone.

    A null text or one without a letter is `und` with score 0 and isn't accepted, nor is a text whose
    score is under the model's least. Input columns with these names are replaced."""
    docs = docs.drop("lang_pred", "score", "accepted")
    names = docs.columns

    def predict(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(names.index(text_col)))
            parts = [_scores(model, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
            chance = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
            letters = np.asarray(batch.column(len(names)).to_numpy(zero_copy_only=False), bool)
            score = np.where(letters, chance.max(1, initial=0), 0.0)
            lang = np.where(letters, np.array(model.languages, object)[chance.argmax(1)], UNKNOWN) if len(chance) else []
            accepted = letters & (score >= model.least_score)
            new = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(names)] + new, [*names, "lang_pred", "score", "accepted"])

    letters = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)).alias("_letters")
    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    return docs.select(*docs.columns, letters).mapInArrow(released(predict), StructType([*docs.schema.fields, *new]))
