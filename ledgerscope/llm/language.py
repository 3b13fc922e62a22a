"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax turns the average into a probability per language. The model is trained
by stochastic gradient descent on a bounded sample of labelled documents, then
its probabilities are calibrated on sample documents it has not seen, which
also sets the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.common import read_table, stored

UNKNOWN = "und"
BUCKETS = 1 << 16
GRAMS = (2, 3, 4)
DIMENSIONS = 16
#: Training sample: so many documents in all, shared evenly by all languages, at
#: most so many of one and always some, and the first characters of each.
#: Predictions always read whole texts.
SAMPLE_DOCS = 50_000
DOCS_PER_LANGUAGE = 1000
LEAST_DOCS = 10
SAMPLE_CHARS = 2000
EPOCHS = 6
LEARNING_RATE = 20.0
#: Lengths of the additional excerpts that teach the model short texts.
EXCERPTS = (300, 40)
#: Share of the correct calibration predictions that rejection may cost.
REJECTED_SHARE = 0.002


def grams(text: bytes) -> np.ndarray:
    """Buckets of all n-grams of a text, its ASCII letters in lower case."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    found, packed = [], data
    for n in range(2, max(GRAMS) + 1):
        packed = packed[:-1] | data[n - 1:] << np.uint32(8 * (n - 1)) if len(packed) > 1 else packed[:0]
        if n in GRAMS:
            found.append((packed + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(16))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """Languages, the weights of every n-gram bucket, an output layer and the rejection score.

    With few languages the embeddings are folded into the output layer, which
    gives the same logits: ``weights`` then has one column per language and
    ``output`` only scales them.
    """

    languages: list[str]
    weights: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    reject_below: float

    def probabilities(self, text: bytes) -> np.ndarray:
        total, count = np.zeros(self.weights.shape[1]), 0
        for at in range(0, len(text), 1 << 20):
            found = grams(text[at:at + (1 << 20)])
            total += np.bincount(found, minlength=BUCKETS) @ self.weights if len(found) > BUCKETS \
                else self.weights[found].sum(axis=0)
            count += len(found)
        return softmax(total / max(count, 1) @ self.output + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def training_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """A repeatable, bounded sample of labelled texts: (language, excerpt).

    The share of a language's texts to rank follows from how many different
    ones it has, so few reach the ranking however large the corpus. Copies of a
    text count once.
    """
    labelled = docs.where("lang is not null and text is not null and text != ''").select(
        "lang", F.xxhash64("text").alias("hash"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    common = stored(labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")), "languages")
    per_language = min(DOCS_PER_LANGUAGE, max(LEAST_DOCS, SAMPLE_DOCS // max(1, common.count())))
    near = (labelled.join(common, "lang").where(F.pmod("hash", F.lit(1 << 30)) * F.col("texts") < 4 * per_language * (1 << 30))
            .select("lang", "hash", "text").distinct())
    order = Window.partitionBy("lang").orderBy("hash", "text")
    rows = (near.withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= per_language).orderBy("n", "lang").collect())
    return [(r.lang, r.text) for r in rows]


def train(sample: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit embeddings and output layer, then calibrate on every fifth document of each language."""
    languages = sorted({lang for lang, _ in sample})
    number = {lang: n for n, lang in enumerate(languages)}
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.eye(1), np.zeros(1), 0.0)
    rng = np.random.default_rng(seed)
    examples, held = [], []
    seen = dict.fromkeys(languages, 0)
    for lang, text in sample:
        seen[lang] += 1
        for size in (SAMPLE_CHARS, *EXCERPTS):
            start = int(rng.integers(0, max(1, len(text) - size + 1)))
            found = grams(text[start:start + size].encode())
            (held if seen[lang] % 5 == 0 else examples).append((number[lang], *np.unique(found, return_counts=True)))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps = EPOCHS * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            rng.shuffle(examples)
        label, buckets, counts = examples[step % len(examples)]
        share = (counts / counts.sum())[:, None]
        rate = LEARNING_RATE * (1 - step / steps)
        average = (embeddings[buckets] * share).sum(axis=0)
        error = softmax(average @ output + bias)
        error[label] -= 1
        embeddings[buckets] -= rate * share * (output @ error)
        output -= 0.01 * rate * np.outer(average, error)
        bias -= 0.001 * rate * error
    if len(languages) <= DIMENSIONS:
        embeddings, output = embeddings @ output, np.eye(len(languages))
    return calibrated(LanguageModel(languages, embeddings, output, bias, 0.0), held)


def calibrated(model: LanguageModel, held: list[tuple]) -> LanguageModel:
    """Scale the logits so that scores match accuracies, and set the rejection score."""
    if not held:
        return model
    labels = np.array([label for label, _, _ in held])
    logits = np.array([(model.weights[b] * (c / c.sum())[:, None]).sum(axis=0) @ model.output + model.bias for _, b, c in held])

    def loss(scale: float) -> float:
        return -np.log(softmax(scale * logits)[np.arange(len(labels)), labels] + 1e-12).mean()

    scale = min(np.geomspace(0.05, 20, 61), key=loss)
    chances = softmax(scale * logits)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    limit = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return LanguageModel(model.languages, model.weights, scale * model.output, scale * model.bias, min(limit, 0.5))


def predicted(model: LanguageModel, text: Column) -> Column:
    """Struct of the predicted language, its score and whether it is rejected.

    A NULL text and one without a letter are ``und`` with score 0, and rejected.
    """

    def predict(texts: pa.Array) -> pa.Array:
        chances = np.array([model.probabilities(t or b"") for t in texts.cast(pa.binary()).to_pylist()])
        chances = chances.reshape(-1, len(model.languages))
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[k] for k in chances.argmax(axis=1)], pa.string()),
             pa.array(chances.max(axis=1, initial=0.0))], ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")(text)
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(known, found["lang"]).otherwise(UNKNOWN).alias("lang"),
                    F.when(known, found["score"]).otherwise(0.0).alias("score"),
                    (~known | (found["score"] < model.reject_below)).alias("rejected"))


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, learned from ``labelled``.

    ``labelled`` needs the columns text and lang; rows where either is NULL
    teach nothing. Without any labelled row every text is ``und``. Repeated rows
    are predicted alike; an empty table stays empty. Input columns named like an
    added one are replaced.
    """
    model = train(training_sample(labelled))
    added = {"lang_pred": "lang", "score": "score", "rejected": "rejected"}
    docs = docs.drop(*added)
    both = docs.select(F.struct(*docs.columns).alias("doc"), predicted(model, F.col("text")).alias("found"))
    return both.select("doc.*", *[F.col("found")[old].alias(new) for new, old in added.items()])


def held_out() -> Column:
    """The fifth of the documents that never teaches a model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
