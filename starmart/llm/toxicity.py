"""Toxic documents, learned from document labels and located by sentence.

This is multiple-instance learning: a label says that a document is toxic,
not which of its sentences is.  Each sentence gets a probability from a
logistic model over its words and word beginnings, and a noisy-or combines them: a
document is clean if none of its sentences is toxic.  A sentence counts only by how
far it exceeds one that says nothing either way, so a score does not grow with a
text's length.  Gradients of the document's likelihood flow back to its sentences,
and the trained model can point at the offending ones.

Training reads a bounded sample of labelled documents.  Word statistics are
counted by Spark, only words that tell the labels apart are kept, and the fit
itself sees just those.  Scoring maps over the whole corpus without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import store

# Labelled documents used to fit the model, at most; the lowest hashes of their ids are taken.
MAX_TRAINING_DOCUMENTS = 20_000

# Features kept, at most, and what makes one worth keeping: documents that hold it, and its
# chi-square statistic with one degree of freedom (10.8: one chance in a thousand).
MAX_FEATURES = 20_000
MIN_DOCUMENTS = 3
MIN_CHI_SQUARE = 10.8

# Texts whose features a task lists at once: a text has hundreds, each an object of its own.
COUNTED_TEXTS = 200

# Sentences less likely toxic than this count as neutral, so faint hints don't add up over a long text.
SUSPICIOUS = 0.1

# Documents with at least this score count as toxic.
THRESHOLD = 0.7

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"\w+")

# Letters of a word's beginning, a feature of its own: inflected forms share it.
STEM = 4


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each distinct feature in it."""

    bias: float
    weights: dict[str, float]


def sentences(text: str) -> list[str]:
    """The non-empty sentences of a text: they end with ``.``, ``!`` or ``?``, or with the line."""
    return [s for s in SENTENCE_END.split(text) if s.strip()]


def features(text: str) -> set[str]:
    """Distinct lower-case words and word beginnings (``lose~``) of a text."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] + "~" for w in words if len(w) >= STEM}


def feature_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row with ``feature`` and ``toxic`` for each feature of each ``text``, ``COUNTED_TEXTS`` at a time."""
    for frame in frames:
        for start in range(0, len(frame), COUNTED_TEXTS):
            part = frame.iloc[start : start + COUNTED_TEXTS]
            found = [features(t) for t in part["text"]]
            yield pd.DataFrame(
                {
                    "feature": [f for each in found for f in each],
                    "toxic": np.repeat(part["toxic"].to_numpy(), list(map(len, found))),
                }
            )


def telling_features(training: DataFrame) -> dict[str, float]:
    """Features of ``text`` whose share of documents differs between ``toxic`` 0 and 1.

    Each comes with half its log-odds ratio, since a word and its beginning
    speak together.  At most ``MAX_FEATURES`` come back, the most telling first.
    """

    totals = training.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    n, positive = float(totals[0]), float(totals[1] or 0)
    if not 0 < positive < n:
        return {}
    a, held = F.sum("toxic").cast("double"), F.count(F.lit(1)).cast("double")
    counts = training.mapInPandas(feature_rows, "feature string, toxic int").groupBy("feature").agg(
        a.alias("a"), held.alias("held")
    )
    gap = F.col("a") * n - F.col("held") * positive
    chi = gap * gap * n / (F.col("held") * (n - F.col("held")) * positive * (n - positive))
    kept = counts.where((F.col("held") >= MIN_DOCUMENTS) & (F.col("held") < n)).withColumn("chi", chi)
    best = kept.where(F.col("chi") >= MIN_CHI_SQUARE).orderBy(F.desc("chi"), "feature").limit(MAX_FEATURES)
    share = lambda held, total: (held + 0.5) / (total + 1)
    return {
        r["feature"]: float(np.log(share(r["a"], positive) / share(r["held"] - r["a"], n - positive))) / 2
        for r in best.collect()
    }


def softplus(z: np.ndarray | float) -> np.ndarray | float:
    """``-log(1 - p)`` for the probability ``p`` with log-odds ``z``."""
    return np.logaddexp(0, z)


def fit_noisy_or(
    sentence: np.ndarray, feature: np.ndarray, document: np.ndarray, labels: np.ndarray,
    prior: np.ndarray, steps: int = 300, penalty: float = 1e-4,
) -> tuple[float, np.ndarray]:
    """Bias and feature weights that maximise the likelihood of document labels, by Adam.

    Sentence ``sentence[i]`` holds ``feature[i]``; sentences without any are left
    out.  ``document`` has the document of each sentence and ``labels`` the label of each document.
    Weights start at ``prior`` and are held near it: within one toxic
    document a frequent insult would otherwise explain the rarer ones away.
    """
    theta = np.append(prior, -6.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        bias = theta[-1]
        z = bias + np.bincount(sentence, theta[feature], len(document))
        above = z > bias
        excess = np.where(above, softplus(z) - softplus(bias), 0)
        evidence = softplus(bias) + np.bincount(document, excess, len(labels))
        slope = (1 - labels / -np.expm1(-evidence)) / len(labels)
        by_sentence = np.where(above, slope[document] / (1 + np.exp(-z)), 0)
        neutral = slope @ (1 - np.bincount(document, above, len(labels))) / (1 + np.exp(-bias))
        by_feature = np.bincount(feature, by_sentence[sentence], len(prior))
        gradient = np.append(by_feature + penalty * (theta[:-1] - prior), by_sentence.sum() + neutral)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def train(labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> SentenceModel | None:
    """A sentence model from ``doc_id``, ``text`` and ``toxic`` (0 or 1), or None without both labels.

    Rows without a text or label are left out.  Of more than
    ``max_documents`` rows, those with the lowest hashed ids are used.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    key = F.xxhash64("doc_id")
    ids = usable.select(key.alias("key")).orderBy("key").limit(max_documents)
    last = ids.agg(F.max("key")).first()[0]
    if last is None:
        return None
    sample = usable.where(key <= last).select("text", F.col("toxic").cast("int").alias("toxic"))
    prior = telling_features(sample)
    if not prior:
        return None
    index = {name: i for i, name in enumerate(prior)}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sentences without telling features are neutral: they have no part in the likelihood.
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"]):
                held = [f for f in ([index[f] for f in features(s) & index.keys()] for s in sentences(text)) if f]
                packed = ([len(f) for f in held], [x for f in held for x in f])
                rows.append((toxic, *(np.array(p, np.int32).tobytes() for p in packed)))
            yield pd.DataFrame(rows, columns=["toxic", "sizes", "held"])

    bags = sample.mapInPandas(run, "toxic int, sizes binary, held binary").toPandas()
    sizes = np.frombuffer(b"".join(bags["sizes"]), np.int32)
    bias, weights = fit_noisy_or(
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
        np.frombuffer(b"".join(bags["held"]), np.int32),
        np.repeat(np.arange(len(bags)), bags["sizes"].str.len() // 4),
        bags["toxic"].to_numpy(),
        np.array(list(prior.values())),
    )
    return SentenceModel(bias, {name: float(w) for name, w in zip(prior, weights)})


def judge(text: str, model: SentenceModel) -> tuple[float, list[str]]:
    """The score of a text and its offending sentences, those likelier toxic than not."""
    if not text.strip():
        return 0.0, []
    evidence, offending = softplus(model.bias), []
    if features(text) & model.weights.keys():
        for part in sentences(text):
            weight = sum(model.weights[f] for f in features(part) & model.weights.keys())
            odds = model.bias + weight
            if weight > 0 and odds >= np.log(SUSPICIOUS / (1 - SUSPICIOUS)):
                evidence += softplus(odds) - softplus(model.bias)
            if odds > 0:
                offending.append(part)
    return float(-np.expm1(-evidence)), offending


def score_documents(docs: DataFrame, model: SentenceModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending`` sentences for every row of ``docs``.

    A NULL or empty text scores 0, as does every text without a model.
    Repeated rows are scored each on their own; other columns are left out.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        return rows.select(
            "doc_id", F.lit(0.0).alias("score"), F.array().cast("array<string>").alias("offending")
        )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<string>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, shared.value) for t in texts], columns=["score", "offending"])

    return rows.select("doc_id", judged("text").alias("j")).select("doc_id", "j.score", "j.offending")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame) -> SentenceModel | None:
    """A model from the documents that ``labels`` marks and that are not held out.

    The training documents are chosen by their labels alone.  Their ids are few enough
    to send to every task, so only the texts that are learned from are moved or stored.
    """
    marked = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_TRAINING_DOCUMENTS)
    return train(store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "training-texts"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document below ``root`` with its score, verdict and offending sentences.

    Documents marked ``held_out`` took no part in training, so their labels
    measure the model.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def clean_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    model = train_on_labels(docs, labels)
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(t, shared.value)[0] for t in texts], dtype="float64")

    return docs.where(score(F.coalesce("text", F.lit(""))) < threshold)
