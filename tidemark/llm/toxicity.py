"""Toxicity scores from positive and unlabelled texts.

Confirmed toxic texts are the positives; all other text is unlabelled, because what nobody
marked may still be toxic. The classifier minimises the non-negative positive-unlabelled risk:
with the share of toxic texts as class prior, the loss on unlabelled texts is corrected for the
toxic ones among them, and where that correction turns the estimate negative, which only
overfitting does, the step goes the other way. It is a linear model over the distinct words of
a text and their first letters, fitted with numpy on a bounded sample and applied to all rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_worker, read_table

#: Texts fitted on at most: confirmed toxic ones, and unlabelled ones.
POSITIVES, UNLABELLED = 3000, 6000
THRESHOLD = 0.7
FEATURE_BITS = 20
LETTERS = (4, 5)
WORDS = re.compile(r"[^\W\d_]+")
REMEMBERED_WORDS = 200_000


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its first letters."""
    parts = [word, *(f"{word[:n]}*" for n in LETTERS if len(word) > n)]
    return [zlib.crc32(p.encode()) >> (32 - FEATURE_BITS) for p in parts]


def text_features(text: str) -> np.ndarray:
    return np.unique(np.array([f for w in set(WORDS.findall(text.lower())) for f in word_features(w)], np.int32))


@dataclass(frozen=True)
class ToxicModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def word_weights(self) -> dict[int, float]:
        return dict(zip(self.features.tolist(), self.weights.tolist()))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300) -> ToxicModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    Only features at least twice as frequent in the positives are kept, so that a long text
    doesn't gather a score from its many neutral words.
    """
    size = 1 << FEATURE_BITS
    none = np.zeros(0, np.int32)
    if not positive or not unlabelled or not 0 < prior < 1:
        return ToxicModel(none, np.zeros(0), -10.0 if prior < 1 else 10.0)
    in_p = np.bincount(np.concatenate(positive), minlength=size) / len(positive)
    in_u = np.bincount(np.concatenate([none, *unlabelled]), minlength=size) / len(unlabelled)
    kept = np.flatnonzero((in_p * len(positive) >= min(5, len(positive))) & (in_p > 2 * in_u))
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    texts = [*positive, *unlabelled]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    col = place[np.concatenate(texts)]
    row, col = row[col >= 0], col[col >= 0]
    is_p = np.arange(len(texts)) < len(positive)
    weights, bias = np.zeros(len(kept)), float(np.log(prior / (1 - prior)))
    moment, spread = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(row, weights[col], len(texts))
        high = 1 / (1 + np.exp(-np.clip(score, -30, 30)))  # also the slope of the loss as a negative
        as_negative = np.logaddexp(0, score)
        rest = as_negative[~is_p].mean() - prior * as_negative[is_p].mean()
        slope = np.where(is_p, -prior * high / len(positive), high / len(unlabelled))
        if rest >= 0:
            slope += np.where(is_p, prior * (high - 1) / len(positive), 0)
        else:
            slope = -slope
        gradient = np.r_[np.bincount(col, slope[row], len(kept)) + 1e-4 * weights, slope.sum()]
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= float(move[-1])
    return ToxicModel(kept.astype(np.int32), weights, bias)


def learn_from(doc_id: Column) -> Column:
    """Whether a row's label may be learnt from; the other third is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicModel:
    """Fit on up to ``POSITIVES`` toxic texts and about ``UNLABELLED`` texts of any kind, labelled or
    not, chosen by the hash of their id. The labels only say how large the toxic share is."""
    usable = labels.where(learn_from(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = usable.agg(F.avg("toxic")).first()[0]
    if prior is None:
        return fit([], [], 0.0)
    by_hash = F.xxhash64("doc_id", F.lit("sample"))
    toxic = usable.where("toxic = 1").orderBy(by_hash).limit(POSITIVES).select("doc_id")
    any_text = docs.select("doc_id", "text").where(learn_from(F.col("doc_id")))
    share = UNLABELLED / max(any_text.count(), 1)

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: text_features(t or "").tobytes())

    # At most POSITIVES ids are broadcast. Repeated ids share a hash; the limit bounds what they add.
    is_toxic = any_text.join(F.broadcast(toxic), "doc_id", "left_semi").limit(2 * POSITIVES).withColumn("positive", F.lit(True))
    place = F.pmod(by_hash, F.lit(1 << 30)) / (1 << 30)
    others = any_text.where(place < share).limit(2 * UNLABELLED).withColumn("positive", F.lit(False))
    rows = is_toxic.union(others).select("positive", features("text").alias("f")).collect()
    sides = {side: [np.frombuffer(r["f"], np.int32) for r in rows if r["positive"] is side] for side in (True, False)}
    return fit(sides[True], sides[False], prior)


def toxicity(text: Column, model: ToxicModel) -> Column:
    """Probability that a text is toxic; a null text is scored like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        free_worker()
        of_feature = model.word_weights()
        features_of: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            scores = np.zeros(len(texts))
            for i, text in enumerate(texts):
                words = set(WORDS.findall(text.lower())) if text else set()
                new = [w for w in words if w not in features_of]
                if len(features_of) + len(new) > REMEMBERED_WORDS:
                    features_of.clear()
                    new = words
                for w in new:
                    features_of[w] = tuple(f for f in word_features(w) if f in of_feature)
                found = {f for w in words for f in features_of[w]}
                scores[i] = model.bias + sum(of_feature[f] for f in found)
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -500, 500))))

    return score(text)


def score_texts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``held_out``, ``score`` and ``predicted``.

    ``labels`` (``doc_id``, ``toxic``) may cover some of them. Without any toxic label every
    score is near 0. Repeated rows are scored each; other columns are ignored.
    """
    return docs.select(
        "doc_id",
        (~learn_from(F.col("doc_id"))).alias("held_out"),
        toxicity(F.col("text"), train(docs, labels)).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
