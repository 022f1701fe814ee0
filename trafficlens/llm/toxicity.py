"""Toxicity scores from a linear classifier over character n-grams.

Each text is the set of its hashed character n-grams. A feature's value is its
naive Bayes log-count ratio (how much likelier the n-gram is in toxic texts),
and logistic regression weighs those values. N-grams carry over to inflected
forms that no training text holds.

The model is fitted on a bounded sample of labelled texts, chosen by a hash of
the document id and so the same in every run; scoring covers every text, whole.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

ORDERS = (3, 4, 5)
DIMENSIONS = 1 << 22
SLICE = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams that carry weight, their weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_grams(text: str | None) -> np.ndarray:
    """Hash of the character n-gram at every position of the lower-cased text, repeats included."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    found = []
    for order in ORDERS:
        if len(chars) >= order:
            n = len(chars) - order + 1
            hashed = np.full(n, order, dtype=np.uint32)
            for k in range(order):
                hashed = (hashed ^ chars[k : n + k]) * np.uint32(0x9E3779B1)
                hashed ^= hashed >> np.uint32(15)
            found.append(hashed & np.uint32(DIMENSIONS - 1))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


def fit(rows: Iterable[np.ndarray], toxic: Iterable[int], *, min_z: float = 4.0, l2: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Fit on the distinct hashed n-grams of each text and the 0/1 labels.

    Only n-grams whose shares in the two classes differ by `min_z` standard
    errors count, so long clean texts don't add up noise. Both classes weigh
    the same, so 0.5 is the border whatever their shares. With one class alone
    every text gets that class's smoothed share.
    """
    rows, toxic = list(rows), np.array(list(toxic), dtype=np.float64)
    n_toxic, n_clean = toxic.sum(), len(toxic) - toxic.sum()
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    counts = np.zeros((2, DIMENSIONS), dtype=np.int32)
    for grams, label in zip(rows, toxic, strict=True):
        counts[int(label), grams] += 1
    # In slices, as the driver holds the sampled texts' n-grams at the same time.
    telling = [start + _telling(*counts[:, start : start + SLICE], n_clean, n_toxic, min_z) for start in range(0, DIMENSIONS, SLICE)]
    grams = np.concatenate(telling)
    in_clean, in_toxic = counts[:, grams]
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_clean + 1) / (n_clean + 2))
    del counts

    place = np.full(DIMENSIONS, -1, dtype=np.int32)
    place[grams] = np.arange(len(grams))
    kept = [p[p >= 0] for p in (place[r] for r in rows)]
    column, owner = np.concatenate(kept), np.repeat(np.arange(len(rows)), [len(k) for k in kept])
    value, importance = ratio[column], np.where(toxic > 0, 0.5 / n_toxic, 0.5 / n_clean)
    found, first, second = np.zeros(len(grams) + 1), np.zeros(len(grams) + 1), np.zeros(len(grams) + 1)
    for step in range(1, steps + 1):
        margin = found[-1] + np.bincount(owner, weights=value * found[column], minlength=len(rows))
        miss = (_sigmoid(margin) - toxic) * importance
        slope = np.append(np.bincount(column, weights=value * miss[owner], minlength=len(grams)) + l2 * found[:-1], miss.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        found = found - 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(grams.astype(np.uint32), ratio * found[:-1], float(found[-1]))


def _telling(in_clean: np.ndarray, in_toxic: np.ndarray, n_clean: float, n_toxic: float, min_z: float) -> np.ndarray:
    """Places of the n-grams whose shares in the two classes differ by more than `min_z` standard errors."""
    seen = np.flatnonzero(in_clean + in_toxic)
    in_clean, in_toxic = in_clean[seen], in_toxic[seen]
    share = (in_clean + in_toxic) / (n_clean + n_toxic)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    return seen[np.abs(in_toxic / n_toxic - in_clean / n_clean) > min_z * error]


def _sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_toxic: int = 1000, max_clean: int = 3000) -> ToxicityModel:
    """Fit on at most `max_toxic` + `max_clean` labelled documents, those with the smallest id hashes.

    Labels other than 0 and 1, null ids and labels without a document are left
    out; null texts count as empty. Without any usable label every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    order = [F.xxhash64("id"), F.col("id")]
    sample = known.where("toxic = 1").orderBy(*order).limit(max_toxic).union(known.where("toxic = 0").orderBy(*order).limit(max_clean))

    @F.arrow_udf("binary")
    def distinct_grams(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(hashed_grams(t.as_py())).tobytes() for t in texts], pa.binary())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is at most max_toxic + max_clean ids, so it can go to every executor.
    found = stored(texts.join(F.broadcast(sample), "id").select("toxic", distinct_grams("text").alias("grams")), "labelled-texts")
    # Fetched in parts: collecting all at once would hold them in the driver several times over.
    rows = [(np.frombuffer(r.grams, np.uint32), r.toxic) for r in found.toLocalIterator()]
    if not rows:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    return fit((grams for grams, _ in rows), (toxic for _, toxic in rows))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that each whole text is toxic; null counts as an empty text."""
    grams, weights, intercept = model.grams, model.weights, model.intercept

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        counts, by_gram = np.zeros(DIMENSIONS, dtype=bool), np.zeros(DIMENSIONS, dtype=np.float32)
        counts[grams], by_gram[grams] = True, weights
        margins = []
        for text in texts:
            found = hashed_grams(text.as_py())
            margins.append(intercept + float(by_gram[np.unique(found[counts[found]])].sum()))
        return pa.array(_sigmoid(np.array(margins, dtype=np.float64)), pa.float64())

    return score(text)
