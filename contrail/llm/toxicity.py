"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most texts have no label, and those without one are mostly but not all clean. The
classifier therefore never treats them as clean: it estimates the risk on clean texts
as the risk on unlabelled texts less the share that toxic ones contribute, and keeps
that estimate from falling below zero, where it would only reward overfitting.

A text counts through its words and their beginnings, so that inflected forms share what
was learned. Text without spaces is one long word to a computer; of long words, every
short piece counts as well, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import RangeHashes, slices, split_words

PREFIX_BYTES = (4, 6)
LONG_WORD, PIECE_BYTES = 24, (6, 12)
_ENDING = np.zeros(256, dtype=bool)
_ENDING[list(b".,;:!?\"')]}")] = True


class ToxicityModel(NamedTuple):
    """Weights of the known word beginnings (ascending hashes) and the score of a text
    that has none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature hash) for every word, its beginnings and the pieces of long ones,
    repeats included."""
    words = split_words(texts, lower=True)
    begin, end = words.begin, words.end.copy()
    for _ in range(3):  # closing marks do not belong to a word
        end -= _ENDING[words.data[end - 1]] & (end - 1 > begin) if len(end) else 0
    ranges = RangeHashes(words.data)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    found = [(rows, ranges.of(begin, end)), *((rows, ranges.of(begin, np.minimum(begin + n, end))) for n in PREFIX_BYTES)]
    long = np.flatnonzero(end - begin > LONG_WORD)
    if len(long):
        sizes = end[long] - begin[long]
        at = np.arange(sizes.sum()) + np.repeat(begin[long] - np.cumsum(sizes) + sizes, sizes)
        inside = words.data[at] & 0xC0 != 0x80  # pieces begin with a character, never within one
        at, stop, row = at[inside], np.repeat(end[long], sizes)[inside], np.repeat(rows[long], sizes)[inside]
        found += [(row[at + n <= stop], ranges.of(at[at + n <= stop], at[at + n <= stop] + n)) for n in PIECE_BYTES]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _distinct_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, feature hash), each pair once, piece by piece."""
    for start, part in slices(texts):
        rows, features = word_features(part)
        order = np.lexsort((features, rows))
        rows, features = rows[order], features[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
        yield rows[new] + start, features[new]


def _known(features: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features are among the given ascending hashes, and where."""
    place = np.minimum(np.searchsorted(among, features), len(among) - 1)
    hit = among[place] == features
    return hit, place[hit]


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float,
        steps: int = 300, penalty: float = 1e-4) -> ToxicityModel:
    """Train a logistic classifier by non-negative positive-unlabelled risk.

    `prior` is the share of toxic texts among all. Only features clearly more common in
    toxic texts than in unlabelled ones (by over 2.5 standard errors) take part. Without
    toxic or without unlabelled texts every text scores `prior`.
    """
    prior = float(np.clip(prior, 1e-3, 0.999))
    bias = float(np.log(prior / (1 - prior)))
    nothing = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), bias)
    if not len(toxic) or not len(unlabelled):
        return nothing
    known, counts = np.unique(np.concatenate([f for _, f in _distinct_features(toxic)]), return_counts=True)
    if not len(known):
        return nothing
    in_toxic, in_rest = counts / len(toxic), np.zeros(len(known))
    for _, features in _distinct_features(unlabelled):
        in_rest += np.bincount(_known(features, known)[1], minlength=len(known)) / len(unlabelled)
    error = np.sqrt((in_toxic + 1 / len(toxic)) / len(toxic) + (in_rest + 1 / len(unlabelled)) / len(unlabelled))
    excess = (in_toxic - in_rest) / error
    chosen = np.flatnonzero((excess > 2.5) & (in_toxic > 2 * in_rest))
    if not len(chosen):
        return nothing
    known, found = known[chosen], []
    for first, texts in ((0, toxic), (len(toxic), unlabelled)):
        for rows, features in _distinct_features(texts):
            hit, place = _known(features, known)
            found.append((rows[hit] + first, place))
    rows, index = (np.concatenate(x) for x in zip(*found, strict=True))

    share = np.where(np.arange(len(toxic) + len(unlabelled)) < len(toxic), 1 / len(toxic), 1 / len(unlabelled))
    is_toxic = np.arange(len(share)) < len(toxic)
    weights, mean, spread = np.zeros(len(chosen) + 1), 0.0, 0.0
    weights[-1] = -2.0
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights[index], len(share)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = share * np.logaddexp(0, z)  # loss if the text were clean
        clean_risk = as_clean[~is_toxic].sum() - prior * as_clean[is_toxic].sum()
        slope_clean = share * p * np.where(is_toxic, -prior, 1.0)
        if clean_risk >= 0:
            slope = slope_clean + np.where(is_toxic, prior * share * (p - 1), 0.0)
        else:  # step back until the estimate is possible again
            slope = -slope_clean
        gradient = np.append(np.bincount(index, slope[rows], len(chosen)), slope.sum()) + penalty * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(known, weights[:-1], float(weights[-1]))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of each text being toxic; a null or empty text gets the bias alone."""
    scores = np.full(len(texts), model.bias)
    for start, part in slices(texts):
        if len(model.features):
            rows, features = word_features(part)
            hit, place = _known(features, model.features)
            pairs = np.unique(rows[hit] * len(model.features) + place)
            scores[start:start + len(part)] += np.bincount(
                pairs // len(model.features), model.weights[pairs % len(model.features)], len(part))
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def scorer(model: ToxicityModel):
    """A function from a text column to its score column."""
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))
    return toxicity


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is set aside for checking and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 8_000, max_unlabelled: int = 16_000,
          max_chars: int = 30_000_000) -> ToxicityModel:
    """Fit on a bounded sample of the documents whose labels are not held out.

    The sample holds at most `max_toxic` confirmed toxic texts and `max_unlabelled`
    others, those with the smallest hashes of their ids. Texts that do not fit into what is
    left of `max_chars` are passed over for the next ones. The share of toxic texts is counted over
    all labels that may be used. Null labels count as no label. Of rows
    with one id, only the first text in order takes part.
    """
    usable = labels.where(~held_out()).where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_share = usable.agg(F.avg("toxic")).first()[0]
    if toxic_share is None:
        return fit(pa.array([]), pa.array([]), 0.01)
    open_docs = docs.where(~held_out()).groupBy("doc_id").agg(F.max(F.char_length("text")).alias("chars"))
    order = F.xxhash64(F.col("doc_id"), F.lit(7))

    def smallest(frame: DataFrame, count: int) -> list[int]:
        chosen, left = [], max_chars // 2
        fitting = frame.where(F.coalesce("chars", F.lit(0)) <= left)
        for doc_id, chars in fitting.orderBy(order, "doc_id").select("doc_id", "chars").limit(count).collect():
            if (chars or 0) <= left:
                left -= chars or 0
                chosen.append(doc_id)
        return chosen or [r.doc_id for r in frame.orderBy("chars", order).limit(1).collect()]

    toxic_ids = smallest(open_docs.join(usable.where("toxic = 1"), "doc_id", "left_semi"), max_toxic)
    other_ids = smallest(open_docs.where("doc_id IS NOT NULL"), max_unlabelled)
    wanted = docs.sparkSession.createDataFrame(
        pa.table({"_id": pa.array([*toxic_ids, *other_ids], pa.int64()),
                  "_toxic": pa.array([True] * len(toxic_ids) + [False] * len(other_ids))}))
    sample = (docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(wanted), "_id")
              .groupBy("_id", "_toxic").agg(F.min("text").alias("text")).toArrow())
    parts = {flag: sample.filter(pa.compute.equal(sample["_toxic"], flag))["text"].combine_chunks()
             for flag in (True, False)}
    return fit(parts[True], parts[False], toxic_share)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **sample) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, whole texts read.

    Rows are scored one by one, so repeated ids and null ids are no different from others.
    """
    toxicity = scorer(train(docs, labels, **sample))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **sample) -> DataFrame:
    """The rows of `docs` that score below `threshold`, columns unchanged."""
    return docs.where(scorer(train(docs, labels, **sample))(docs["text"]) < threshold)


def document_toxicity(spark, extract_dir: str) -> DataFrame:
    """Score all documents of a folder, learning from its labels."""
    return score_documents(spark.read.parquet(f"{extract_dir}/documents.parquet"),
                           spark.read.parquet(f"{extract_dir}/labels.parquet"))
