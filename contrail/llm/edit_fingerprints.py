"""Fingerprints of whole texts that stay alike when a text is edited.

Edits shift what follows, so texts can't be compared place by place. Here each text is
first written out by a random walk: at every step the walk notes the character it stands
on, and a coin shared by all texts, tossed for that step and character, says whether it
moves on. Two texts that differ by a few edits soon fall into step again, so their walks
note the same characters at most steps. The fingerprint samples steps spread evenly over
the walk, the same ones for all texts of about the same length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.llm.tables import written
from contrail.llm.words import mix, slices

SAMPLES = 128  # hexadecimal digits of a fingerprint
_PERIOD, _KINDS = 4096, 64  # coins repeat after so many steps; characters share them by kind
_FEW = 48
_NOTHING = 0x110000  # stands for the character of an empty text


@functools.cache
def _waits() -> np.ndarray:
    """Steps until the walk leaves a character, [kind, step modulo the period]."""
    coins = mix(np.arange(1, _KINDS * _PERIOD + 1, dtype=np.uint64)).reshape(_KINDS, -1) & np.uint64(1)
    heads = np.where(np.tile(coins, 2) == 1, np.arange(2 * _PERIOD), 2 * _PERIOD)
    following = np.minimum.accumulate(heads[:, ::-1], axis=1)[:, ::-1][:, :_PERIOD]
    return (following - np.arange(_PERIOD) + 1).astype(np.uint8).ravel()


@functools.cache
def _sampled_steps() -> np.ndarray:
    """Per sample the steps it may take, ascending; it takes the last one that a walk reaches.

    Each step replaces the one before with the chance that makes all steps of a walk of
    any length equally likely, so walks of similar length share most samples.
    """
    rng, steps = np.random.default_rng(12), [np.zeros(SAMPLES)]
    while steps[-1].min() < 2.0**45:
        steps.append(np.floor((steps[-1] + 1) / (1 - rng.random(SAMPLES))))
    return np.stack(steps, axis=1)


def walk(characters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step at which the walk reaches each character, and the length of each walk.

    `characters` holds the code points of all texts in a row, `sizes` those of each. Texts
    walk side by side, longest first; the last few finish one by one.
    """
    waits = _waits()
    rows = (mix(characters.astype(np.uint64)) % np.uint64(_KINDS)).astype(np.int64) * _PERIOD
    order = np.argsort(-sizes, kind="stable")
    begin, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    steps, now = np.zeros(len(characters), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    side_by_side = int(size[_FEW]) if len(size) > _FEW else 0
    walking = np.searchsorted(-size, -np.arange(side_by_side), side="left")
    for i, n in enumerate(walking.tolist()):
        at = begin[:n] + i
        steps[at] = now[:n]
        now[:n] += waits[rows[at] + (now[:n] & (_PERIOD - 1))]
    table = waits.tobytes()
    for text in range(min(_FEW, len(size))):
        step, reached = int(now[text]), []
        for row in rows[begin[text] + side_by_side:begin[text] + size[text]].tolist():
            reached.append(step)
            step += table[row + (step & (_PERIOD - 1))]
        steps[begin[text] + side_by_side:begin[text] + size[text]] = reached
        now[text] = step
    lengths = np.empty_like(now)
    lengths[order] = now
    return steps, lengths


class Walk(NamedTuple):
    """What a walk over one text notes."""

    characters: np.ndarray
    steps: np.ndarray
    length: int

    def samples(self) -> np.ndarray:
        """The steps sampled from a walk of this length."""
        steps = _sampled_steps()
        return steps[np.arange(SAMPLES), (steps < max(self.length, 1)).sum(axis=1) - 1].astype(np.int64)

    def noted(self, steps: np.ndarray) -> np.ndarray:
        """The characters noted at the given steps."""
        if not self.length:
            return np.full(steps.shape, _NOTHING, dtype=np.uint64)
        return self.characters[np.searchsorted(self.steps, steps, side="right") - 1].astype(np.uint64)


def walks(texts: pa.Array) -> Iterator[Walk]:
    """The walk over every text; a null text counts as empty."""
    for _, part in slices(texts, 1 << 21):
        part = part.fill_null("")
        sizes = pa.compute.utf8_length(part).to_numpy().astype(np.int64)
        characters = np.frombuffer("".join(part.to_pylist()).encode("utf-32-le"), dtype="<u4")
        steps, lengths = walk(characters, sizes)
        ends = np.cumsum(sizes)
        for begin, end, length in zip((ends - sizes).tolist(), ends.tolist(), lengths.tolist(), strict=True):
            yield Walk(characters[begin:end], steps[begin:end], length)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of `SAMPLES` numbers from 0 to 15 per text."""
    salt = np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(32)
    noted = [w.noted(w.samples()) for w in walks(texts)]
    return (mix(np.array(noted, dtype=np.uint64).reshape(-1, SAMPLES) + salt) >> np.uint64(60)).astype(np.uint8)


def band_keys(texts: pa.Array, bands: int, width: int = 32) -> np.ndarray:
    """One row of `bands` keys per text, each of the characters noted in `width` steps in a row.

    Copies share the keys of all places where their walks are in step.
    """
    salt = np.arange(1, width + 1, dtype=np.uint64) << np.uint64(32)
    keys = [mix(w.noted(np.minimum(w.samples()[:bands], max(w.length - width, 0))[:, None] + np.arange(width)) + salt).sum(axis=1)
            for w in walks(texts)]
    return mix(np.array(keys, dtype=np.uint64).reshape(-1, bands) + np.arange(bands, dtype=np.uint64))


def fingerprint_columns(*texts: str) -> Column:
    """A struct with the fingerprint of each of the text columns, under their names.

    Texts that a batch holds more than once are walked once.
    """
    @F.arrow_udf(StructType([StructField(name, StringType()) for name in texts]))
    def run(*columns: pa.Array) -> pa.Array:
        coded = pa.chunked_array([c.cast(pa.large_string()).fill_null("") for c in columns]).combine_chunks().dictionary_encode()
        raw = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)[fingerprints(coded.dictionary)].tobytes().decode()
        names = pa.array([raw[i:i + SAMPLES] for i in range(0, len(raw), SAMPLES)], pa.string())
        found = names.take(coded.indices)
        return pa.StructArray.from_arrays([found.slice(i * len(columns[0]), len(columns[0])) for i in range(len(columns))], list(texts))

    return run(*texts)


def likeness(a: str, b: str) -> Column:
    """How much of two texts is alike by their fingerprints, 0 to 1; 1 for equal texts.

    Equal characters have equal digits, and others do by chance once in 16.
    """
    @F.arrow_udf("double")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer("".join(c.to_pylist()).encode(), dtype=np.uint8).reshape(-1, SAMPLES) for c in (a, b))
        return pa.array(np.maximum(0, 1 - (x != y).mean(axis=1) * 16 / 15))

    return run(a, b)


def edited_copies(docs: DataFrame, queries: DataFrame, least: float = 0.95, bands: int = 16) -> DataFrame:
    """(query_id, doc_id, edits): the documents whose text is a lightly edited copy of a query's.

    Both tables hold (doc_id, text). `edits` counts the characters to insert, delete or
    replace, `1 - least` of the longer text at most. Equal texts are compared once and
    listed in full at the end. Texts meet where their walks note the same characters for a
    while at one of the sampled steps; then the edits are counted. Few pairs never meet. Rows without an id or text take no part, nor does a query match its own id.
    """
    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array(list(band_keys(texts, bands).view(np.int64)), pa.list_(pa.int64()))

    def texts_of(rows: DataFrame) -> DataFrame:
        return written(rows.where("doc_id IS NOT NULL AND length(text) > 0").groupBy("text").agg(F.collect_set("doc_id").alias("ids"))
                       .select("text", "ids", F.sha2("text", 256).alias("text_id"), keys("text").alias("keys")), "edit-bands")

    known, asked = texts_of(docs), texts_of(queries)
    band = F.explode("keys").alias("band")
    met = (asked.select(F.col("text_id").alias("a"), band).join(known.select(F.col("text_id").alias("b"), band), "band")
           .select("a", "b").distinct())
    most = F.floor((1 - least) * F.greatest(F.char_length("x.text"), F.char_length("y.text")) + 1e-9).cast("int")
    pairs = (met.join(asked.alias("x"), F.col("a") == F.col("x.text_id")).join(known.alias("y"), F.col("b") == F.col("y.text_id"))
             .select(F.col("x.ids").alias("query_ids"), F.col("y.ids").alias("ids"), F.col("x.text").alias("x"), F.col("y.text").alias("y"),
                     most.alias("most"))
             .withColumn("edits", F.expr("levenshtein(x, y, most)")).where("edits >= 0"))
    return (pairs.select(F.explode("query_ids").alias("query_id"), "ids", "edits")
            .select("query_id", F.explode("ids").alias("doc_id"), "edits").where("query_id != doc_id"))
