"""Remove passages that repeat earlier text, within a document or across documents.

Passages seldom begin and end with a line, so texts are compared as rows of words,
whatever their line breaks. A passage of `min_words` words is known by its fingerprint, the
short run of words in it with the smallest hash; as a window slides over a text, one
fingerprint stands for many passages in a row. A fingerprint is extended both ways to the
stretch of all its passages:

1. Where an earlier text holds the same stretch, all of it repeats. Copies end here.
2. Stretches that share a fingerprint but differ, as at the ends of a match, are compared
   passage by passage, one stretch of each kind. So a text which shares less than
   `min_words` words cannot hide one which shares them all.

Every copy of a passage but the first goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contrail.llm.key_filter import mark_known, maybe_known
from contrail.llm.tables import written
from contrail.llm.words import RangeHashes, mix, slices, split_words

RUN_WORDS = 16


def fingerprints(texts: pa.Array, min_words: int) -> dict[str, np.ndarray]:
    """The fingerprints of all passages, one row each: the `text` that holds it, the `begin` of
    the first and `last` passage it stands for, its `hash` and that of its whole `stretch`.

    The fingerprint of a passage is the run of `RUN_WORDS` words with the smallest hash, the
    first of equal ones, so it depends on nothing outside the passage.
    """
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    starts = np.flatnonzero(text[:max(len(text) - min_words + 1, 0)] == text[min_words - 1:])
    if not len(starts):
        return {name: np.zeros(0, dtype=np.int64) for name in ("text", "begin", "last", "hash", "stretch")}
    ranges = RangeHashes(words.hashes())
    first = np.arange(len(words.begin) - RUN_WORDS + 1)
    hashes = ranges.of(first, first + RUN_WORDS)
    views = np.lib.stride_tricks.sliding_window_view(hashes, min_words - RUN_WORDS + 1)
    place = np.concatenate([part + views[part].argmin(axis=1) for part in np.array_split(starts, len(starts) // 20_000 + 1)])
    new = np.flatnonzero(np.diff(place, prepend=-1))
    begin, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    own = words.rows[text[begin]]
    return {"text": text[begin], "begin": begin - own, "last": last - own, "hash": hashes[place[new]].view(np.int64),
            "stretch": ranges.of(begin, last + min_words).view(np.int64)}


def _passages(texts: pa.Array, stretches: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """(text index, first word, hash, second hash) of every passage in the given stretches."""
    words = split_words(texts)
    hashes = words.hashes()
    text = np.repeat(np.arange(len(texts)), stretches.value_lengths().to_numpy())
    begin, last = (stretches.flatten().field(name).to_numpy().astype(np.int64) for name in ("begin", "last"))
    sizes = last - begin + 1
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begin, sizes)
    text = np.repeat(text, sizes)
    at = place + words.rows[text]
    return text, place, *(RangeHashes(h).of(at, at + min_words).view(np.int64) for h in (hashes, mix(hashes)))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, version, runs): the word ranges of each document that repeat earlier text.

    Earlier means a smaller doc_id, or a smaller position in the same text. `version` is a
    hash of the text, which tells apart texts that share an id; equal rows are one
    document. Rows without an id or text take no part. Ranges may overlap.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                marks = fingerprints(part, min_words)
                text = pa.array(marks.pop("text") + start)
                yield pa.record_batch({
                    **{c: batch[c].take(text) for c in ("doc_id", "version")},
                    **{c: pa.array(marks[c], pa.int32()) for c in ("begin", "last")}, **{c: pa.array(marks[c]) for c in ("hash", "stretch")}})

    marks = written(texts.mapInArrow(find, "doc_id bigint, version bigint, begin int, last int, hash bigint, stretch bigint"), "passage-marks")
    repeated = marks.groupBy("hash").count().where("count > 1")
    shared = maybe_known(marks, repeated, "hash").select("hash", "stretch", F.struct("doc_id", "version", "begin", "last").alias("at"))
    kinds = written(shared.groupBy("hash", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("final")), "passage-kinds")
    copies = (shared.join(kinds.where("first < final").select("hash", "stretch", "first"), ["hash", "stretch"]).where("at > first")
              .select("at.doc_id", "at.version", "at.begin", (F.col("at.last") + min_words).alias("end")))

    several = kinds.groupBy("hash").count().where("count > 1").select("hash")
    unlike = (maybe_known(kinds, several, "hash").join(several, "hash", "left_semi").groupBy("first.doc_id", "first.version")
              .agg(F.collect_list(F.struct("first.begin", "first.last")).alias("stretches")))
    unlike = written(unlike, "passage-stretches")

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                text, place, one, two = _passages(part, batch["stretches"].slice(start, len(part)), min_words)
                yield pa.record_batch({**{c: batch[c].take(pa.array(text + start)) for c in ("doc_id", "version")},
                                       "begin": pa.array(place, pa.int32()), "one": pa.array(one), "two": pa.array(two)})

    passages = written(maybe_known(texts, unlike, "doc_id", "version").join(unlike.hint("shuffle_hash"), ["doc_id", "version"])
                       .mapInArrow(spell_out, "doc_id bigint, version bigint, begin int, one bigint, two bigint"), "passages")
    passages = passages.select("one", "two", F.struct("doc_id", "version", "begin").alias("at"))
    firsts = written(passages.groupBy("one", "two").agg(F.min("at").alias("first"), F.max("at").alias("final"))
                     .where("first < final").select("one", "two", "first"), "passage-firsts")
    single = (maybe_known(passages, firsts, "one").join(firsts, ["one", "two"]).where("at > first")
              .select("at.doc_id", "at.version", "at.begin", (F.col("at.begin") + min_words).alias("end")))
    return copies.unionByName(single).groupBy("doc_id", "version").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))


def cut_runs(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without the given word ranges, which may overlap, and the words cut.

    White space around a cut stays on one side only, so that the lines around it stay
    apart and no line begins with a space that was inside one.
    """
    joined = []
    for begin, end in sorted((r["begin"], r["end"]) for r in runs):
        if joined and begin <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        elif begin < end:
            joined.append([begin, end])
    words = split_words(pa.array([text]))
    raw, kept, at, cut = text.encode(), [], 0, 0
    for begin, end in joined:
        before = words.end[begin - 1] if begin else 0
        if begin == 0 or b"\n" in raw[before:words.begin[begin]]:
            start, stop = words.begin[begin], words.begin[end] if end < len(words.begin) else len(raw)
        else:
            start, stop = before, words.end[end - 1]
        kept.append(raw[at:max(at, start)])
        at, cut = max(at, stop), cut + end - begin
    return b"".join([*kept, raw[at:]]).decode(), cut


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed_words", LongType())]))
def _without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    results = [(t.as_py(), 0) if not r.is_valid else cut_runs(t.as_py(), r.as_py())
               for t, r in zip(texts, runs, strict=True)]
    return pa.StructArray.from_arrays([pa.array([t for t, _ in results], pa.string()),
                                       pa.array([n for _, n in results], pa.int64())], ["text", "removed_words"])


def cut_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(row, text, removed_words) for every row of `docs`: the row as it was in a struct,
    its text without repeated passages of `min_words` words or more, and their length.

    Texts without such passages, null ones included, come back as they are. A document
    that repeats an earlier one from end to end comes back empty.
    """
    runs = written(repeated_runs(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "runs"), "passage-runs")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("_id"),
                       F.xxhash64("text").alias("_version"))
    rows = mark_known(rows, runs, "_id", "_version", name="_listed")
    # The short side is hashed, so that tasks read whole texts one by one and sort none.
    joined = rows.where("_listed").join(runs.hint("shuffle_hash"), ["_id", "_version"], "left")
    cut = joined.select("row", _without_runs("row.text", "runs").alias("_cut")).select("row", "_cut.*")
    return cut.unionByName(rows.where("NOT _listed").select("row", "row.text", F.lit(0).cast("long").alias("removed_words")))


def drop_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The rows of `docs` with repeated passages cut from `text` and `n_chars` adjusted, if
    there is one; rows of which nothing is left go. Columns stay the same."""
    cut = cut_repeats(docs, min_words).where("removed_words = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    new = {"text": F.col("text"), "n_chars": F.when(F.col("removed_words") == 0, F.col("row.n_chars")).otherwise(
        F.char_length("text").cast("long"))} if "n_chars" in docs.columns else {"text": F.col("text")}
    return cut.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_passages(spark, extract_dir: str) -> DataFrame:
    """(doc_id, text, removed_words) of all documents of a folder."""
    docs = spark.read.parquet(f"{extract_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select("row.doc_id", "text", "removed_words")
