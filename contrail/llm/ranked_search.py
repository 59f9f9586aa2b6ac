"""Find the documents that match each item of a query set best.

The search runs in reverse: the items are few and known, the documents many. An inverted
index over the items' terms goes to every task, and each document's term counts stream
through it once. A task keeps the best documents of each item in heaps of fixed size;
merging the heaps gives the ranking, so no document is ever shuffled.

Scores weigh how rare a term is among all documents, how often a document holds it and
how long the document is, in whole numbers, so that they are the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import small_batches, written
from contrail.llm.words import slices, split_words

# Terms are made of ASCII letters and digits and everything beyond ASCII.
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SCORES_AT_ONCE = 4_000_000
_NO_ID = np.iinfo(np.int64).max


class TermIndex(NamedTuple):
    """Term t, in the order of their hashes, occurs in items[starts[t]:starts[t + 1]]."""

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray


def build_index(texts: pa.Array, item: np.ndarray) -> TermIndex:
    """Index the terms of `texts`, where text i belongs to item[i]."""
    words = split_words(texts, lower=True, in_word=_IN_TERM)
    terms, place = np.unique(words.hashes(), return_inverse=True)
    pairs = np.unique(np.stack([place, np.repeat(item, np.diff(words.rows))]), axis=1)
    return TermIndex(terms, np.searchsorted(pairs[0], np.arange(len(terms) + 1)), pairs[1])


def term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) for the indexed terms of every text, and the length of each text
    in terms of any kind."""
    words = split_words(texts, lower=True, in_word=_IN_TERM)
    lengths = np.diff(words.rows)
    if not len(terms):
        return *(np.zeros(0, dtype=np.int64) for _ in range(3)), lengths
    hashes = words.hashes()
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[place] == hashes
    pairs, counts = np.unique(np.repeat(np.arange(len(texts)), lengths)[known] * len(terms) + place[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts, lengths


class CorpusCounts(NamedTuple):
    """Documents with a term, terms of all documents, and documents per indexed term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """How much a term tells: the rarer, the more."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in self.holding],
                        dtype=np.int64)


def count_corpus(docs: DataFrame, index: TermIndex) -> CorpusCounts:
    """Count over all documents; the driver gets one row per indexed term."""
    shared, size = docs.sparkSession.sparkContext.broadcast(index.terms), len(index.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch["text"]):
                _, term, _, lengths = term_counts(texts, shared.value)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(found, pa.int64()), "n": pa.array(total[found])})

    rows = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 2, dtype=np.int64)
    total[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return CorpusCounts(int(total[size]), int(total[size + 1]), total[:size])


class BestDocuments:
    """The `size` best (score, doc_id) per item, higher scores and then smaller ids first."""

    def __init__(self, items: int, size: int):
        self.size, self.least = size, np.ones(items, dtype=np.int64)
        self.item, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def offer(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[item]
        if not good.any():
            return
        item, doc, score = (np.concatenate([kept, new[good]]) for kept, new in
                            ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[rank == self.size - 1]] = score[rank == self.size - 1]
        self.item, self.doc, self.score = (x[rank < self.size] for x in (item, doc, score))


def best_of_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """(item_id, doc_id, score, task): the k best documents of each item, for every task."""
    spark = docs.sparkSession
    coded = items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    index = build_index(items["text"].combine_chunks(), coded.indices.to_numpy())
    corpus = count_corpus(docs, index)
    shared = spark.sparkContext.broadcast((index, corpus.weights(), coded.dictionary))
    average = corpus.documents, max(corpus.terms, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, names = shared.value
        best, at_once = BestDocuments(len(names), k), max(1, _SCORES_AT_ONCE // len(names))
        held = np.diff(index.starts)
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for start, texts in slices(batch["text"]):
                row, term, count, lengths = term_counts(texts, index.terms)
                scale = 10 + 90 * lengths * average[0] // average[1]
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * scale[row]))
                for first in range(0, len(texts), at_once):
                    part = slice(*np.searchsorted(row, [first, first + at_once]))
                    times = held[term[part]]
                    place = np.arange(times.sum()) + np.repeat(index.starts[term[part]] - np.cumsum(times) + times, times)
                    cell = np.repeat(row[part] - first, times) * len(names) + index.items[place]
                    # Sums stay far below 2^53, where doubles are whole numbers still.
                    score = np.bincount(cell, np.repeat(gain[part], times)).astype(np.int64)
                    cell = np.flatnonzero(score)
                    best.offer(cell % len(names), doc_ids[start + first + cell // len(names)], score[cell])
        ids = pa.array(best.doc, mask=best.doc == _NO_ID)
        yield pa.record_batch({"item_id": names.take(pa.array(best.item)), "doc_id": ids, "score": pa.array(best.score)})

    kind = spark.createDataFrame(items.slice(0, 0)).schema["item_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"item_id {kind}, doc_id bigint, score bigint")
            .withColumn("task", F.spark_partition_id()))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of each item, best first.

    Only documents with a score above 0 are listed. Equal scores rank by doc_id, a null one
    last; every row of `docs` is a document, repeated ones too. Rows of `items` with one
    item_id, null included, are one item with the terms of all its texts; an item without terms has no result.
    Items are indexed in blocks of about `block_chars`, and all documents are read once more per block.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL")
    blocks = -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars)
    found = None
    with small_batches(docs.sparkSession):
        for block in range(blocks):
            chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
            if len(chosen):
                best = written(best_of_block(docs, chosen, k), "search-heaps")
                found = best if found is None else found.unionByName(best)
    if found is None:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    # Heaps merge in two steps, so that no task takes those of all others for an item.
    for keys in ([F.col("item_id"), F.col("task") % 64], [F.col("item_id")]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, extract_dir: str) -> DataFrame:
    """The ten documents of a folder that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{extract_dir}/documents.parquet"),
                          spark.read.parquet(f"{extract_dir}/benchmark.parquet"))
