"""Token-id files: documents as entropy-coded blocks in the order of their ids.

A token folder holds two Parquet tables. `frequencies` is the table of id frequencies
that all blocks share. `blocks` has one row per block of whole documents, with its place
in the token stream, its documents, a checksum of its ids and the coded ids; any block
can be read by itself, so readers split the work as they like.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.entropy import decode, encode, frequency_table, table_from_shares
from contrail.llm.tables import new_folder, written
from contrail.session import shuffles_dropped
from contrail.llm.words import slices

# Byte-level vocabularies never join text across a space that a visible character
# follows, so the pieces between such places can be encoded apart and remembered.
_PIECE_START, _LONE_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")

_BLOCKS = """part int, part_start long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>,
             ids_crc32 bigint, words binary, states binary"""


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer and remembers the pieces it has seen lately.

    Once `remembered` pieces are known, those not met again among as many new ones are forgotten.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are text
        self.remembered, self.known, self.before = remembered, {}, {}

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > self.remembered:
            self.known, self.before = {}, self.known
        split = [_PIECE_START.split(text) if _LONE_SPACE.search(text) else text.split(" ") for text in texts]
        openings = self.ids_of([pieces.pop(0) for pieces in split])
        new = set().union(*split).difference(self.known)
        again = {piece: self.before[piece] for piece in new if piece in self.before}
        self.known.update(again)
        new = list(new.difference(again))
        self.known.update(zip(new, self.ids_of([f" {piece}" for piece in new]), strict=True))
        return [b"".join([opening, *map(self.known.__getitem__, pieces)]) for opening, pieces in zip(openings, split, strict=True)]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, remembered: int = 400_000) -> PieceEncoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    return PieceEncoder(definition, remembered)


def default_tokenizer() -> str:
    """The tokenizer file `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _definition(spark: SparkSession, tokenizer_path: str) -> Broadcast[str]:
    """The tokenizer's file, read once where the job starts."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_bytes: int = 4) -> DataFrame:
    """(doc_id, ids) with the ids of every whole text, `end_id` last, as little-endian integers
    of `id_bytes` bytes. A null text counts as empty and gives `end_id` alone.
    """
    definition = _definition(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition.value), end_id.to_bytes(4, "little")
        for batch in batches:
            for start, texts in slices(batch["text"]):
                ids = [np.frombuffer(i + end, dtype="<u4").astype(f"<u{id_bytes}").tobytes()
                       for i in encoder.encode([t or "" for t in texts.to_pylist()])]
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(start, len(texts)), "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def token_count(spark: SparkSession, text: str, tokenizer_path: str, remembered: int = 400_000) -> Column:
    """Number of tokens in a text column, 0 for a null text.

    Worker processes keep `remembered` pieces or more until they end. 400,000 take some 150 MB
    in each, 100,000 half as much, at a third more time.
    """
    definition = _definition(spark, tokenizer_path)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition.value, remembered)
        return pa.array([len(ids) // 4 for _, part in slices(texts) for ids in encoder.encode([t or "" for t in part.to_pylist()])], pa.int64())

    return count(text)


def _id_counts(tokens: DataFrame, id_type: str) -> np.ndarray:
    """How often each id occurs; the driver gets one row per id of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                part = np.bincount(np.frombuffer(ids.as_buffer(), dtype=id_type))
                if len(part) > len(total):
                    total = np.pad(total, (0, len(part) - len(total)))
                total[:len(part)] += part
        found = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, dtype=np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      block_tokens: int = 1 << 20) -> None:
    """Tokenize `docs` (doc_id, text) and write a token folder.

    Blocks follow ascending doc_id, null first; equal ids follow their tokens. A block
    takes whole documents until it has `block_tokens` ids, so only a longer document
    makes a longer block. An empty table gives a folder without blocks.
    """
    from tokenizers import Tokenizer

    largest = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values())
    id_bytes = 2 if largest < 1 << 16 else 4  # ids are written and shuffled once before they are coded
    tokens = written(tokenize(docs, tokenizer_path, end_id, id_bytes), "token-ids")
    table = frequency_table(_id_counts(tokens, f"<u{id_bytes}"))
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"id": pa.array(range(len(table.share)), pa.int64()),
                                    "slots": pa.array(table.share.astype(np.int64))})
                          ).coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size, done = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype=f"<u{id_bytes}").astype("<u4")
            words, states = encode(ids, shared.value)
            row = {"part": TaskContext.get().partitionId(), "part_start": done, "n_tokens": size,
                   "doc_ids": doc_ids, "doc_tokens": [len(t) // id_bytes for t in texts],
                   "ids_crc32": zlib.crc32(ids.tobytes()), "words": words, "states": states}
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.int64(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                doc_ids.append(doc_id)
                texts.append(ids.as_py())
                size += len(texts[-1]) // id_bytes
                if size >= block_tokens:
                    yield block()
                    done, doc_ids, texts, size = done + size, [], [], 0
        if texts:
            yield block()

    with shuffles_dropped(spark):
        (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
         .mapInArrow(run, _BLOCKS).write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document of a token folder.

    `start` counts the ids of all documents before it, `ids` are little-endian 32-bit
    integers. A block whose ids do not match their checksum raises an error.
    """
    shares = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()["slots"].to_numpy()
    shared = spark.sparkContext.broadcast(table_from_shares(shares))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    before, starts = 0, [(-1, 0)]
    for part, size in sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect()):  # a row per writing task
        starts.append((part, before))
        before += size
    starts = spark.sparkContext.broadcast(dict(starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        slots = table.slots()
        for batch in batches:
            for row in range(len(batch)):
                part, part_start, size, doc_ids, doc_tokens, crc, words, states = (
                    column[row].as_py() for column in batch.columns)
                raw = decode(words, states, size, table, slots).astype("<u4").tobytes()
                if zlib.crc32(raw) != crc:
                    raise ValueError(f"damaged block at token {starts.value[part] + part_start}")
                ends = np.cumsum(doc_tokens)
                begins = ends - doc_tokens
                yield pa.record_batch({
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": pa.array(begins + starts.value[part] + part_start, pa.int64()),
                    "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(begins, ends, strict=True)], pa.binary())})

    return blocks.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def document_tokens(spark: SparkSession, extract_dir: str, tokenizer_path: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of all documents of a folder, read back from
    a token folder written for them, with `default_tokenizer` unless another is given."""
    path = tokenizer_path or default_tokenizer()
    folder = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{extract_dir}/documents.parquet"), folder, path, end_id)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
