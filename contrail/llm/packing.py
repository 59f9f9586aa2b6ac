"""Length buckets and token-budget batches for training.

Documents of one batch are padded to their bucket's length. Dynamic programming over
the histogram of all lengths chooses the bucket lengths that waste the least padding;
inside a bucket, batches are filled up to a budget of padded length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.mixing import word_count
from contrail.llm.tables import written
from contrail.llm.token_files import default_tokenizer, token_count


def grid_length(length: Column) -> Column:
    """Lengths as the histogram sees them: exact up to 1,024, then rounded up to one of
    512 steps per doubling. Bounds the histogram whatever the longest document."""
    step = F.when(length <= 1024, F.lit(1.0)).otherwise(
        F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)) - 1)) - 9))
    return (F.ceil(length / step) * step).cast("long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths, ascending, with the least total padding.

    `lengths` are the distinct lengths, ascending. With cost[j] the padding of the best
    split of the first j lengths, one more bucket up to length j costs its length times
    its documents; subtracting all real lengths does not change which split is best.
    """
    documents = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    n = len(lengths)
    cost = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(buckets, n)):
        better, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (documents[j] - documents[:j])
            choice[j] = int(np.argmin(total))
            better[j] = total[choice[j]]
        cost = better
        choices.append(choice)
    found, j = [], n
    for choice in reversed(choices):
        found.append(int(lengths[j - 1]))
        j = choice[j]
    return found[::-1]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = 16,
         budget: int = 32_768, batches_per_task: int = 64) -> DataFrame:
    """All rows of `docs` with the columns length, bucket_length and batch_id.

    `length` defaults to the number of words. Rows of length 0 hold nothing to train on
    but are kept, in the bucket of the shortest. A document longer than `budget` fills a
    batch by itself, whole. Equal rows are packed like any others. Columns of `docs`
    with the names of the new ones are replaced; an empty table stays empty.

    The driver sees the histogram alone (under 20,000 rows for lengths up to 2^40). Each
    bucket is dealt by a hash of the rows' places in their files, whatever they hold, into parts
    of `batches_per_task` full batches, so a bucket with most of the rows is numbered by
    many tasks; a part's last batch may be short.
    """
    added = ("length", "bucket_length", "batch_id")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in added]).alias("_row"),
                       F.xxhash64(F.monotonically_increasing_id()).alias("_order"),
                       (word_count() if length is None else length).cast("long").alias("length"))
    rows = rows.withColumn("_grid", F.greatest(grid_length(F.coalesce("length", F.lit(0))), F.lit(1)))
    histogram = rows.groupBy("_grid").count().orderBy("_grid").collect()
    if not histogram:
        bounds, counts = [1], [0]
    else:
        lengths, sizes = (np.array(x, dtype=np.int64) for x in zip(*histogram, strict=True))
        bounds = bucket_lengths(lengths, sizes, buckets)
        counts = np.add.reduceat(sizes, np.searchsorted(lengths, [0, *[b + 1 for b in bounds[:-1]]])).tolist()
    fits = [max(1, budget // b) for b in bounds]
    parts = [max(1, -(-c // (f * batches_per_task))) for c, f in zip(counts, fits, strict=True)]
    bucket = F.lit(len(bounds) - 1)
    for i in reversed(range(len(bounds) - 1)):
        bucket = F.when(F.col("_grid") <= bounds[i], i).otherwise(bucket)
    per_bucket = [F.get(F.array(*[F.lit(int(x)).cast("long") for x in values]), F.col("_bucket"))
                  for values in (bounds, fits, parts)]
    place = F.row_number().over(Window.partitionBy("_bucket", "_part").orderBy("_order")) - 1
    return (rows.withColumn("_bucket", bucket).withColumn("bucket_length", per_bucket[0])
            .withColumn("_part", F.pmod(F.col("_order"), per_bucket[2]))
            .withColumn("batch_id", F.concat_ws("-", "bucket_length", "_part",
                                                F.floor(place / per_bucket[1])))
            .select("_row.*", *added))


def pack_by_tokens(docs: DataFrame, tokenizer_path: str, **rule) -> DataFrame:
    """`pack` with lengths and budget in tokens of the given tokenizer.

    Texts are tokenized once; `docs` is written with its counts before it is packed. Few
    pieces of text are remembered, as other steps of a job share the executors' memory.
    """
    columns = [docs[c] for c in docs.columns if c != "_tokens"]
    counted = written(docs.select(*columns, token_count(docs.sparkSession, "text", tokenizer_path, remembered=100_000).alias("_tokens")), "token-counts")
    return pack(counted, F.col("_tokens"), **rule).drop("_tokens")


def document_batches(spark, extract_dir: str) -> DataFrame:
    """Bucket and batch of every document of a folder, by its number of tokens."""
    docs = spark.read.parquet(f"{extract_dir}/documents.parquet")
    counted = written(docs.select("doc_id", token_count(spark, "text", default_tokenizer()).alias("_tokens")), "token-counts")
    return pack(counted, F.col("_tokens")).drop("_tokens")
