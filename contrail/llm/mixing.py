"""Mix text sources to target weights.

How much of each source is wanted follows from weights and the sources' sizes. Which
documents are taken follows from a hash of the document id: a document is taken once
more than the whole copies if its hash lies below its source's threshold. The
threshold is found on sums per source and hash bucket; only the bucket that holds it is
split further, so no source is ever sorted, and reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import written
from contrail.llm.words import WORD_PATTERN

_LEVEL_BITS, _LEVELS = 12, 4


def word_count(text: str = "text") -> Column:
    """Number of words in a text, 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the weights in turn. Together they get
    `share` of all sizes in proportion to their weights, but none more than
    `max_repeats` times its own size; what a source cannot take goes to the others by
    weight. With sources ordered by how soon they fill up, the common level per weight
    is the largest of those that leave each source in turn the first unfilled one.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    capped = (sources.withColumn("_weight", weight.cast("double"))
              .withColumn("_cap", F.col("source_size") * float(max_repeats)))
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    filled = F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * share - F.coalesce(filled, F.lit(0.0))) / left
    return (capped.withColumn("_level", level).withColumn("_level", F.max("_level").over(whole))
            .select("source", "source_size",
                    F.least("_cap", F.col("_level") * F.col("_weight")).alias("target")))


def _source_key(source: str = "source") -> Column:
    """A join key under which null equals null and nothing else."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def _bucket(level: int, doc_id: str, seed: int) -> Column:
    shift = 64 - _LEVEL_BITS * (level + 1)
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), shift).bitwiseAND((1 << _LEVEL_BITS) - 1)


def hash_thresholds(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """(_key, copies, threshold, source_size, target) per source.

    `sizes` holds (doc_id, source, size). Each source is taken `copies` times whole and
    its documents with a hash prefix below `threshold` once more. Every level sums sizes
    per hash bucket and keeps the bucket in which the wanted size is reached; the last
    bucket is taken if that brings the sum nearer to the target.
    """
    state = targets.select(
        _source_key().alias("_key"), "source_size", "target",
        F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("copies"),
        F.lit(0).cast("long").alias("threshold"))
    state = state.withColumn("_wanted", F.col("target") - F.col("copies") * F.col("source_size"))
    rows = sizes.select(_source_key().alias("_key"), "size",
                        *[_bucket(i, "doc_id", seed).alias(f"_b{i}") for i in range(_LEVELS)])
    path = []
    for level in range(_LEVELS):
        inside = rows if not path else rows.join(
            state.select("_key", *[F.col(f"_at{i}").alias(f"_b{i}") for i in path]),
            ["_key", *[f"_b{i}" for i in path]])
        sums = inside.groupBy("_key", F.col(f"_b{level}").alias("_b")).agg(F.sum("size").alias("_sum"))
        so_far = Window.partitionBy("_key").orderBy("_b")
        cut = (sums.withColumn("_end", F.sum("_sum").over(so_far)).join(state.select("_key", "_wanted"), "_key")
               .where(F.col("_end") > F.col("_wanted")).groupBy("_key")
               .agg(F.min_by(F.struct("_b", "_sum", (F.col("_end") - F.col("_sum")).alias("_below")), "_b").alias("_cut")))
        state = (state.join(cut, "_key", "left")
                 .withColumn(f"_at{level}", F.col("_cut._b"))
                 # A source whose wanted part ends with this bucket range takes all of it.
                 .withColumn("threshold", F.shiftleft("threshold", _LEVEL_BITS)
                             + F.coalesce("_cut._b", F.lit(0)))
                 .withColumn("_last", F.coalesce("_cut._sum", F.lit(0)))
                 .withColumn("_wanted", F.col("_wanted") - F.coalesce("_cut._below", F.lit(0))).drop("_cut"))
        state = written(state, "mix-thresholds")
        path.append(level)
    nearer = F.col("_last") - F.col("_wanted") < F.col("_wanted")
    return state.select("_key", "copies", "source_size", "target",
                        (F.col("threshold") + nearer.cast("long")).alias("threshold"))


def times_taken(thresholds_copies: Column, threshold: Column, seed: int = 0, doc_id: str = "doc_id") -> Column:
    """How often a document is taken, given its source's row of `hash_thresholds`."""
    prefix = reduce(lambda a, b: F.shiftleft(a, _LEVEL_BITS) + b,
                    [_bucket(i, doc_id, seed) for i in range(_LEVELS)])
    return thresholds_copies + (prefix < threshold).cast("long")


def mixed_sizes(docs: DataFrame, seed: int = 0, **rule) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per document.

    `taken` is the number of words the mix takes of the document, repeats counted.
    Rows with the same id are taken alike. A null text has size 0; null is a source of
    its own; an empty table gives an empty result. `rule` goes to `source_targets`.
    """
    sizes = written(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    chosen = hash_thresholds(sizes, source_targets(sizes, **rule), seed)
    return (sizes.withColumn("_key", _source_key()).join(chosen, "_key")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken(F.col("copies"), F.col("threshold"), seed)).alias("taken")))


def mix(docs: DataFrame, seed: int = 0, **rule) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged."""
    sizes = written(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    chosen = hash_thresholds(sizes, source_targets(sizes, **rule), seed)
    rows = docs.select(F.struct("*").alias("_row"), _source_key().alias("_key"), F.col("doc_id").alias("_id"))
    copies = times_taken(F.col("copies"), F.col("threshold"), seed, "_id")
    return (rows.join(chosen, "_key")
            .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), copies + 1)).alias("_copy"), copies.alias("_n"))
            .where("_copy <= _n").select("_row.*"))


def document_mix(spark, extract_dir: str) -> DataFrame:
    """Mix all documents of a folder to the default weights."""
    return mixed_sizes(spark.read.parquet(f"{extract_dir}/documents.parquet"))
