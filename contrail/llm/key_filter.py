"""A filter of fixed size that marks the rows whose key may be in a set.

It spares joins from shuffling rows that have no partner. Other rows may be marked as well,
the more the larger the set, so a join still has to follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 26


def mark_known(rows: DataFrame, keys: DataFrame, *columns: str, name: str = "_known") -> DataFrame:
    """`rows` with a boolean column `name`, true wherever `keys` holds the row's `columns`.

    The set is kept as 2^26 bits, 4,096 of them in a row, whatever the number of keys. So
    the table that is broadcast to all machines takes under 10 MB.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(1 << _BITS))
    bit = F.expr("shiftleft(1L, cast(_place & 63 AS int))")
    words = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    table = (words.groupBy(F.shiftright("_word", 6).alias("_line"))
             .agg(F.map_from_entries(F.collect_list(F.struct(F.expr("cast(_word & 63 AS int)"), "_bits"))).alias("_found"))
             .select("_line", F.expr("transform(sequence(0, 63), i -> coalesce(_found[i], 0L))").alias("_words")))
    word = F.get("_words", F.expr("cast(shiftright(_place, 6) & 63 AS int)"))
    return (rows.withColumn("_place", place).withColumn("_line", F.shiftright("_place", 12)).join(F.broadcast(table), "_line", "left")
            .withColumn(name, F.coalesce(word.bitwiseAND(bit) != 0, F.lit(False))).drop("_place", "_line", "_words"))


def maybe_known(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The rows that `mark_known` marks."""
    return mark_known(rows, keys, *columns).where("_known").drop("_known")
