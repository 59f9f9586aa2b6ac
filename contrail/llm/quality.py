"""Quality rules whose cutoffs keep false rejections below a set rate.

Each rule rejects texts in which some share is too high. Documents labelled good show,
per language, how many good ones a cutoff would reject; an exact binomial bound turns
that count into a guarantee for unseen good documents. Only cutoffs with the guarantee
are used, and a language with too few labels to give one loses nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import written

# What each rule measures; all are shares of a text's words or lines.
SHARES = {
    "symbols": "n_symbols / n_words",
    "dup_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
}

_SPACE = r"[\\x20\\x09-\\x0D]"


def measures(docs: DataFrame, *keep: str) -> DataFrame:
    """(doc_id, keep..., n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words) for every whole text; a null text has no words.

    Repeated words are found by sorting one number per three-word window: a hash whose
    lowest bits are replaced by the window's position. Equal hashes then stand side by
    side and still say where they come from.
    """
    words = docs.selectExpr(
        "doc_id", *keep, "coalesce(text, '') AS _text",
        f"array_remove(split(coalesce(text, ''), '{_SPACE}+'), '') AS _words")
    counted = words.selectExpr(
        "doc_id", *keep, "cast(size(_words) AS bigint) AS n_words",
        "cast(char_length(array_join(_words, '')) AS bigint) AS word_chars",
        r"cast(regexp_count(_text, '[#*$%&|<>]') AS bigint) AS n_symbols",
        f"filter(split(_text, '\\n'), x -> x RLIKE '[^\\\\x20\\\\x09-\\\\x0D]') AS _lines",
        "cast(ceil(log2(size(_words) + 1)) AS int) AS _bits",
        """CASE WHEN size(_words) < 3 THEN array() ELSE transform(sequence(0, size(_words) - 3),
             i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END AS _hashes""")
    placed = counted.selectExpr(
        "*", """sort_array(transform(_hashes, (h, i) ->
                  shiftleft(shiftright(h, _bits), _bits) | cast(i AS bigint))) AS _sorted""")
    repeated = placed.selectExpr(
        "*", """sort_array(transform(
             filter(_sorted, (x, i) -> shiftright(x, _bits) = shiftright(get(_sorted, i + 1), _bits)
                                    OR shiftright(x, _bits) = shiftright(get(_sorted, i - 1), _bits)),
             x -> x & (shiftleft(1L, _bits) - 1))) AS _places""")
    # Each repeated window adds those of its three words that the one before left out.
    return repeated.selectExpr(
        "doc_id", *keep, "n_words", "word_chars", "n_symbols", "cast(size(_lines) AS bigint) AS n_lines",
        "cast(size(_lines) - size(array_distinct(_lines)) AS bigint) AS n_dup_lines",
        """aggregate(_places, named_struct('n', 0L, 'last', -3L),
             (a, x) -> named_struct('n', a.n + least(3L, x - a.last), 'last', x), a -> a.n) AS n_repeat_words""")


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3)))
    product = x
    for i in range(1, 8):
        product = product * (x + i)
    return series - F.log(product)


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """P(X <= failures) for X binomial with `trials` and `rate`, 1 from the mean on.

    Terms are summed from the largest down until they no longer count.
    """
    k, n = failures.cast("double"), trials.cast("double")
    first = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                  + k * math.log(rate) + (n - k) * math.log1p(-rate))
    steps = F.sequence(F.lit(0), F.least(k, 50 + 12 * F.sqrt(k)).cast("int"))
    step = F.aggregate(
        steps, F.struct(first.alias("term"), F.lit(0.0).alias("total")),
        lambda a, j: F.struct(
            (a["term"] * (k - j) * (1 - rate) / ((n - k + j + 1) * rate)).alias("term"),
            (a["total"] + a["term"]).alias("total")),
        lambda a: a["total"])
    return F.when(k >= n * rate, 1.0).otherwise(step)


def certified_cutoffs(labelled: DataFrame, false_rejections: float = 0.05,
                      confidence: float = 0.95, steps: int = 20) -> DataFrame:
    """(stratum, symbols, dup_lines, repeats): the cutoff of each rule, or null for none.

    `labelled` holds (stratum, good, symbols, dup_lines, repeats). Each rule may reject an
    equal part of `false_rejections` of the good documents of a stratum. A cutoff counts
    as safe if so few rejected good documents would be less likely than 1 - `confidence`,
    divided by the number of cutoffs tried, were its true rate any higher. Of the safe
    cutoffs the one that rejects the most bad documents beyond good ones is used, the
    mildest of equals; none is used if that would reject no bad document.
    """
    rate = false_rejections / len(SHARES)
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("share")) for name in SHARES])
    bins = (labelled.select("stratum", "good", F.inline(shares))
            .groupBy("stratum", "rule", F.least(F.ceil(F.col("share") * steps), F.lit(steps)).alias("bin"))
            .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    grid = (bins.groupBy("stratum", "rule").agg(F.sum("good").alias("trials"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("cutoff")))
    tried = (grid.join(bins.withColumnRenamed("good", "_good"), ["stratum", "rule"])
             .groupBy("stratum", "rule", "cutoff", "trials")
             .agg(F.sum(F.when(F.col("bin") > F.col("cutoff"), F.col("_good")).otherwise(0)).alias("failures"),
                  F.sum(F.when(F.col("bin") > F.col("cutoff"), F.col("bad")).otherwise(0)).alias("caught")))
    tests = F.count(F.lit(1)).over(Window.partitionBy())
    safe = (tried.withColumn("_tests", tests)
            .where(binomial_tail(F.col("failures"), F.col("trials"), rate) <= (1 - confidence) / F.col("_tests"))
            .where("caught > failures"))
    best = safe.groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct(F.col("caught") - F.col("failures"), F.col("cutoff"))).alias("cutoff"))
    return best.groupBy("stratum").agg(*[
        (F.max(F.when(F.col("rule") == name, F.col("cutoff"))) / steps).alias(name) for name in SHARES])


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
          **risk) -> DataFrame:
    """(doc_id, the measures, base_failed, kept) for every document.

    `base_failed` marks texts with under `min_words` words or more than
    `max_repeated_percent` of their words in repeated windows. Others are kept unless a
    certified cutoff of their language (`lang`, null being one) rejects them. `labels`
    holds (doc_id, quality), 1 for good; null labels are left out and a document with
    several is good only if all say so. Without labels the base rules alone decide.
    """
    measured = written(measures(docs, "lang"), "quality-measures")
    shares = [F.coalesce(F.try_divide(*[F.col(c) for c in text.split(" / ")]), F.lit(0.0)).alias(name)
              for name, text in SHARES.items()]
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    judged = measured.select("*", *shares, F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("stratum"),
                             failed.alias("base_failed"))
    good = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    cutoffs = certified_cutoffs(judged.where("NOT base_failed").join(good, "doc_id"), **risk)
    limits = cutoffs.select("stratum", *[F.col(name).alias(f"_{name}") for name in SHARES])
    beyond = F.lit(False)
    for name in SHARES:
        beyond = beyond | F.coalesce(F.col(name) > F.col(f"_{name}"), F.lit(False))
    return judged.join(limits, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~beyond).alias("kept"))


def document_quality(spark, extract_dir: str) -> DataFrame:
    """Judge all documents of a folder with its quality labels."""
    return judge(spark.read.parquet(f"{extract_dir}/documents.parquet"),
                 spark.read.parquet(f"{extract_dir}/labels.parquet"))
