"""Exact set-similarity join on character 3-grams (Jaccard), with prefix filtering.

Every name becomes the set of its character 3-grams (a name shorter than
three characters is one gram). Grams are ordered globally by how rarely they
occur; two sets with Jaccard >= t must share a gram within the first
``|s| - ceil(t * |s|) + 1`` grams of each set in that order. Only sets that
share such a gram are compared.

Where many sets share a gram, they are listed anew by that gram and the next
one they share, which lies at most one place further on, and so on until the
lists are short. So the number of comparisons follows the number of names, also
when names are made of few common parts. Pairs that are left are compared in
full, and no qualifying pair is lost. Equal sets are compared once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.session import stored


def trigram_set(name_col) -> F.Column:
    """Distinct character 3-grams of a text; texts shorter than 3 characters are one gram."""
    n = F.length(name_col)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(name_col, i, 3))
    return F.when(n < 3, F.array(name_col)).otherwise(F.array_distinct(grams))


def ranked_sets(sets: DataFrame) -> DataFrame:
    """``sets`` (set, grams) with ``n`` grams, rarest first, and 64 ``bits`` that sum them up.

    Each gram flips one bit, so two sets differ in at least as many grams as bits.
    """
    grams = sets.select("set", F.explode("grams").alias("gram"))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(gram), 64) AS int))")
    return (grams.join(freq, "gram").groupBy("set")
            .agg(F.array_sort(F.collect_list(F.struct("df", "gram")))["gram"].alias("grams"), F.bit_xor(bit).alias("bits"))
            .withColumn("n", F.size("grams")))


def candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Pairs set_a < set_b of ``ranked`` sets, among them every one with Jaccard similarity >= ``threshold``.

    A list is split while it is much longer than the number of keys that splitting gives each
    set, so that names that are all alike don't cost more than their pairs.
    """
    eps = 1e-9
    reach = (F.col("n") - F.ceil(F.lit(threshold - eps) * F.col("n")) + 1).cast("int")  # of the first shared gram
    rows = ranked.select("set", "n", "bits", F.lit(0).cast("long").alias("key"), F.lit(0).alias("at"), F.lit(1.0).alias("n_keys"))
    found, shared = [], 0
    while shared == 0 or not rows.isEmpty():
        shared += 1  # grams in a key; ``at`` is the place of the last one
        grams = F.slice("grams", F.col("at") + 1, F.greatest(reach + (shared - 1) - F.col("at"), F.lit(0)))
        rows = (rows.join(ranked.select("set", "grams"), "set")
                .withColumn("n_keys", F.col("n_keys") * (reach + shared - 1) / shared)
                .select("set", "n", "bits", "key", "at", "n_keys", F.posexplode(grams).alias("_i", "_gram"))
                .select("set", "n", "bits", F.xxhash64("key", "_gram").alias("key"), (F.col("at") + F.col("_i") + 1).alias("at"), "n_keys"))
        rows = stored(rows, "gram-keys")
        long = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("_sets"), F.avg(F.col("n_keys") * (reach + shared) / (shared + 1)).alias("_next"))
                .where(F.col("_sets") > 8 * F.col("_next")).select("key"))
        long = stored(long, "long-lists")
        # Sets that may have no further gram in common are compared before their list is split.
        last = F.lit(threshold - eps) * F.col("n") <= shared
        ready = rows.join(long, "key", "left_anti").unionByName(rows.where(last).join(long, "key", "left_semi"))
        a, b = (ready.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("set", "n", "bits", "at")]) for side in "ab")
        both = F.col("n_a") + F.col("n_b")
        most = shared + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
        differ = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
        found.append(a.join(b, "key").where(
            (F.col("set_a") < F.col("set_b")) & (most * (1 + threshold) >= both * threshold - eps)
            & (differ * (1 + threshold) <= both * (1 - threshold) + eps)).select("set_a", "set_b"))
        rows = rows.join(long, "key", "left_semi")
    return reduce(DataFrame.unionByName, found).distinct()


def similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id_a < id_b) whose gram sets have Jaccard similarity >= ``threshold``.

    ``items`` has columns ``id`` and ``grams`` (array of distinct strings).
    Returns id_a, id_b, similarity.
    """
    items = stored(items.where(F.size("grams") > 0).select("id", F.array_sort("grams").alias("grams")), "gram-sets")
    sets = stored(items.groupBy("grams").agg(F.min("id").alias("set"), F.count(F.lit(1)).alias("n_items")), "distinct-sets")
    ranked = stored(ranked_sets(sets), "ranked-sets")
    a, b = (ranked.select(F.col("set").alias(f"set_{side}"), F.col("grams").alias(f"g_{side}")) for side in "ab")
    common = F.size(F.array_intersect("g_a", "g_b"))
    alike = (candidate_pairs(ranked, threshold).join(a, "set_a").join(b, "set_b")
             .select("set_a", "set_b", (common / (F.size("g_a") + F.size("g_b") - common)).alias("similarity"))
             .where(F.col("similarity") >= F.lit(threshold)))
    equal = sets.where("n_items > 1").select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("similarity"))
    members = items.join(sets, "grams").select("set", "id")
    a, b = (members.select(F.col("set").alias(f"set_{side}"), F.col("id").alias(f"_{side}")) for side in "ab")
    return (alike.unionByName(equal).join(a, "set_a").join(b, "set_b")
            .where((F.col("set_a") != F.col("set_b")) | (F.col("_a") < F.col("_b")))
            .select(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"), "similarity"))


def prefix_length(size: int, threshold: float) -> int:
    """Number of leading grams two sets must overlap in for Jaccard >= threshold."""
    return size - math.ceil(threshold * size - 1e-9) + 1
