"""Grouping spelling variants of the words of a corpus.

Two words are near if one code point inserted, deleted or replaced turns one
into the other. As sets of (letter, occurrence) they then differ in at most two
elements. Letters fall into four parts, so at least two parts agree: each word
gets one signature for every two parts, made of its sorted letters there, and
near words meet in a plain equi-join on signatures. One edit also leaves the
first or the last half as it is, which splits the signatures of words made of the
same letters without losing a pair. Pairs that meet are compared by edit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.operators.graph import resolve_chains
from crmflow.session import stored

PARTS, MOST_DIFFERENT = 4, 2
LETTER_RUN = "([a-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5  # an edit of a shorter word may touch both its ends


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts: doc_id and word, with A-Z in lower case. NULL texts have none."""
    lower = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTER_RUN), F.lit(1))).alias("word"))


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 3) -> DataFrame:
    """word and n for every word of that many code points that occurs that often; NULL is no word."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def with_signatures(words: DataFrame) -> DataFrame:
    """word and n once for each of its signatures; words with two elements' difference share at least one."""
    choices = [sum(1 << part for part in chosen) for chosen in combinations(range(PARTS), PARTS - MOST_DIFFERENT)]
    letters = words.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
    part = lambda letter: F.element_at(F.array(*[F.lit(1 << p) for p in range(PARTS)]), F.ascii(letter) % PARTS + 1)
    projection = lambda choice: F.xxhash64(choice, F.array_join(
        F.filter("letters", lambda letter: part(letter).bitwiseAND(choice) > 0), ""))
    projected = letters.select("word", "n", F.explode(F.transform(F.array(*map(F.lit, choices)), projection)).alias("p"))
    # The halves are those of the longer word of a pair: this one, or one with a letter more.
    lengths = [F.length("word") + more for more in (0, 1)]
    halves = [F.xxhash64("p", length, F.lit(end), half(F.col("word"), F.floor(length / 2).cast("int")))
              for length in lengths for end, half in enumerate((F.left, F.right))]
    return projected.select("word", "n", F.explode(F.array(*halves)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every near pair, once: word, n, other and other_n."""
    signed = with_signatures(words)
    a, b = signed.alias("a"), signed.alias("b")  # the same rows on both sides, so Spark shuffles them once
    pairs = (a.join(b, F.col("a.signature") == F.col("b.signature"))
             .where("a.word < b.word and levenshtein(a.word, b.word, 1) = 1")
             .select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct())
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))).alias("p")).select("p.*")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 3,
                      times: int = 2) -> DataFrame:
    """The usual form of every word that occurs often enough.

    ``words`` has one row per occurrence in column ``word``; other columns and
    NULLs are ignored. Returns word, form (its near word with the largest count,
    ties to the smaller one, if it occurs at least ``times`` as often; else
    NULL), root (the word reached by following forms; itself if it has none), n,
    n_near (near words) and form_n. No words give no rows. ``least_length``
    can't go below 5, where the signatures stop being complete.
    """
    if least_length < LEAST_LENGTH or times < 2:
        raise ValueError(f"words need at least {LEAST_LENGTH} code points, forms at least twice the count")
    counted = stored(frequent_words(words, least_length, least_count), "frequent-words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(counted).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best"))
    near = stored(near.select("word", "n_near", usual["other"].alias("form"), (-usual["rank"]).alias("form_n")),
                  "near-words")
    roots = resolve_chains(near.select(F.col("word").alias("node"), F.col("form").alias("target")))
    return (counted.join(near, "word", "left").join(roots.select(F.col("node").alias("word"), "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
