"""Finding passwords, keys and tokens in text, with DataFrame functions only.

Three patterns find secrets by their form. Besides them, two character models,
one of random strings and one of ordinary identifiers, compare how likely each
makes a long token's character pairs; a token that the random model explains
much better is reported too. The models are learned from labelled samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"       # a run of fewer than 16 characters holds no longer one
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "model"]

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SAMPLE_DOCUMENTS = 20_000  # documents from which samples are taken, about
BACK_OFF = 20              # weight of single characters against pairs, as a count
LEAST_RATIO = 12.0         # log-likelihood ratio of a reported token, in nats


def located(text: Column, pattern: str, kind: str, accept=None) -> Column:
    """Every match of a pattern as (start, stop, kind, match), in characters; ``accept`` drops some afterwards.

    What stands between the matches gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int,kind:string,match:string>>").alias("spans"))

    def step(a: Column, m: Column) -> Column:
        start = a["at"] + F.length(m["gap"])
        stop = start + F.length(m["match"])
        span = F.struct(start.alias("start"), stop.alias("stop"), F.lit(kind).alias("kind"), m["match"].alias("match"))
        return F.struct(stop.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    spans = F.when(text.rlike(pattern), F.aggregate(pairs, begin, step, lambda a: a["spans"])).otherwise(
        F.array().cast("array<struct<start:int,stop:int,kind:string,match:string>>"))
    return F.filter(spans, accept) if accept else spans


def assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 2)


def pattern_spans(text: Column) -> dict[str, Column]:
    return {"assign": located(text, ASSIGN, "assign", lambda s: F.length(assigned_value(s["match"])) >= 8),
            "access": located(text, ACCESS, "access"), "hex": located(text, HEX, "hex")}


def _pair_code(text: Column, i: Column) -> Column:
    """Number of the character pair that starts at place ``i`` (from 1)."""
    codes = [0] * 128
    for k, c in enumerate(ALPHABET):
        codes[ord(c)] = k
    table = F.lit(codes)
    code = lambda at: F.element_at(table, F.ascii(F.substring(text, at, F.lit(1))) + 1)
    return code(i) * len(ALPHABET) + code(i + 1)


def train_character_models(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of every character pair, from samples with text and is_secret.

    Each model is a Markov chain over the alphabet; after rarely seen characters
    it leans on how common the next one is anywhere.
    None if either kind has no sample. Only the table of pairs reaches the driver.
    """
    size = len(ALPHABET)
    pairs = samples.where(F.length("text") > 1).select("is_secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text") - 1), lambda i: _pair_code(F.col("text"), i))).alias("pair"))
    counts = {True: [0] * size ** 2, False: [0] * size ** 2}
    for r in pairs.groupBy("is_secret", "pair").count().collect():
        counts[r.is_secret][r.pair] = r["count"]
    if not all(map(any, counts.values())):
        return None

    def chances(pairs: list[int]) -> list[float]:
        after = [sum(pairs[a * size:(a + 1) * size]) for a in range(size)]
        alone = [(sum(pairs[b::size]) + 1) / (sum(pairs) + size) for b in range(size)]
        return [(pairs[p] + BACK_OFF * alone[p % size]) / (after[p // size] + BACK_OFF) for p in range(size ** 2)]

    return [math.log(a / b) for a, b in zip(chances(counts[True]), chances(counts[False]))]


def samples_from_patterns(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled samples from the documents themselves: values that a pattern found, and ordinary words,
    as they are and with a date behind them.

    They come from about ``documents`` documents, chosen by a hash of the text.
    """
    share = min(1.0, documents / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    text = F.col("text")
    spans = pattern_spans(text)
    secrets = F.concat(F.transform(spans["assign"], lambda s: F.regexp_extract(assigned_value(s["match"]), "[A-Za-z0-9+/_=-]+", 0)),
                       F.transform(F.concat(spans["access"], spans["hex"]), lambda s: s["match"]))
    plain = F.regexp_extract_all(F.regexp_replace(text, f"{ASSIGN}|{ACCESS}|{HEX}", " "), F.lit("[A-Za-z_-]{8,}"), F.lit(0))
    # Names often end in a date or number, which must not count as a sign of randomness.
    day = lambda word: F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.xxhash64(word), F.lit(12_000)).cast("int"))
    dated = F.transform(plain, lambda word: F.when(F.length(word) % 2 == 0, F.concat_ws("-", word, day(word).cast("string")))
                        .otherwise(F.concat_ws("_", word, F.date_format(day(word), "yyyyMMdd"))))
    labelled = lambda values, kind: F.transform(values, lambda v: F.struct(v.alias("text"), F.lit(kind).alias("is_secret")))
    return some.select(F.inline(F.concat(labelled(secrets, True), labelled(plain, False), labelled(dated, False))))


def find_secrets(docs: DataFrame, ratios: list[float] | None) -> DataFrame:
    """Every document (doc_id, text) with the secrets in it.

    Returns doc_id, pattern_spans and spans, arrays of start, stop (exclusive, in
    characters), kind and match by start and then kind. ``spans`` adds tokens
    that only the character models report and that touch no pattern's span.
    ``ratios`` comes from ``train_character_models``; None leaves them out.
    NULL and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    rank = lambda s: F.array_position(F.lit(KINDS), s["kind"])
    ordered = lambda spans: F.array_sort(spans, lambda a, b: F.when(
        F.struct(a["start"], rank(a)) < F.struct(b["start"], rank(b)), -1).otherwise(1))
    found = docs.select("doc_id", ordered(F.concat(*pattern_spans(text).values())).alias("pattern_spans"),
                        *([located(text, TOKEN, "model").alias("tokens")] if ratios else []))
    if not ratios:
        return found.withColumn("spans", F.col("pattern_spans"))
    table = F.lit(ratios)
    ratio = lambda token: F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                                      lambda total, i: total + F.element_at(table, _pair_code(token, i) + 1))
    apart = lambda t: ~F.exists("pattern_spans", lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"]))
    more = F.filter("tokens", lambda t: apart(t) & (ratio(t["match"]) >= LEAST_RATIO))
    return found.select("doc_id", "pattern_spans", ordered(F.concat("pattern_spans", more)).alias("spans"))
