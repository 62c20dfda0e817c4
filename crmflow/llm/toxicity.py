"""Scoring texts for toxicity with a learned lexicon and tolerance for misspelling.

Terms, and stems that many terms share, are learned from labelled texts. An
automaton that accepts every word within one edit of a term is built from the
lexicon's trie and runs over all words at once. A hit's weight depends on its
surroundings: inside quotation marks it counts as quoted speech, next to other
hits as abuse. A small logistic model turns the sums into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.words import split_runs, text_slices

MOST_TERMS = 1_000       # terms kept, strongest first
STEM_LENGTHS = range(4, 9)
FUZZY_BYTES = 5          # shorter terms must match exactly
WINDOW_BYTES = 80        # surroundings of a hit, to either side
PENALTY = 0.01           # of squared weights in the logistic model

QUOTES = "“”„‟«»‹›‘’"
NOT_IN_WORDS = r"[\x00-/:-@\[-`{-\x7f]+"
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())


def plain(text: Column) -> Column:
    """Lower case, with every quotation mark as the straight one."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), QUOTES, '"' * len(QUOTES))


def learn_terms(sample: DataFrame) -> list[tuple[str, bool, float]]:
    """Terms (text, is_stem, weight) that mark toxic texts, from a sample with text and toxic.

    A term counts if chance alone would not give one as telling among all words,
    and nearly all texts with it are toxic. A stem needs three words.
    """
    total, toxic = sample.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    if not toxic or toxic == total:
        return []
    words = (sample.select("toxic", F.explode(F.array_distinct(F.split(plain(F.col("text")), NOT_IN_WORDS))).alias("term"))
             .where("term != ''").groupBy("term").agg(F.count_if("toxic").alias("t"), F.count(F.lit(1)).alias("n")))
    stems = (words.withColumn("stem", F.explode(F.array(*[F.when(F.length("term") > k, F.substring("term", 1, k)) for k in STEM_LENGTHS])))
             .where("stem is not null").groupBy("stem").agg(F.sum("t").alias("t"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
             .where("words >= 3").select(F.col("stem").alias("term"), "t", "n", F.lit(True).alias("is_stem")))
    base = toxic / total
    share = F.col("t") / F.col("n")
    clean = F.col("n") - F.col("t")
    evidence = F.col("t") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0)
    candidates = words.select("term", "t", "n", F.lit(False).alias("is_stem")).unionByName(stems).where("t >= 3").withColumn("evidence", evidence)
    best = (candidates.where((share >= 0.95) & (F.col("evidence") >= 2 * float(np.log(max(total, 2)))))
            .orderBy(F.desc("evidence"), "term", "is_stem").limit(MOST_TERMS).collect())
    weigh = lambda t, n: float(np.log((t + 0.5) / (toxic + 1)) - np.log((n - t + 0.5) / (total - toxic + 1)))
    kept = {(r.term, r.is_stem): weigh(r.t, r.n) for r in best}
    short = sorted((t for t, is_stem in kept if is_stem), key=len)
    covered = lambda t, is_stem: any(t.startswith(s) and (t != s or not is_stem) for s in short)
    return sorted((t, is_stem, w) for (t, is_stem), w in kept.items() if not covered(t, is_stem))


@dataclass
class Automaton:
    """A table of steps over byte classes; what each state accepts is a term number or -1."""

    classes: np.ndarray
    steps: np.ndarray    # state 0 is the dead end, state 1 the start
    exact: np.ndarray
    misspelt: np.ndarray


def build_automaton(terms: list[tuple[str, bool, float]]) -> Automaton:
    """Accept each term, and every word one inserted, dropped or changed byte away from it.

    The automaton is the trie walked with up to one edit, made deterministic: a
    state is the set of trie nodes that a prefix can have reached, with the edits
    spent. The first byte must be right. A stem accepts whatever follows it.
    """
    children, ends = [{}], {}
    for k, (term, is_stem, _) in enumerate(terms):
        node = 0
        for b in term.encode():
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
            node = children[node][b]
        ends.setdefault(node, []).append((k, is_stem, len(term.encode())))
    used = sorted({b for c in children for b in c})
    classes = np.zeros(256, np.int64)
    classes[used] = np.arange(1, len(used) + 1)

    def close(pairs):
        """Add nodes reached by dropping a byte of the term, and stems that are complete."""
        full = set(pairs)
        for node, edits in pairs:
            if node >= 0 and not edits and node:
                full |= {(child, 1) for child in children[node].values()}
        for node, edits in list(full):
            if node > 0:
                full |= {(-k - 1, edits) for k, is_stem, n in ends.get(node, ()) if is_stem and (not edits or n >= FUZZY_BYTES)}
        return frozenset(p for p in full if p[1] == 0 or (p[0], 0) not in full)

    def step(state, b):
        after = set()
        for node, edits in state:
            if node < 0:
                after.add((node, edits))
                continue
            if b in children[node]:
                after.add((children[node][b], edits))
            if node and not edits:
                after |= {(child, 1) for byte, child in children[node].items() if byte != b} | {(node, 1)}
        return close(after)

    start = frozenset({(0, 0)})
    numbers, queue, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for state in queue:
        row = []
        for b in [-1, *used]:
            after = step(state, b)
            if after not in numbers:
                numbers[after] = len(queue)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)

    def accepted(state, edits):
        found = [-node - 1 for node, e in state if node < 0 and e == edits]
        found += [k for node, e in state if node > 0 and e == edits for k, is_stem, n in ends.get(node, ()) if not edits or n >= FUZZY_BYTES]
        return max(found, key=lambda k: (terms[k][2], -k), default=-1)

    return Automaton(classes, np.array(rows), np.array([accepted(s, 0) for s in queue]), np.array([accepted(s, 1) for s in queue]))


def run_automaton(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The state each word ends in. Words drop out once no term can follow."""
    final, alive, state, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), np.ones(len(starts), np.int64), starts
    while len(alive):
        state = automaton.steps[state, automaton.classes[data[at]]]
        at = at + 1
        done = at == ends[alive]
        final[alive[done]] = state[done]
        go = ~done & (state > 0)
        alive, state, at = alive[go], state[go], at[go]
    return final


FEATURES = ["direct", "misspelt", "quoted"]


def measure(terms: list[tuple[str, bool, float]], automaton: Automaton):
    """A task that sums the weights of each text's hits: direct, misspelt and quoted ones."""
    weights = np.array([w for *_, w in terms] + [0.0])

    def task(batches):
        for part in text_slices(batches):
            words = split_runs(part.column("text"), BREAKS)
            state = run_automaton(automaton, words.data, words.starts, words.ends)
            exact, near = automaton.exact[state], automaton.misspelt[state]
            hit = np.flatnonzero((exact >= 0) | (near >= 0))
            is_exact, doc = exact[hit] >= 0, words.text[hit]
            weight = weights[np.where(is_exact, exact[hit], near[hit])]
            # Quoted: an odd number of marks before the hit in its text, the last and the next one close by.
            marks = np.flatnonzero(words.data == ord('"'))
            before = np.searchsorted(marks, words.starts[hit])
            own = before - np.searchsorted(marks, words.offsets[doc])
            fence = np.concatenate(([-1 << 40], marks, [1 << 40]))
            quoted = ((own % 2 == 1) & (words.starts[hit] - fence[before] <= WINDOW_BYTES)
                      & (fence[before + 1] - words.ends[hit] <= WINDOW_BYTES) & (fence[before + 1] < words.offsets[doc + 1]))
            # Other hits close by in the same text make abuse likelier than mention. Texts are moved apart for that.
            place = words.starts[hit] + doc * (WINDOW_BYTES + 1)
            close = np.searchsorted(place, place + WINDOW_BYTES, "right") - np.searchsorted(place, place - WINDOW_BYTES)
            weight = weight * np.where(quoted, 1.0, 1 + 0.1 * np.minimum(close - 1, 5))
            total = lambda chosen: pa.array(np.bincount(doc[chosen], weight[chosen], minlength=part.num_rows).astype(float))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), total(is_exact & ~quoted),
                                              total(~is_exact & ~quoted), total(quoted)], ["doc_id", *FEATURES])
    return task


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (the constant last) of a logistic model, by Newton steps with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + PENALTY * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + PENALTY * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass
class ToxicityModel:
    terms: list[tuple[str, bool, float]]
    automaton: Automaton
    weights: np.ndarray  # of the features and the constant


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn terms and feature weights from a sample of labelled texts (doc_id, text, toxic as boolean).

    The sample's feature sums pass through the driver, so it must be of bounded
    size. Quoted hits weigh at most half of direct ones,
    whatever the sample says. Without texts of both kinds every score is the
    share of toxic ones.
    """
    sample = labelled.select("doc_id", "text", "toxic").where("toxic is not null")
    terms = learn_terms(sample)
    automaton = build_automaton(terms)
    measured = (sample.select("doc_id", plain(F.col("text")).alias("text"))
                .mapInArrow(measure(terms, automaton), _schema()).join(sample.select("doc_id", "toxic"), "doc_id").toArrow())
    x = np.column_stack([np.log1p(measured.column(c).to_numpy()) for c in FEATURES]) if measured.num_rows else np.zeros((1, 3))
    y = measured.column("toxic").to_numpy().astype(float) if measured.num_rows else np.zeros(1)
    weights = fit_logistic(x, y)
    weights[2] = min(weights[2], weights[0] / 2) if x[:, 2].any() else weights[0] / 4
    weights[1] = weights[1] if x[:, 1].any() else weights[0] / 2
    return ToxicityModel(terms, automaton, weights)


def _schema() -> str:
    return "doc_id long, " + ", ".join(f"{c} double" for c in FEATURES)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, the three sums and a score from 0 to 1 (toxic) for every document (doc_id, text).

    NULL and empty texts get the score of a text without hits.
    """
    found = docs.select("doc_id", plain(F.col("text")).alias("text")).mapInArrow(measure(model.terms, model.automaton), _schema())
    logit = sum((F.log1p(c) * float(w) for c, w in zip(FEATURES, model.weights)), F.lit(float(model.weights[-1])))
    return found.withColumn("score", 1 / (1 + F.exp(-logit)))
