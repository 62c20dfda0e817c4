"""Scoring texts with a class-based bigram model.

Exchange clustering puts the most frequent words into classes so that a class
tells most about the next one. Every other word of the training texts then goes
to the class that its own neighbours fit best; while those are counted, and for
words never seen in training, words that end alike share a class. A text's probability is the product, over its
words and a closing end mark, of class transitions and of word probabilities
within the class, both smoothed. Word counts cover every training document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.words import run_hashes, split_runs, text_slices
from crmflow.session import stored

ITEM_WORDS = 512      # words clustered on their own
ENDINGS = 128         # items of all other words, until they have classes
CLASSES = 32
SHARED_WORDS = 200_000  # most frequent words, whose counts every task gets
END = np.uint64(1)    # fingerprint of the end mark
MERGE_AT = 1 << 21


def tokens_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, ending and document of each token; every document closes with an end mark."""
    words = split_runs(part.column("text"))
    last = words.data[words.ends - 1].astype(np.int64) if len(words.ends) else np.empty(0, np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2].astype(np.int64), 0) if len(words.ends) else last
    close = words.first[1:]
    ending = np.insert((last * 31 + (before | 32) * 7) % ENDINGS, close, 0)
    return (np.insert(run_hashes(words, fold=True), close, END), ending,
            np.insert(words.text, close, np.arange(part.num_rows)))


def count_words(batches):
    """A task that counts each word of its training texts once per task."""
    hashes, endings, counts, waiting = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), []

    def merged():
        every = np.concatenate([hashes, *[w[0] for w in waiting]])
        order = np.argsort(every)
        begins = np.flatnonzero(np.concatenate(([True], every[order][1:] != every[order][:-1])))[:len(every)]
        total = np.add.reduceat(np.concatenate([counts, *[w[2] for w in waiting]])[order], begins) if len(every) else counts
        return every[order][begins], np.concatenate([endings, *[w[1] for w in waiting]])[order][begins], total

    for part in text_slices(batches):
        h, ending, doc = tokens_of(part)
        learn = part.column("learn").to_numpy(zero_copy_only=False)[doc]
        h, at, n = np.unique(h[learn], return_index=True, return_counts=True)
        waiting.append((h, ending[learn][at], n))
        if sum(len(w[0]) for w in waiting) > MERGE_AT:
            (hashes, endings, counts), waiting = merged(), []
    hashes, endings, counts = merged()
    for at in range(0, len(hashes), 1 << 17):
        part = slice(at, at + (1 << 17))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[part].view(np.int64)), pa.array(endings[part]), pa.array(counts[part])],
                                         ["word", "ending", "n"])


@dataclass
class Lexicon:
    """The most frequent words, by fingerprint, with their counts and items."""

    words: np.ndarray
    counts: np.ndarray
    items: np.ndarray   # item of the word, or -1 if it goes with its ending

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return self.words[at] == hashes, at

    def items_of(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shared, at = self.find(hashes)
        own = np.where(shared, self.items[at], -1)
        return np.where(own >= 0, own, ITEM_WORDS + 1 + endings), shared, at


def make_lexicon(counts: DataFrame) -> Lexicon:
    top = counts.orderBy(F.desc("n"), "word").select("word", "n").limit(SHARED_WORDS).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    items = np.full(len(words), -1)
    own = np.flatnonzero(words != END)[:ITEM_WORDS]
    items[own] = np.arange(len(own))
    items[words == END] = ITEM_WORDS
    order = np.argsort(words)
    return Lexicon(words[order], n[order], items[order])


def count_item_pairs(lexicon: Broadcast):
    """A task that counts which item follows which in its training texts."""
    def task(batches):
        size = ITEM_WORDS + 1 + ENDINGS
        pairs = np.zeros(size * size, np.int64)
        for part in text_slices(batches):
            hashes, endings, doc = tokens_of(part)
            items = lexicon.value.items_of(hashes, endings)[0]
            learn = part.column("learn").to_numpy(zero_copy_only=False)[doc]
            # An end mark stands before the first word too: the one of the text before.
            previous = np.concatenate(([ITEM_WORDS], items[:-1]))
            pairs += np.bincount((previous * size + items)[learn], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array([r.tobytes() for r in pairs.reshape(size, size)])], ["item", "next"])
    return task


def sum_rows(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(r, np.int64) for r in rows.column("next").to_pylist())
    return pa.table({"item": rows.column("item")[:1], "next": pa.array([total.tobytes()])})


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Classes of items: each in turn moves to where the classes tell most about each other.

    The sum maximised is n(c,d) log n(c,d) over class pairs less n(c) log n(c) for either side.
    """
    gain = lambda x: x * np.log(np.maximum(x, 1))
    pairs = pairs.astype(float)
    out, into = pairs.sum(1), pairs.sum(0)
    rank = np.argsort(-(out + into), kind="stable")
    of = np.empty(len(pairs), int)
    of[rank] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for w in rank[(out + into)[rank] > 0]:
            right, left, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = of[w]
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            row, column, diagonal = table.sum(1) + left, table.sum(0) + right, np.diag(table)
            change = ((gain(table + right) - gain(table)).sum(1) + (gain(table + left[:, None]) - gain(table)).sum(0)
                      - (gain(diagonal + right) - gain(diagonal)) - (gain(diagonal + left) - gain(diagonal))
                      + gain(diagonal + right + left + own) - gain(diagonal))
            change -= gain(row + out[w]) - gain(row) + gain(column + into[w]) - gain(column)
            new = int(np.argmax(change))
            new = old if change[new] <= change[old] + 1e-9 else new
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            member[w], of[w], moved = np.eye(classes)[new], new, moved + (new != old)
        if not moved:
            break
    return of


def count_contexts(lexicon: Broadcast, classes: np.ndarray):
    """A task that counts, for words without an item of their own, the classes before and after them."""
    def task(batches):
        for part in text_slices(batches):
            hashes, endings, doc = tokens_of(part)
            items = lexicon.value.items_of(hashes, endings)[0]
            own = classes[items]
            # Every text closes with an end mark, which also stands before the next one's first word.
            slots = np.concatenate(([classes[ITEM_WORDS]], own[:-1])) * CLASSES + np.append(own[1:], 0)
            chosen = part.column("learn").to_numpy(zero_copy_only=False)[doc] & (items > ITEM_WORDS)
            h, slot = hashes[chosen], slots[chosen]
            order = np.lexsort((slot, h))
            h, slot = h[order], slot[order]
            begins = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (slot[1:] != slot[:-1]))))[:len(h)]
            yield pa.RecordBatch.from_arrays([pa.array(h[begins].view(np.int64)), pa.array(slot[begins].astype(np.int64)),
                                              pa.array(np.diff(np.append(begins, len(h))))], ["word", "slot", "n"])
    return task


def assign_classes(after: np.ndarray, before: np.ndarray):
    """A task that puts each word where it gains most, by the sum that the clustering maximises.

    ``after`` and ``before`` count, for each class of frequent words (rows), the classes next to them.
    """
    gain = lambda x: x * np.log(np.maximum(x, 1))

    def added(table, word, beside, n, words):
        keys, at = np.unique(word * CLASSES + beside, return_inverse=True)
        times = np.bincount(at, n, minlength=len(keys))
        kinds, kind = np.unique(np.stack([keys % CLASSES, times.astype(np.int64)]), axis=1, return_inverse=True)
        change = (gain(table[:, kinds[0]] + kinds[1]) - gain(table[:, kinds[0]])).T[kind.ravel()]
        begins = np.searchsorted(keys // CLASSES, np.arange(words))
        total = table.sum(1)
        return np.add.reduceat(change, begins) - gain(total + np.bincount(word, n, minlength=words)[:, None]) + gain(total)

    def task(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 15):
                part = batch.slice(at, 1 << 15)
                contexts, m = part.column("contexts"), part.num_rows
                word = np.repeat(np.arange(m), contexts.value_lengths().to_numpy())
                slot, n = (contexts.flatten().field(k).to_numpy() for k in (0, 1))
                change = added(after, word, slot % CLASSES, n, m) + added(before, word, slot // CLASSES, n, m)
                change[:, after.sum(1) == 0] = -np.inf
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(change.argmax(1))], ["word", "class"])
    return task


def list_rare_words(lexicon: Broadcast):
    """A task that lists each text's words outside the shared lexicon once."""
    def task(batches):
        for part in text_slices(batches):
            hashes, _, doc = tokens_of(part)
            rare = np.flatnonzero(~lexicon.value.find(hashes)[0])
            order = np.lexsort((hashes[rare], doc[rare]))
            h, d = hashes[rare][order], doc[rare][order]
            new = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])))[:len(h)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(d[new])), pa.array(h[new].view(np.int64))], ["doc_id", "word"])
    return task


def classify_tokens(lexicon: Broadcast, classes: np.ndarray):
    """A task that writes each text as the classes of its words, one byte each, and sums up their counts."""
    def task(batches):
        for part in text_slices(batches):
            hashes, endings, doc = tokens_of(part)
            shared, at = lexicon.value.find(hashes)
            own = np.where(shared, lexicon.value.items[at], classes[ITEM_WORDS + 1 + endings])
            counts = np.where(shared, lexicon.value.counts[at], 0)
            listed = part.column("rare").flatten()
            if len(listed):
                words, first = np.unique(listed.field(0).to_numpy().view(np.uint64), return_index=True)
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                found = ~shared & (words[place] == hashes)
                own = np.where(found, listed.field(2).to_numpy()[first][place], own)
                counts = np.where(found, listed.field(1).to_numpy()[first][place], counts)
            n = part.num_rows
            tokens = np.bincount(doc, minlength=n)
            bounds = np.concatenate(([0], np.cumsum(tokens))).astype(np.int32)
            coded = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds), pa.py_buffer(own.astype(np.uint8))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("learn"), pa.array(tokens), pa.array(np.bincount(doc, counts > 0, n).astype(np.int64)),
                 pa.array(np.bincount(doc, np.log10(counts + 1.0), n)), coded], ["doc_id", "learn", "n_tokens", "n_known", "logs", "classes"])
    return task


def class_steps(part: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class before each token, its own class, and its text."""
    coded = part.column("classes")
    own = np.frombuffer(b"".join(coded.to_pylist()), np.uint8).astype(np.int64)
    doc = np.repeat(np.arange(part.num_rows), pc.binary_length(coded).to_numpy())
    return np.concatenate(([end], own[:-1])), own, doc


def count_steps(end: int):
    """A task that counts which class follows which."""
    def task(batches):
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for part in batches:
            previous, own, _ = class_steps(part, end)
            total += np.bincount((previous * CLASSES + own)[:len(own)], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["slot", "n"])
    return task


def score_steps(end: int, scores: np.ndarray):
    """A task that adds up the scores of each text's class transitions."""
    def task(batches):
        for part in batches:
            previous, own, doc = class_steps(part, end)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "n_tokens", "n_known", "logs")),
                                              pa.array(np.bincount(doc, scores[previous[:len(own)], own], part.num_rows))],
                                             ["doc_id", "n_tokens", "n_known", "logs", "class_logs"])
    return task


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every document (doc_id, text); those where ``learn`` is true train the model.

    Returns per document: doc_id, n_tokens, n_known (seen in training),
    train_tokens, base_score (log10 probability with word counts alone, one added
    to each) and score (that of the class model). A-Z count as a-z; a NULL text
    is only an end mark. Without training documents all scores are those of an
    empty count table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(texts.mapInArrow(count_words, "word long, ending long, n long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    lexicon = make_lexicon(counts)
    if not len(lexicon.words):
        lexicon = Lexicon(np.array([END]), np.array([0]), np.array([ITEM_WORDS]))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    size = ITEM_WORDS + 1 + ENDINGS
    rows = (texts.mapInArrow(count_item_pairs(shared), "item long, next binary")
            .groupBy("item").applyInArrow(sum_rows, "item long, next binary").collect())
    pairs = np.zeros((size, size), np.int64)
    for r in rows:
        pairs[r.item] = np.frombuffer(r.next, np.int64)
    classes = exchange_clusters(pairs)

    frequent = np.arange(size) <= ITEM_WORDS
    member = np.eye(CLASSES)[classes]
    after, before = (member[frequent].T @ p[frequent] @ member for p in (pairs, pairs.T))
    assigned = (texts.mapInArrow(count_contexts(shared, classes), "word long, slot long, n long").repartition("word")
                .groupBy("word", "slot").agg(F.sum("n").alias("n"))
                .groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("contexts"))
                .mapInArrow(assign_classes(after, before), "word long, class long"))
    own = lexicon.items >= 0
    known = docs.sparkSession.createDataFrame(list(zip(lexicon.words[own].view(np.int64).tolist(), classes[lexicon.items[own]].tolist())),
                                              "word long, class long")
    words = stored(counts.select("word", "n").join(assigned.union(known).hint("merge"), "word"), "word-classes")

    end = int(classes[ITEM_WORDS])
    top = words.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    order = np.argsort(top.column("word").to_numpy().view(np.uint64))
    lexicon = Lexicon(*(top.column(c).to_numpy()[order] for c in ("word", "n", "class")))
    lexicon.words = lexicon.words.view(np.uint64)
    if not len(lexicon.words):
        lexicon = Lexicon(np.array([END]), np.array([0]), np.array([end]))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    rare = (texts.mapInArrow(list_rare_words(shared), "doc_id long, word long").join(words.hint("merge"), "word")
            .groupBy("doc_id").agg(F.collect_list(F.struct("word", "n", "class")).alias("rare")))
    coded = stored(texts.join(rare.hint("merge"), "doc_id", "left").mapInArrow(
        classify_tokens(shared, classes), "doc_id long, learn boolean, n_tokens long, n_known long, logs double, classes binary"), "text-classes")

    kinds, tokens, follows = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros(CLASSES * CLASSES)
    for r in words.groupBy("class").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n")).collect():
        kinds[r["class"]], tokens[r["class"]] = r.kinds, r.n
    for r in coded.where("learn").mapInArrow(count_steps(end), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        follows[r.slot] = r.n
    follows = follows.reshape(CLASSES, CLASSES)
    train_tokens, vocabulary = int(tokens.sum()), int(kinds.sum())
    share = (follows.sum(0) + 1) / (follows.sum() + CLASSES)
    steps = np.log10((follows + 20 * share) / (follows.sum(1, keepdims=True) + 20))
    scored = coded.mapInArrow(score_steps(end, steps - np.log10(tokens + kinds + 1)),
                              "doc_id long, n_tokens long, n_known long, logs double, class_logs double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + vocabulary + 1)))).alias("base_score"),
                         (F.col("logs") + F.col("class_logs")).alias("score"))
