"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document keeps the k smallest fingerprints of its shingle set. Documents
with the same set form one class with one representative. Two similar sets
share most of their retained values, so they meet in many inverted lists of
these values; the union of two sketches estimates their similarity, and full
shingle sets decide.

Most groups are found by linking each list entry to the nearest one before it
that goes on alike, and to the one that stands for most documents. Then every
list that still holds several groups is compared across them in tiles of
bounded size, however long it is, so no group stays divided. That costs work in
proportion to the list times its entries outside its largest group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.words import run_hashes, scramble, split_runs, text_slices, window_hashes
from crmflow.operators.graph import link_components
from crmflow.session import stored

SKETCH = 64        # retained values per document
LISTS = 16         # the smallest of them have inverted lists
FOLLOWING = 3      # values compared next to the shared one
LOOK_BACK = 4      # earlier entries of a list that are tried
DEVIATIONS = 5     # of the estimate below the threshold, before a pair is dropped unseen
MEETINGS = 8       # shared values of a document whose lists are compared across groups
FINE_SKETCH = 1024  # retained values for that comparison; the whole set of most documents
TILE = 1024        # list entries on each side of one comparison task
COLUMNS = 4096     # values a task looks at together

SKETCH_SCHEMA = "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>"


def sketch_documents(shingle_words: int, retained: int = SKETCH):
    """A task that gives each document's set size, two checksums of the set and its sketch."""
    def task(batches):
        for part in text_slices(batches):
            words = split_runs(part.column("text"))
            hashes = run_hashes(words, fold=True)
            shingles, at = window_hashes(hashes, words.text, shingle_words)
            first = np.searchsorted(at, words.first)
            sizes, sums_a, sums_b, sketches = [], [], [], []
            for d in range(part.num_rows):
                own = shingles[first[d]:first[d + 1]]
                n_words = words.first[d + 1] - words.first[d]
                if 0 < n_words < shingle_words:
                    own, _ = window_hashes(hashes[words.first[d]:words.first[d + 1]], np.zeros(n_words, int), int(n_words))
                own = np.unique(own >> np.uint64(1))
                sizes.append(len(own))
                sums_a.append(own.sum(dtype=np.uint64))
                sums_b.append(scramble(own).sum(dtype=np.uint64))
                sketches.append(own[:retained].view(np.int64))
            ends = np.cumsum([0] + [len(s) for s in sketches]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sums_a, np.uint64).view(np.int64)), pa.array(np.array(sums_b, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"])
    return task


def link_list_neighbours(least_ratio: float):
    """A task over sorted list entries that links each to the nearest fitting one before it.

    Entries fit if they stand in the same list, their set sizes allow the
    similarity and one of their following values is the same.
    """
    def task(batches):
        kept = None
        for batch in batches:
            now = np.stack([batch.column(i).to_numpy() for i in range(batch.num_columns)])
            both = now if kept is None else np.concatenate([kept, now], axis=1)
            value, doc, size, following = both[0], both[1], both[2], both[3:]
            fresh = np.arange(both.shape[1] - now.shape[1], both.shape[1])
            found = []
            for back in range(1, LOOK_BACK + 1):
                i = fresh[fresh >= back]
                j = i - back
                fits = (value[i] == value[j]) & (np.minimum(size[i], size[j]) >= least_ratio * np.maximum(size[i], size[j]))
                i, j = i[fits], j[fits]
                alike = np.zeros(len(i), bool)
                for a in following:
                    for b in following:
                        alike |= a[i] == b[j]
                i, j = i[alike], j[alike]
                found.append((np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])))
                fresh = np.setdiff1d(fresh, i, assume_unique=True)
            kept = both[:, -LOOK_BACK:]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["u", "v"])
    return task


def common_counts(values: np.ndarray, owner: np.ndarray, left: np.ndarray, n_owners: int) -> np.ndarray:
    """How many values each owner in ``left`` has in common with every owner."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    number = np.cumsum(fresh) - 1
    shared = np.bincount(number)[number] > 1
    number, owner = np.cumsum(fresh[shared]) - 1, owner[shared]
    common = np.zeros((len(left), n_owners), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        at = slice(*np.searchsorted(number, [start, start + COLUMNS]))
        has = np.zeros((n_owners, COLUMNS), np.float32)
        has[owner[at], number[at] - start] = 1
        common += has[left] @ has.T
    return common


def compare_tile(similarity: float):
    """A task that gives the pairs across a tile, from different groups, that may be similar enough.

    Sketches are compared up to the smaller of their last values, where both are
    complete; for sets kept whole that is the similarity itself.
    """
    def task(tile: pa.Table) -> pa.Table:
        doc, group, size = (tile[c].to_numpy() for c in ("doc_id", "group", "n_shingles"))
        left = np.flatnonzero(tile["outside"].to_numpy())
        sketches = tile["sketch"].to_numpy()
        kept = np.array([len(s) for s in sketches])
        common = common_counts(np.concatenate(sketches), np.repeat(np.arange(len(doc)), kept), left, len(doc))
        partial = size > kept
        last = np.where(partial, [s[-1] for s in sketches], np.iinfo(np.int64).max)
        union = -common
        for k, i in enumerate(left):
            union[k] += np.searchsorted(sketches[i], last, "right")
        for j, sketch in enumerate(sketches):
            union[:, j] += np.searchsorted(sketch, last[left], "right")
        margin = (partial[left, None] | partial) * DEVIATIONS * np.sqrt(similarity * (1 - similarity) / union) + 1e-5
        i, j = np.nonzero((common >= (similarity - margin) * union) & (group[left, None] != group))
        a, b = doc[left[i]], doc[j]
        return pa.table({"u": np.minimum(a, b), "v": np.maximum(a, b)})
    return task


def sharing(sketches: DataFrame, similarity: float) -> DataFrame:
    """The documents that share enough retained values with other groups to have a link to one.

    ``sketches`` has doc_id, group and sketch. Returns doc_id, group and shared,
    the values that another group retains too. The few smallest values sort out
    most documents before all are looked at.
    """
    for lists in (LISTS, SKETCH):
        spread = sketches.select("doc_id", "group", F.least(F.size("sketch"), F.lit(lists)).alias("looked_at"),
                                 F.explode(F.slice("sketch", 1, lists)).alias("value"))
        several = (spread.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("low != high").select("value"))
        least = lists * similarity - DEVIATIONS * (lists * similarity * (1 - similarity)) ** 0.5
        found = (spread.join(stored(several, "shared-values"), "value").groupBy("doc_id", "group", "looked_at")
                 .agg(F.array_sort(F.collect_list("value")).alias("shared"))
                 .where(F.size("shared") >= F.least(F.lit(least), F.col("looked_at") * similarity - 1e-9)))
        found = stored(found.drop("looked_at"), "sharing")
        sketches = sketches.join(found.select("doc_id"), "doc_id", "left_semi")
    return found


def links_across_groups(sketches: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """All pairs (u, v) of different groups that may be similar enough.

    Each list is compared in tiles: its entries outside its largest group
    against all of its entries.
    """
    found = sharing(sketches, similarity)
    fine = stored(texts.join(found.select("doc_id"), "doc_id", "left_semi")
                  .mapInArrow(sketch_documents(shingle_words, FINE_SKETCH), SKETCH_SCHEMA).drop("sum_a", "sum_b"), "fine-sketches")
    entries = found.select("doc_id", "group", F.explode(F.slice("shared", 1, MEETINGS)).alias("value"))
    lists = (entries.groupBy("value", "group").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("value").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("largest"))
             .where("n > largest.n")
             .select("value", F.col("largest.group").alias("largest"), F.ceil(F.col("n") / TILE).alias("columns"),
                     F.ceil((F.col("n") - F.col("largest.n")) / TILE).alias("rows")))
    entries = stored(entries.join(stored(lists, "divided-lists"), "value"), "divided-entries")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    outside = entries.where("group != largest").select("value", "doc_id", "group", part("rows").alias("row"),
                                                       every("columns").alias("column"), F.lit(True).alias("outside"))
    everyone = entries.select("value", "doc_id", "group", every("rows").alias("row"), part("columns").alias("column"),
                              F.lit(False).alias("outside"))
    tiles = stored(outside.union(everyone).groupBy("value", "row", "column", "doc_id", "group").agg(F.max("outside").alias("outside")), "tiles")
    return (tiles.join(fine, "doc_id").groupBy("value", "row", "column")
            .applyInArrow(compare_tile(similarity), "u long, v long").distinct())


def candidate_links(sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs of representatives (u, v) whose sketches allow the similarity, with the estimate."""
    def follow(k: int) -> Column:
        return F.coalesce(F.get("sketch", F.col("i") + k), F.lit(0))

    spread = sketches.select("doc_id", "n_shingles", "copies", "sketch", F.posexplode(F.slice("sketch", 1, LISTS)).alias("i", "value"))
    # Edited copies resemble the text they come from more than each other: each entry is also
    # compared with the one in its list that stands for the most documents.
    centres = stored(spread.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("copies"), "doc_id"))["doc_id"].alias("centre"))
                     .where("n > 1").select("value", "centre"), "centres")
    stars = (spread.select("value", "doc_id").join(centres, "value").where("doc_id != centre")
             .select(F.least("doc_id", "centre").alias("u"), F.greatest("doc_id", "centre").alias("v")))
    entries = (spread.select("value", "doc_id", "n_shingles", *[follow(k).alias(f"next{k}") for k in range(1, FOLLOWING + 1)]))
    order = ["value", *[f"next{k}" for k in range(1, FOLLOWING + 1)], "doc_id"]
    pairs = (entries.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(link_list_neighbours(similarity), "u long, v long").union(stars).distinct())
    pairs = stored(pairs, "list-pairs")
    own = sketches.select(F.col("doc_id"), "sketch")
    union = F.slice(F.array_sort(F.array_union("a", "b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(F.array_intersect(union, "a"), "b")) / F.size(union)
    margin = DEVIATIONS * (similarity * (1 - similarity) / SKETCH) ** 0.5
    return (pairs.join(own.withColumnsRenamed({"doc_id": "u", "sketch": "a"}), "u")
            .join(own.withColumnsRenamed({"doc_id": "v", "sketch": "b"}), "v")
            .select("u", "v", estimate.alias("estimate")).where(F.col("estimate") >= similarity - margin))


def shingle_set(text: Column, size: int) -> Column:
    """The distinct word shingles of a text, A-Z lower-cased, as an array of fingerprints."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.aggregate(F.array(words), F.array().cast("array<bigint>"), lambda _, w: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, size)))))


def confirm_links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least ``percent`` % in common."""
    both = (pairs.select("u", "v").join(texts.withColumnsRenamed({"doc_id": "u", "text": "text_u"}), "u")
            .join(texts.withColumnsRenamed({"doc_id": "v", "text": "text_v"}), "v"))
    sets = both.select("u", "v", shingle_set(F.col("text_u"), shingle_words).alias("a"),
                       shingle_set(F.col("text_v"), shingle_words).alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (sets.select("u", "v", common.alias("common"), (F.size("a") + F.size("b")).alias("total"))
            .where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common"))).select("u", "v"))


def between_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links whose ends stand in different groups, with these as group_u and group_v."""
    for end in ("u", "v"):
        links = links.join(groups.toDF(end, f"group_{end}"), end)
    return links.where("group_u != group_v")


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc_id, group: its smallest doc_id) after joining those that a link (u, v) connects."""
    joined = link_components(between_groups(links, groups).select(F.col("group_u").alias("u"), F.col("group_v").alias("v")))
    return stored(groups.join(joined.withColumnRenamed("node", "group"), "group", "left")
                  .select("doc_id", F.coalesce("component", "group").alias("group")), "groups")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id unique, text) linked by shingle sets with ``percent`` % in common.

    Returns per document: doc_id, n_shingles, component_id (smallest doc_id of
    its group) and kept (true for that one). Documents without words are alone.
    Links are confirmed in three steps: first the likeliest of each document,
    then the other candidates that join groups still apart, then whatever the
    lists hold across the groups left.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(sketch_documents(shingle_words), SKETCH_SCHEMA), "sketches")
    set_key = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*set_key).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "same-sets")
    heads = sketches.join(classes.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    heads = stored(heads.select("doc_id", "n_shingles", "copies", "sketch"), "representatives")
    near = sharing(heads.withColumn("group", F.col("doc_id")), percent / 100).select("doc_id")
    heads = stored(heads.join(near, "doc_id", "left_semi"), "representatives")
    compared = stored(texts.join(near.hint("merge"), "doc_id", "left_semi"), "compared-texts")

    pairs = stored(candidate_links(heads, percent / 100), "candidates")
    likeliest = (pairs.select(F.col("u").alias("end"), "u", "v", "estimate").union(pairs.select("v", "u", "v", "estimate"))
                 .groupBy("end").agg(F.max(F.struct("estimate", "u", "v")).alias("best")).select("best.u", "best.v").distinct())
    alone = heads.select("doc_id", F.col("doc_id").alias("group"))
    groups = join_groups(alone, confirm_links(likeliest, compared, shingle_words, percent))
    apart = between_groups(pairs.join(likeliest, ["u", "v"], "left_anti"), groups).select("u", "v")
    groups = join_groups(groups, confirm_links(apart, compared, shingle_words, percent))

    across = stored(links_across_groups(heads.join(groups, "doc_id"), compared, shingle_words, percent / 100), "pairs-across")
    groups = join_groups(groups, confirm_links(across, compared, shingle_words, percent))
    groups = groups.toDF("first", "component")

    of_class = classes.join(groups, "first", "left").select(*set_key, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.drop("sketch").join(stored(of_class, "set-groups"), set_key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
