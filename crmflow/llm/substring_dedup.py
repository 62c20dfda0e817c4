"""Removing word sequences that stand in an earlier document, by relative parsing.

Each document is factored against all others as reference. The reference is an
index of every window of ``window`` words with the smallest doc_id it starts
in, built block by block: a task first settles what repeats within its own
slice of documents, so a window shared by very many documents sends one entry
per slice, and the blocks of the index then settle the rest. Parsing is greedy:
a factor runs on while its windows come from the same earlier document. At a
factor's end the windows across it are looked up as well, so the next factor
may begin before the last one ends and no covered word is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.llm.words import run_hashes, split_runs, text_slices, window_hashes

ENTRY_SCHEMA = "block int, docs binary, counts binary, places binary, keys binary, sources binary"
MATCH_SCHEMA = "part int, docs binary, places binary, sources binary"
SLICE_BYTES = 4 << 20


def _split_key(keys: np.ndarray, bits: int) -> bytes:
    """The 56 bits of each key after the block number, in three columns that pack tightly."""
    rest = (keys << np.uint64(bits)) >> np.uint64(8)
    return (rest >> np.uint64(24)).astype("<u4").tobytes() + (rest >> np.uint64(8)).astype("<u2").tobytes() + rest.astype("u1").tobytes()


def _join_key(packed: bytes) -> np.ndarray:
    n = len(packed) // 7
    high, mid, low = (np.frombuffer(packed, t, n, o).astype(np.uint64) for t, o in (("<u4", 0), ("<u2", 4 * n), ("u1", 6 * n)))
    return (high << np.uint64(24)) | (mid << np.uint64(8)) | low


def _matches(ids: np.ndarray, places: np.ndarray, sources: np.ndarray, parts: int) -> dict[str, list]:
    """Found windows, packed into one row per part of the documents."""
    part = ids % parts
    order = np.lexsort((places, ids, part))
    part, ids, places, sources = part[order], ids[order].astype("<i8"), places[order].astype("<u4"), sources[order].astype("<i8")
    present, bounds = np.unique(part, return_index=True)
    spans = [(p, slice(a, b)) for p, a, b in zip(present.tolist(), bounds, np.append(bounds[1:], len(part)))]
    return {"part": [p for p, _ in spans]} | {
        name: [values[s].tobytes() for _, s in spans] for name, values in (("docs", ids), ("places", places), ("sources", sources))}


def index_windows(window: int, bits: int, parts: int):
    """A task that settles repeats within each slice and sends what is left to the blocks of the index.

    Rows with a block from 0 hold entries of the index; those below hold windows
    already found in an earlier document of the slice, -1 less their part.
    """
    def task(batches):
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            part = part.sort_by("doc_id")
            ids = part.column("doc_id").to_numpy()
            words = split_runs(part.column("text"))
            keys, at = window_hashes(run_hashes(words), words.text, window)
            if not len(keys):
                continue
            doc = words.text[at]
            place = at - words.first[doc]
            order = np.argsort(keys)
            begins = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
            earliest = np.empty(len(keys), np.int64)
            earliest[order] = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(np.append(begins, len(keys))))
            later = doc != earliest
            found = _matches(ids[doc[later]], place[later], ids[earliest[later]], parts)
            keys, doc, place = keys[~later], doc[~later], place[~later]
            block = (keys >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)  # short ones sort faster
            order = np.argsort(block, kind="stable")
            present, bounds = np.unique(block[order], return_index=True)
            rows = {name.split()[0]: [] for name in ENTRY_SCHEMA.split(", ")}
            for b, own in zip(present.tolist(), np.split(order, bounds[1:])):
                docs, counts = np.unique(doc[own], return_counts=True)
                width = "<u2" if place[own].max() < 1 << 16 else "<u4"
                for name, value in (("block", b), ("docs", ids[docs].astype("<i8").tobytes()),
                                    ("counts", counts.astype("<u4").tobytes()), ("places", place[own].astype(width).tobytes()),
                                    ("keys", _split_key(keys[own], bits)), ("sources", None)):
                    rows[name].append(value)
            n, found["block"] = len(found["part"]), [-1 - p for p in found["part"]]
            rows = {name: values + found.get(name, [None] * n) for name, values in rows.items()}
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("block", pa.int32())] + [(c, pa.binary()) for c in ("docs", "counts", "places", "keys", "sources")]))
    return task


def search_block(entries: pa.Table, parts: int) -> dict[str, list]:
    """Find the windows of one index block that start in an earlier document."""
    ids, places, keys = [], [], []
    for row in entries.select(["docs", "counts", "places", "keys"]).to_pylist():
        counts = np.frombuffer(row["counts"], "<u4")
        ids.append(np.repeat(np.frombuffer(row["docs"], "<i8"), counts))
        places.append(np.frombuffer(row["places"], f"<u{len(row['places']) // int(counts.sum())}").astype(np.uint32))
        keys.append(_join_key(row["keys"]))
    ids, places, keys = np.concatenate(ids), np.concatenate(places), np.concatenate(keys)
    order = np.argsort(keys)
    ids, places, keys = ids[order], places[order], keys[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    earliest = np.repeat(np.minimum.reduceat(ids, begins), np.diff(np.append(begins, len(keys))))
    later = ids != earliest
    return _matches(ids[later], places[later], earliest[later], parts)


def factor(places: np.ndarray, sources: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors (start, end, source) from the found windows of one document, in order."""
    places = places.astype(np.int64)
    breaks = np.flatnonzero((np.diff(places) != 1) | (sources[1:] != sources[:-1]))
    begin, end = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(places) - 1]))
    return places[begin], places[end] + window, sources[begin]


CUT_SCHEMA = ("doc_id long, n_words long, n_removed long, kept_text string, "
              "factors array<struct<start: long, end: long, source_id: long>>")
_CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), (
    "factors", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("source_id", pa.int64())])))])


def cut_factors(window: int):
    """Parse the documents of one part and keep the words outside their factors."""
    def task(docs: pa.Table, found: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(found.column(name).to_pylist()), kind)
        ids, places, sources = read("docs", "<i8"), read("places", "<u4"), read("sources", "<i8")
        order = np.lexsort((places, ids))
        ids, places, sources = ids[order], places[order], sources[order]
        out = []
        for part in text_slices(docs.to_batches(), max_bytes=SLICE_BYTES):
            words = split_runs(part.column("text"))
            data, own_ids, rows = words.data.tobytes(), part.column("doc_id").to_numpy(), []
            low, high = np.searchsorted(ids, own_ids), np.searchsorted(ids, own_ids, "right")
            for d in range(part.num_rows):
                first, n = words.first[d], int(words.first[d + 1] - words.first[d])
                at, factors = np.arange(first, first + n), []
                if low[d] < high[d]:
                    starts, ends, origin = factor(places[low[d]:high[d]], sources[low[d]:high[d]], window)
                    edge = np.zeros(n + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, ends, -1)
                    at = at[np.cumsum(edge[:-1]) == 0]
                    factors = [{"start": a, "end": b, "source_id": c} for a, b, c in zip(starts.tolist(), ends.tolist(), origin.tolist())]
                kept = b" ".join([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]).decode()
                rows.append((int(own_ids[d]), n, n - len(at), kept, factors))
            out.append(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CUT)], schema=_CUT))
        return pa.Table.from_batches(out, schema=_CUT)
    return task


def remove_repeated_spans(docs: DataFrame, window: int = 13, block_chars: int = 24 << 20) -> DataFrame:
    """Documents (doc_id unique, text) less every word in a ``window`` that starts in an earlier document.

    Returns per document: doc_id, n_words, n_removed, kept_text (words joined by
    one space) and factors (word ranges with the document each was found in). A
    NULL text has no words. The number of index blocks follows the amount of text.
    """
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(2, (size // block_chars).bit_length())
    parts = (1 << bits) - 1  # odd, so that evenly spaced ids spread over all parts
    # One pass writes both kinds of rows, so the texts are read and fingerprinted once.
    entries = texts.mapInArrow(index_windows(window, bits, parts), ENTRY_SCHEMA)

    def search(rows: pa.Table) -> pa.Table:
        block = rows.column("block")[0].as_py()
        found = search_block(rows, parts) if block >= 0 else {"part": [-1 - block] * rows.num_rows} | {
            c: rows.column(c) for c in ("docs", "places", "sources")}
        return pa.table(found, schema=pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("docs", "places", "sources")]))

    found = entries.groupBy("block").applyInArrow(search, MATCH_SCHEMA)
    by_part = texts.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int")).groupBy("part")
    return by_part.cogroup(found.groupBy("part")).applyInArrow(cut_factors(window), CUT_SCHEMA)
