"""Near-duplicates, repeated spans and repeated line passages against plain brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crmflow.llm import near_dedup
from crmflow.llm.line_dedup import remove_repeated_chunks
from crmflow.llm.near_dedup import SKETCH_SCHEMA, links_across_groups, near_duplicates, sketch_documents
from crmflow.llm.substring_dedup import index_windows, remove_repeated_spans, search_block
from tests.llm.texts import SCHEMA, made_up_documents, split

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingles(text, size):
    words = split((text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_brute_force(docs, rows):
    sets = {r[0]: shingles(r[1], 4) for r in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=4).collect()}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert len(Counter(c for _, c, _ in got.values())) < len(rows) - 20


def test_tiles_miss_no_link(docs, rows, monkeypatch):
    """With every document a group of its own, comparing across groups finds all links by itself."""
    monkeypatch.setattr(near_dedup, "TILE", 8)
    texts = docs.select("doc_id", "text")
    sketches = (texts.mapInArrow(sketch_documents(4), SKETCH_SCHEMA).where("n_shingles > 0")
                .select("doc_id", "doc_id", "sketch").toDF("doc_id", "group", "sketch"))
    found = {(r.u, r.v) for r in links_across_groups(sketches, texts, 4, 0.8).collect()}
    sets = {r[0]: shingles(r[1], 4) for r in rows}
    links = {(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    assert links and links <= found
    short = {i for i, s in sets.items() if len(s) <= near_dedup.FINE_SKETCH}
    assert {p for p in found if set(p) <= short} == {p for p in links if set(p) <= short}


def test_repeated_spans_brute_force(docs, rows):
    window, starts = 13, defaultdict(set)
    words = {r[0]: split(r[1]) for r in rows}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            starts[tuple(w[k:k + window])].add(i)
    for r in remove_repeated_spans(docs, window, block_chars=3000).collect():
        w = words[r.doc_id]
        gone = {j for k in range(len(w) - window + 1) if min(starts[tuple(w[k:k + window])]) < r.doc_id
                for j in range(k, k + window)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert {j for f in r.factors for j in range(f.start, f.end)} == gone
        for f in r.factors:
            assert f.source_id < r.doc_id and tuple(w[f.start:f.start + window]) in starts


def test_repeated_passages_go_but_the_first(docs, rows):
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert len(got) == len(rows)
    lines = lambda t: [x for x in (t or "").split("\n") if x]
    everywhere = Counter(x for r in rows for x in lines(r[1]))
    left = Counter(x for r in got.values() for x in lines(r.text))
    assert set(left) == set(everywhere)          # every distinct line stays somewhere
    assert sum(left.values()) < sum(everywhere.values())
    for i, text, *_ in rows:
        r = got[i]
        assert (r.text is None) == (text is None) and r.u is not None and r.hash == "x"
        if not r.n_chunks_removed:
            assert r.text == text
        else:                                    # only whole lines are cut, in order
            rest = iter(lines(text))
            assert all(x in rest for x in lines(r.text))
            assert len(lines(text)) - len(lines(r.text)) >= 2 * r.n_chunks_removed
        if text and all(everywhere[x] == 1 for x in lines(text)):
            assert r.text == text


def test_short_passages_go_whole_between_any_lines(spark, docs, rows):
    lines = lambda t: [x for x in (t or "").split("\n") if x]
    more = [(9000 + i, f"own {i}\n" + "menu\n" * (i % 3) + f"first\nsecond\n{'third' if i % 2 else 'other'}\nrest {i}\nmenu", None, None, 1, 1, "x")
            for i in range(30)] + [(9100, "z\nz\nz\nz\nz", None, None, 1, 1, "x")]
    first, want = {}, {}
    for i, text, *_ in sorted(rows + more):
        own, gone = lines(text), set()
        for k, pair in enumerate(zip(own, own[1:])):
            source, at = first.setdefault(pair, (i, k))
            if source != i or k >= at + 2:
                gone |= {k, k + 1}
        want[i] = [x for k, x in enumerate(own) if k not in gone]
    got = {r.doc_id: lines(r.text) for r in remove_repeated_chunks(docs.union(spark.createDataFrame(more, SCHEMA))).collect()}
    assert got == want and got[9100] == ["z", "z"] and got[9005] == ["own 5", "rest 5", "menu"]


def test_passages_go_alike_in_any_order_of_the_rows(spark, rows):
    left = [sorted((r.doc_id, r.text or "") for r in remove_repeated_chunks(spark.createDataFrame(some, SCHEMA).repartition(n)).collect())
            for some, n in ((rows, 1), (rows[::-1], 1), (sorted(rows), 7))]
    assert left[0] == left[1] == left[2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == remove_repeated_spans(none).count() == remove_repeated_chunks(none).count() == 0


def test_chunk_count_replaces_a_column_of_that_name(spark, rows, docs):
    clashing = docs.withColumnRenamed("hash", "n_chunks_removed").withColumnRenamed("u", "cut")
    got = remove_repeated_chunks(clashing)
    assert got.columns.count("n_chunks_removed") == 1 and got.columns[-1] == "n_chunks_removed"
    assert {r.doc_id: r.text for r in got.collect()} == {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}


def test_an_index_of_very_many_blocks_finds_the_same_windows():
    ids, texts = zip(*[(r[0], r[1]) for r in made_up_documents(60)])
    halves = [pa.record_batch({"doc_id": pa.array(ids[i::2]), "text": pa.array(texts[i::2], pa.string())}) for i in (0, 1)]
    found = []
    for bits in (2, 20):
        rows = pa.Table.from_batches([b for half in halves for b in index_windows(5, bits, 7)([half])])
        blocks = rows.column("block").to_numpy()
        assert 0 <= blocks.max() < 1 << bits and (blocks.max() >= 1 << 16) == (bits > 16)
        matches = [search_block(rows.filter(pa.array(blocks == b)), 7) for b in np.unique(blocks[blocks >= 0])]
        matches.append({c: rows.filter(pa.array(blocks < 0)).column(c).to_pylist() for c in ("docs", "places", "sources")})
        read = lambda name, kind: np.frombuffer(b"".join(v for m in matches for v in m[name]), kind).tolist()
        found.append(sorted(zip(read("docs", "<i8"), read("places", "<u4"), read("sources", "<i8"))))
    assert found[0] == found[1] and len(found[0]) > 100
