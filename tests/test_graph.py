"""Graph and similarity operators agree with brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

from crmflow.operators.graph import connected_components, resolve_chains
from crmflow.operators.similarity import candidate_pairs, ranked_sets, similar_pairs, trigram_set
from pyspark.sql import functions as F


def _chains_brute(targets):
    out = {}
    for n in targets:
        seen, cur, hops = {n}, n, 0
        while targets[cur] is not None:
            cur = targets[cur]
            hops += 1
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
        out[n] = (cur, hops)
    return out


def test_resolve_chains_with_loops(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    targets = {n: (rng.choice(nodes) if rng.random() < 0.7 else None) for n in nodes}
    targets = {n: (t if t != n else None) for n, t in targets.items()}
    targets.update({"a": "b", "b": "c", "c": None, "x": "y", "y": "x", "z": "x"})
    edges = spark.createDataFrame(list(targets.items()), "node string, target string")
    got = {r.node: (r.root, r.hops) for r in resolve_chains(edges).collect()}
    assert got == _chains_brute(targets)


def test_connected_components_brute_force(spark):
    rng = random.Random(3)
    items = [f"c{i:03d}" for i in range(80)]
    keys = [f"k{i}" for i in range(60)]
    members = [(i, rng.choice(keys)) for i in items for _ in range(rng.randint(0, 2))]
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for i, k in members:
        by_key.setdefault(k, []).append(i)
    for group in by_key.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {i: min(j for j in items if find(j) == find(i)) for i, _ in members}
    df = spark.createDataFrame(members, "item string, key string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    assert got == expected


def _grams(s):
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}


def test_similarity_join_finds_every_pair(spark):
    rng = random.Random(5)
    base = ["acme corp", "acme corporation", "globex", "globex inc", "initech", "umbrella", "ab", "abc"]
    names = []
    for i in range(150):
        n = rng.choice(base)
        if rng.random() < 0.5:
            pos = rng.randrange(len(n))
            n = n[:pos] + rng.choice("xyz ") + n[pos + 1:]
        names.append((f"id{i:03d}", n))
    df = spark.createDataFrame(names, "id string, name string").select("id", trigram_set(F.col("name")).alias("grams"))
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(df, 0.8).collect()}
    expected = {}
    for i, (ia, na) in enumerate(names):
        for ib, nb in names[i + 1:]:
            a, b = _grams(na), _grams(nb)
            j = len(a & b) / len(a | b)
            if j >= 0.8:
                expected[tuple(sorted((ia, ib)))] = j
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_similarity_join_of_names_with_common_parts(spark):
    # made-up names: a few words and a number, so that even the rarest grams are shared by many; some come twice
    words = ["north", "harbour bay", "ab"]
    names = [(f"id{i:04d}", f"{words[i % 3]} holdings {i * 7 % 1300}") for i in range(1400)] + [("x1", "ab"), ("x2", "ab"), ("x3", "abc")]
    df = spark.createDataFrame(names, "id string, name string").select("id", trigram_set(F.col("name")).alias("grams"))
    grams = [(i, _grams(n)) for i, n in names]
    expected = {}
    for k, (ia, a) in enumerate(grams):
        for ib, b in grams[k + 1:]:
            common = len(a & b)
            if common >= 0.8 * (len(a) + len(b) - common):
                expected[(ia, ib)] = common / (len(a) + len(b) - common)
    assert {(r.id_a, r.id_b): r.similarity for r in similar_pairs(df, 0.8).collect()} == expected
    sets = df.groupBy("grams").agg(F.min("id").alias("set"))
    assert candidate_pairs(ranked_sets(sets).localCheckpoint(), 0.8).count() < 3 * len(expected)


def test_connected_components_on_a_long_chain(spark):
    # made-up chain: item i and item i+1 share key i, so the whole chain is one component
    members = [(f"i{n:04d}", f"k{n}") for n in range(300)] + [(f"i{n + 1:04d}", f"k{n}") for n in range(300)]
    members += [("z1", "solo"), ("z2", "pair"), ("z3", "pair")]
    df = spark.createDataFrame(members, "item string, key string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    assert all(got[f"i{n:04d}"] == "i0000" for n in range(301))
    assert got["z1"] == "z1" and got["z2"] == got["z3"] == "z2"


def test_sessions_continue_across_midnight(spark):
    import datetime as dt
    from crmflow.operators.sessions import sessionize
    t = dt.datetime
    # made-up activity of two contacts
    rows = [(1, 10, t(2024, 1, 1, 23, 50)), (1, 11, t(2024, 1, 2, 0, 10)), (1, 12, t(2024, 1, 2, 0, 10)),
            (1, 13, t(2024, 1, 2, 1, 0)), (1, 14, t(2024, 1, 5, 9, 0)), (2, 20, t(2024, 1, 1, 0, 0)),
            (2, 21, t(2024, 1, 1, 0, 30)), (2, 22, t(2024, 1, 1, 1, 0, 1))]
    df = spark.createDataFrame(rows, "k long, e long, ts timestamp").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {(r.k, r.e): r.session_no for r in sessionize(df, "k", "ts", "e", 30 * 60).collect()}
    assert got == {(1, 10): 1, (1, 11): 1, (1, 12): 1, (1, 13): 2, (1, 14): 3,
                   (2, 20): 1, (2, 21): 1, (2, 22): 2}
