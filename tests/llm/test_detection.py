"""Secrets, licences, toxic texts and benchmark leaks on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from crmflow.llm import toxicity as tox
from crmflow.llm.decontamination import FingerprintIndex, drop_leaked, find_leaks
from crmflow.llm.licences import find_licences
from crmflow.llm.secrets import find_secrets, samples_from_patterns, train_character_models
from tests.llm.texts import SCHEMA, made_up_documents, split


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_secret_patterns_match_plain_regular_expressions(spark):
    # Made-up credentials, none of them real.
    texts = [None, "", "ü日 password = 'abcdefgh1' x", "TOKEN:short secret :abcdefgh12", "token=secret :abcdefgh12",
             "😀 AKIAABCDEFGHIJKL1 AKIAAKIA12345 " + "0a" * 20, "api_key==aaaaaaaaa apikey: " + "f" * 40, "passwdpassword=" + "9" * 9]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in find_secrets(frame(spark, texts), None).collect():
        t = texts[r.doc_id] or ""
        want = [(m.start(), m.end(), "assign") for m in assign.finditer(t) if len(m[2]) >= 8]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        order = ["assign", "access", "hex"]
        assert [tuple(s)[:3] for s in r.pattern_spans] == sorted(want, key=lambda s: (s[0], order.index(s[2])))
        assert all(t[s.start:s.stop] == s.match for s in r.spans) and r.spans == r.pattern_spans


def test_character_models_find_random_tokens_only(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice(["read", "file", "name", "user", "count", "table", "_", "index"]) for _ in range(6))
    noise = lambda: "".join(draw.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789") for _ in range(30))
    samples = spark.createDataFrame([(word(), False) for _ in range(300)] + [(noise(), True) for _ in range(300)], "text string, is_secret boolean")
    ratios = train_character_models(samples)
    texts = [f"call {word()} then" for _ in range(60)] + [f"sent {noise()} then" for _ in range(60)]
    found = {r.doc_id: len(r.spans) for r in find_secrets(frame(spark, texts), ratios).collect()}
    assert sum(found[i] for i in range(60)) == 0 and sum(found[i] for i in range(60, 120)) >= 55
    assert train_character_models(samples.where("is_secret")) is None


def test_licences_need_their_sentences_in_order(spark):
    texts = [None, "", "Hello.\nReleased under  the MIT license\nBye", "no licence here",
             'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except\nin compliance with the License. Bye',
             'you may not use this file except in compliance with the License. Licensed under the Apache License, Version 2.0 (the "License"); x']
    got = {r.doc_id: r.licences for r in find_licences(frame(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: [], 4: ["Apache-2.0"], 5: []}


def test_complete_wrapped_notices_are_found(spark):
    # Usual notices with a made-up name.
    mit = """MIT License

Copyright (c) 2024 Some Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.
"""
    bsd = """Copyright (c) 2024, Some Name

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gpl = """Some program
Copyright (C) 2024 Some Name

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
    notices = [mit, bsd, gpl]
    commented = ["/*\n" + "".join(f" * {x}\n" for x in t.splitlines()) + " */\n" for t in notices]
    close = [t.replace("Some Name\n\n", "Some Name\n") for t in notices]
    apart = gpl.replace("free software: you", "free software: yes. You")
    got = [r.licences for r in find_licences(frame(spark, notices + commented + close + [apart])).orderBy("doc_id").collect()]
    assert got == [["MIT"], ["BSD-3-Clause"], ["GPL-3.0-or-later"]] * 3 + [[]]


def test_common_licences_are_told_apart(spark):
    free = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n"
    conditions = ("Copyright (c) 2024, Some Name\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
                  "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain "
                  "the above copyright notice, this\n   list of conditions and the following disclaimer.\n2. Redistributions in binary form must "
                  "reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or "
                  "other materials provided with the distribution.\n{}\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\n"
                  "AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE\nIMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR "
                  "A PARTICULAR PURPOSE ARE\nDISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
             "   this software without specific prior written permission.\n")
    fee = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted{}\n"
    kept = ", provided that the above\ncopyright notice and this permission notice appear in all copies."
    cases = [  # the usual wording of each notice, with a made-up name
        (free.format(";", "", ";", "2"), ["GPL-2.0-or-later"]), (free.format(";", "Lesser ", ";", "2.1"), ["LGPL-2.1-or-later"]),
        (free.format(":", "Lesser ", ",", "3"), ["LGPL-3.0-or-later"]), (free.format(":", "Affero ", ",", "3"), ["AGPL-3.0-or-later"]),
        (free.format(";", "", ";", "7"), []), (conditions.format(""), ["BSD-2-Clause"]), (conditions.format(third), ["BSD-3-Clause"]),
        (fee.format(kept), ["ISC"]), (fee.format("."), ["0BSD"]), (fee.format(" to members."), []),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 1.1. If a copy", []),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy", ["Unlicense"]),
        ("This work is marked with CC0 1.0 Universal.", ["CC0-1.0"]), ("Photos: This work is licensed under CC BY-SA 4.0. Enjoy", ["CC-BY-SA-4.0"]),
        ("Some Name\nAll rights reserved.", ["All rights reserved"]), ("All rights reserved are listed below.", []),
        ("word " * 200_000 + ". Released under the MIT License.", ["MIT"])]
    got = [r.licences for r in find_licences(frame(spark, [text for text, _ in cases])).orderBy("doc_id").collect()]
    assert got == [licences for _, licences in cases]
    assert find_licences(frame(spark, ["x"]).limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_words_within_one_edit():
    terms = [("grumble", False, 2.0), ("grump", False, 1.0), ("snark", True, 3.0), ("bad", False, 1.0)]
    automaton = tox.build_automaton(terms)
    draw, words = random.Random(5), []
    for t, *_ in terms:
        for _ in range(400):
            w = list(t)
            for _ in range(draw.randint(0, 2)):
                i = draw.randrange(1, len(w) + 1)
                w[i:i + draw.randint(0, 1)] = draw.choice(["", "a", "z", "m"])
            words.append("".join(w))
    data = " ".join(words).encode()
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
    state = tox.run_automaton(automaton, np.frombuffer(data, np.uint8), starts, starts + [len(w) for w in words])
    for w, s in zip(words, state):
        exact = any(w == t or stem and w.startswith(t) for t, stem, _ in terms)
        near = any(len(t) >= 5 and (edits(t, w) <= 1 or stem and any(edits(t, w[:k]) <= 1 for k in range(len(w) + 1)))
                   and w[0] == t[0] for t, stem, _ in terms)
        assert (automaton.exact[s] >= 0) == exact, w
        assert (automaton.exact[s] >= 0 or automaton.misspelt[s] >= 0) == (exact or near), w


def test_toxicity_learns_terms_misspellings_and_quotes(spark):
    # Made-up insults among neutral words.
    draw, neutral = random.Random(2), "the a tree house walks under green sky with many small birds today".split()
    text = lambda extra: " ".join(draw.sample(neutral, 9) + extra + draw.sample(neutral, 5))
    bad = ["grumblehead", "snarkface", "mudbrain"]
    rows = [(i, text([draw.choice(bad)] if i % 3 == 0 else []), i % 3 == 0) for i in range(600)]
    model = tox.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic boolean"))
    assert {t for t, *_ in model.terms} >= {"grumblehead"} or any("grumblehead".startswith(t) for t, *_ in model.terms)
    texts = [text(["Snarkface!"]), text(["snarkfacce"]), text(['"snarkface"']), text([]), None, ""]
    score = {r.doc_id: r.score for r in tox.score_toxicity(frame(spark, texts), model).collect()}
    assert score[0] > 0.5 > score[3] == score[4] == score[5]
    assert score[0] > score[1] > score[3] and score[0] > score[2]
    one_kind = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, toxic boolean")
    assert all(0 <= r.score < 0.5 for r in tox.score_toxicity(frame(spark, texts), tox.train_toxicity(one_kind)).collect())


def test_fingerprint_index_finds_all_within_the_radius():
    draw = np.random.default_rng(4)
    stored = draw.integers(0, 1 << 63, 50, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, k, replace=False)) for k in range(30) for _ in range(10)], np.uint64)
    queries = stored[draw.integers(0, 50, len(flips))] ^ flips
    got = set(zip(*[x.tolist() for x in FingerprintIndex(stored).search(queries)]))
    want = {(q, i) for q in range(len(queries)) for i in range(50) if int(queries[q] ^ stored[i]).bit_count() <= 19}
    assert got == want


def test_leaks_are_found_and_clean_documents_kept(spark):
    rows = made_up_documents(120)
    docs = spark.createDataFrame(rows, SCHEMA)
    words = "".join(chr(97 + k % 26) for k in range(500))
    item = lambda k: " ".join(f"item{k}{words[j]}{j}" for j in range(30))
    benchmark = spark.createDataFrame([(k, item(k)) for k in range(5)] + [(90, None), (91, ""), (92, "two words")], "item_id long, text string")
    base = next(r for r in rows if r[1] and len(split(r[1])) > 50)
    leaky = [(10_000 + k, f"{base[1]} {item(k).upper() if k else item(k)} {base[1]}", *base[2:]) for k in range(4)]
    part = " ".join(item(4).split(" ")[:12])
    more = docs.union(spark.createDataFrame(leaky + [(20_000, part, *base[2:]), (20_001, "x two WORDS y", *base[2:])], SCHEMA))
    found = {(r.doc_id, r.item_id): r for r in find_leaks(more, benchmark).collect()}
    assert set(found) == {(10_000 + k, k) for k in range(4)} | {(20_001, 92)}
    assert all(r.similarity == 1 for r in found.values()) and found[10_000, 0].start == len(split(base[1]))
    assert drop_leaked(more, benchmark).count() == len(rows) + 1
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_edited_items_are_found_whatever_their_grouping(spark):
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(3000)]
    shared = draw.choices(vocabulary, k=9)  # an opening that many items have
    items = {k: (shared if k % 3 else []) + draw.choices(vocabulary, k=draw.randint(30, 60)) for k in range(40)}
    texts = {}
    for d in range(160):
        item = list(items[d % 40])
        for _ in range(d // 40):
            item[draw.randrange(len(item))] = "edited"
        texts[d] = draw.choices(vocabulary, k=20) + item + draw.choices(vocabulary, k=20)
    texts[500] = draw.choices(vocabulary, k=400)
    shingles = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    holders = Counter(s for words in items.values() for s in set(shingles(words)))
    weight = lambda s: math.log1p(len(items) / max(1, holders[s]))

    def similarity(item, words):
        a, b = Counter(shingles(item)), Counter(shingles(words))
        return sum(weight(s) * n for s, n in (a & b).items()) / sum(weight(s) * n for s, n in (a | b).items())

    want = {(d, k): best for d, words in texts.items() for k, item in items.items()
            if (best := max(similarity(item, words[i:i + len(item)]) for i in range(len(words) - len(item) + 1))) >= 0.8}
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    assert len(want) > 60
    for at_once in (2000, 9):
        got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, benchmark, items_at_once=at_once).collect()}
        assert got == pytest.approx(want)


def test_a_text_scores_the_same_beside_any_other(spark):
    # made-up texts whose toxic words stand at their ends
    rows = [(i, f"gobblin word{i % 7} glurk" if i % 3 == 0 else f"fair word{i % 7} and square", i % 3 == 0) for i in range(120)]
    model = tox.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic boolean"))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    scores = [{r.doc_id: r.score for r in tox.score_toxicity(some, model).collect()}
              for some in (texts.coalesce(1).orderBy("doc_id"), texts.repartition(60), texts.coalesce(1).orderBy("toxic"))]
    assert scores[0] == scores[1] == scores[2] and len(set(scores[0].values())) > 1


def test_models_tell_dated_names_from_random_tokens(spark, data_dir):
    # made-up names and tokens; the models learn from the given documents
    draw = random.Random(1)
    words = "get user index table build cache order list file report value path team week".split()
    names = ["-".join(draw.choices(words, k=4)) + draw.choice(["-2024-05-12", "-20231130", "_2024_01"]) for _ in range(100)]
    tokens = ["".join(draw.choices("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=24)) for _ in range(100)]
    models = train_character_models(samples_from_patterns(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))
    found = find_secrets(frame(spark, [f"see {t} here" for t in names + tokens]), models).where("size(spans) > 0").collect()
    assert sum(r.doc_id < 100 for r in found) <= 5 and sum(r.doc_id >= 100 for r in found) >= 95
