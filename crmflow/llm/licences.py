"""Recognising licences from their sentences.

Sentences are normalised (lower case, letters and digits only) and looked up
among known licence sentences; a licence is found where the identifiers of its
rule appear in the rule's order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences by identifier.
SENTENCES = {
    1: "Released under the MIT License.",
    2: "Licensed under the MIT License.",
    3: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
       "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
       "persons to whom the Software is furnished to do so, subject to the following conditions:",
    4: "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    5: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
       "provided that the above copyright notice and this permission notice appear in all copies.",
    6: "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
       "provided that the above copyright notice and this permission notice appear in all copies.",
    7: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    10: "Licensed under the Apache License, Version 2.0.",
    11: "Licensed under the Apache License, Version 2.0 (the \"License\");",
    12: "you may not use this file except in compliance with the License.",
    15: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    20: "This work is licensed under the GNU General Public License, version 3.",
    21: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    22: "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    23: "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation;",
    24: "either version 2 of the License, or (at your option) any later version.",
    25: "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the "
        "Free Software Foundation.",
    26: "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation;",
    27: "either version 2.1 of the License, or (at your option) any later version.",
    28: "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version.",
    29: "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version.",
    30: "Licensed under CC BY-NC 4.0.",
    31: "Licensed under CC BY 4.0.",
    32: "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    33: "This work is licensed under CC BY 4.0.",
    34: "Licensed under CC BY-SA 4.0.",
    35: "This work is licensed under CC BY-SA 4.0.",
    36: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    37: "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.",
    38: "This work is marked with CC0 1.0 Universal.",
    39: "This is free and unencumbered software released into the public domain.",
    40: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    41: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    42: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
    43: "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    50: "All rights reserved.",
}

# Licences, each with the sentences that show it, in order. No other known sentence stands between those in a tuple.
RULES = [
    ("MIT", [1]), ("MIT", [2]), ("MIT", [3, 4]),
    ("ISC", [5]), ("ISC", [6]), ("0BSD", [7]),
    ("Apache-2.0", [10]), ("Apache-2.0", [11, 12]), ("MPL-2.0", [15]),
    ("GPL-3.0-only", [20]), ("GPL-3.0-or-later", [21, 22]), ("GPL-2.0-or-later", [(23, 24)]), ("GPL-2.0-only", [25]),
    ("LGPL-2.1-or-later", [(26, 27)]), ("LGPL-3.0-or-later", [28]), ("AGPL-3.0-or-later", [29]),
    ("CC-BY-NC-4.0", [30]), ("CC-BY-4.0", [31]), ("CC-BY-4.0", [32]), ("CC-BY-4.0", [33]),
    ("CC-BY-SA-4.0", [34]), ("CC-BY-SA-4.0", [35]), ("CC-BY-SA-4.0", [36]),
    ("CC0-1.0", [37]), ("CC0-1.0", [38]), ("Unlicense", [39]),
    ("BSD-2-Clause", [40, (42, 43)]), ("BSD-3-Clause", [40, 41]),
]

# What is reported where no licence is found.
NO_LICENCE_RULES = [("All rights reserved", [50])]


# Sentences end after a mark, at a line without letters or digits, and around a copyright line.
SENTENCE_BREAKS = (r"(?im)(?<=[.!?;:])\s+|\n[^a-z0-9\n]*\n"
                   r"|^[^a-z0-9\n]*copyright[ \t]*(?:\(c\)|\u00a9|[0-9]{4}).*\n")
LINE_BREAKS = r"\n+"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentence_ids(parts: Column, sentences: dict[int, str], breaks: str) -> Column:
    """Identifiers of the known sentences among a text's normalised parts, in order.

    Known sentences are split like the text; one of several parts is found where they follow each other.
    """
    by_size: dict[int, dict[int, str]] = {}
    for i, sentence in sorted(sentences.items()):
        by_size.setdefault(len(re.split(breaks, sentence)), {})[i] = " ".join(re.findall("[a-z0-9]+", sentence.lower()))

    def known_at(part, at):
        found = []
        for size, known in sorted(by_size.items()):
            joined = F.concat_ws(" ", part, *[F.get(parts, at + k) for k in range(1, size)])
            found.append(F.get(F.lit(list(known)), F.array_position(F.lit(list(known.values())), joined).cast("int") - 1))
        return F.array(*found)
    return F.array_compact(F.flatten(F.transform(parts, known_at)))


def in_order(rule: list[int | tuple[int, ...]]) -> str:
    """A pattern for comma-separated identifiers that hold the rule's, others between them allowed but not within a tuple."""
    return "," + ",(.*,)?".join(",".join(map(str, part)) if isinstance(part, tuple) else str(part) for part in rule) + ","


def find_licences(docs: DataFrame, sentences: dict[int, str] | None = None, rules: list | None = None,
                  no_licence_rules: list | None = None) -> DataFrame:
    """doc_id, licences (sorted) and sentence_ids of every document (doc_id, text).

    Sentences may run over lines; notices without marks are found line by line. ``no_licence_rules`` count only in
    texts without a licence, as many licences begin with reserved rights. NULL and empty texts, and texts without
    any of these, give empty lists. Texts of any length are searched whole.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    no_licence_rules = NO_LICENCE_RULES if no_licence_rules is None else no_licence_rules
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", *[F.transform(F.split(text, breaks), normalised).alias(name) for name, breaks in (
        ("sentences", SENTENCE_BREAKS), ("lines", LINE_BREAKS))])
    found = split.select("doc_id", sentence_ids(F.col("sentences"), sentences, SENTENCE_BREAKS).alias("by_sentence"),
                         sentence_ids(F.col("lines"), sentences, LINE_BREAKS).alias("by_line"))
    marks = lambda c: F.concat(F.lit(","), F.array_join(F.col(c).cast("array<string>"), ","), F.lit(","))
    holds = lambda rule: marks("by_sentence").rlike(in_order(rule)) | marks("by_line").rlike(in_order(rule))
    named = lambda of: F.array_sort(F.array_distinct(F.array_compact(F.array(
        F.lit(None).cast("string"), *[F.when(holds(rule), F.lit(name)) for name, rule in of]))))
    any_found = F.size("by_sentence") + F.size("by_line") > 0
    licences = F.when(~any_found, F.array().cast("array<string>")).when(F.size(named(rules)) > 0, named(rules)).otherwise(named(no_licence_rules))
    return found.select("doc_id", licences.alias("licences"),
                        F.array_distinct(F.concat("by_sentence", "by_line")).alias("sentence_ids"))
