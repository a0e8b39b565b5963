"""Licence recognition: sentences become identifiers, and ordered rules over the identifiers name the licence.

Both tables below are small and fixed, so they are literals of the plan: recognition is a projection
without shuffle, join or Python code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.corpus import texts

#: Known licence sentences by identifier, as people write them; matching ignores case and punctuation.
SENTENCES = {
    "apache_notice": ["Licensed under the Apache License, Version 2.0",
                      "Licensed under the Apache License, Version 2.0 (the \"License\")",
                      "This project is licensed under the Apache License 2.0"],
    "apache_comply": ["you may not use this file except in compliance with the License"],
    "apache_copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                    "You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0"],
    "mit_notice": ["Released under the MIT License", "Licensed under the MIT License",
                   "This project is licensed under the MIT License"],
    "mit_title": ["MIT License", "The MIT License (MIT)"],
    "mit_grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                  "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                  "subject to the following conditions"],
    "notice_kept": ["The above copyright notice and this permission notice shall be included in all copies or "
                    "substantial portions of the Software"],
    "bsd_notice": ["Licensed under the BSD License", "Released under the BSD 3-Clause License",
                   "Licensed under the BSD 3-Clause License"],
    "bsd_grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd_endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission"],
    "gpl3_notice": ["This work is licensed under the GNU General Public License, version 3",
                    "Licensed under the GNU General Public License, version 3",
                    "Licensed under the GNU GPL v3"],
    "gpl_free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version"],
    "gpl_hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "cc_by_nc_notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc_by_sa_notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
    "cc_by_notice": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                     "Licensed under the Creative Commons Attribution 4.0 International License"],
    "cc0_notice": ["Released under CC0 1.0", "This work is dedicated to the public domain"],
    "reserved": ["All rights reserved"],
}

#: Ordered rules: the licence holds when its sentences occur in this order, others between them allowed.
RULES = [
    ("Apache-2.0", ["apache_notice"]),
    ("Apache-2.0", ["apache_comply", "apache_copy"]),
    ("MIT", ["mit_notice"]),
    ("MIT", ["mit_title", "mit_grant"]),
    ("MIT", ["mit_grant", "notice_kept"]),
    ("BSD-3-Clause", ["bsd_notice"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_endorse"]),
    ("GPL-3.0", ["gpl3_notice"]),
    ("GPL-3.0-or-later", ["gpl_free", "gpl_hope"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_notice"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_notice"]),
    ("CC-BY-4.0", ["cc_by_notice"]),
    ("CC0-1.0", ["cc0_notice"]),
    ("Proprietary", ["reserved"]),
]

#: Where a sentence ends: an end mark before white space, and a line break or, in wrapped texts, a line without letters
#: or digits. That is a blank line, also in a comment.
LINE_END = r"\n+|(?<=[.!?;:])\s+"
WRAPPED_END = r"\n[^A-Za-z0-9\n]*\n|(?<=[.!?;:])\s+"


def normalised(sentence: Column) -> Column:
    """Lower-case words parted by single blanks."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))


def known_parts(sentences: dict[str, list[str]]) -> tuple[dict[str, str], dict[str, str]]:
    """The identifier of every known part of a sentence, and a pattern of part identifiers for every sentence.

    Sentences are split like texts. One of several parts, as around a colon, has numbered identifiers, which
    must follow each other.
    """
    parts: dict[str, str] = {}
    patterns = {}
    for name, known in sentences.items():
        ways = {}
        for sentence in known:
            for end in (LINE_END, WRAPPED_END):
                plain = [p for s in re.split(end, sentence) if (p := re.sub(r"[^a-z0-9]+", " ", s.lower()).strip())]
                names = [parts.setdefault(p, name if len(plain) == 1 else f"{name}_{i}") for i, p in enumerate(plain, 1)]
                ways[" ".join(names)] = None
        patterns[name] = f"(?:{'|'.join(ways)})"
    return parts, patterns


def recognise_licences(docs: DataFrame, sentences: dict[str, list[str]] | None = None,
                       rules: list[tuple[str, list[str]]] | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``sentences`` (identifiers in text order) and ``licences`` (sorted names).

    A text without licence sentences, an empty or a null text has empty arrays; repeated sentences repeat
    their identifier but name the licence once. A sentence with an end mark inside gives an identifier for each
    part (see :func:`known_parts`). Every row is kept, repeated rows too.
    """
    plain, patterns = known_parts(sentences or SENTENCES)
    known = F.create_map(*[F.lit(x) for pair in plain.items() for x in pair])

    def identifiers(end: str) -> Column:
        return F.array_compact(F.transform(F.split("text", end), lambda s: known[normalised(s)]))

    def names(found: Column) -> list[Column]:
        line = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
        return [F.when(line.rlike(" " + " .*(?<= )".join(patterns[n] for n in need) + " "), F.lit(name)) for name, need in rules or RULES]

    found = texts(docs, id_col, text_col).select("doc_id", identifiers(LINE_END).alias("lines"),
                                                 identifiers(WRAPPED_END).alias("wrapped"))
    return found.select(
        "doc_id", F.when(F.size("wrapped") > F.size("lines"), F.col("wrapped")).otherwise(F.col("lines")).alias("sentences"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*names(F.col("lines")), *names(F.col("wrapped"))))))
        .alias("licences"))
