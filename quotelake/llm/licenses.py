"""Licence recognition by sentence rules.

A licence notice is a sequence of well-known sentences. Each sentence of a document is
normalised (case, punctuation, comment markers and line wraps removed) and looked up in a
catalogue that maps it to an identifier; the document's identifier sequence is then matched
against ordered rules, longer ones first, each match being used up. Sentences that no rule
explains are reported, so new notices can be added to the catalogue.

Short notices ("Released under the GPL v2 or later.") vary too much for a list of sentences. What
they say after "licensed under" or the like is reduced to a plain licence name and version and
looked up in a table of names. Clauses that name a copyright holder are read with any holder.

Everything runs as DataFrame expressions. Texts without any anchor word of the catalogue
cannot hold a catalogue sentence and are skipped before they are split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifier and wording of each known sentence.
SENTENCES = {
    "apache2-short": "Licensed under the Apache License, Version 2.0.",
    "apache2-grant": 'Licensed under the Apache License, Version 2.0 (the "License");'
                     " you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at",
    "apache2-asis": "Unless required by applicable law or agreed to in writing, software distributed under the License"
                    ' is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
                    " either express or implied.",
    "apache2-limits": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                 ' associated documentation files (the "Software"), to deal in the Software without restriction,'
                 " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
                 " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
                 " furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or"
                  " substantial portions of the Software.",
    "mit-asis": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT'
                " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER"
                     " LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
                     " CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
                 " is hereby granted, provided that the above copyright notice and this permission notice appear in"
                 " all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted"
                 " provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and"
                  " the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
                  " and the following disclaimer in the documentation and/or other materials provided with the"
                  " distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                   " or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software"
                  " without specific prior written permission.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following"
                  " acknowledgement.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
                  " General Public License as published by the Free Software Foundation; either version 2 of the"
                  " License, or (at your option) any later version.",
    "gpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                  " General Public License as published by the Free Software Foundation, either version 3 of the"
                  " License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even"
                " the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-details": "See the GNU General Public License for more details.",
    "lgpl-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even"
                 " the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-details": "See the GNU Lesser General Public License for more details.",
    "lgpl2-details": "See the GNU Library General Public License for more details.",
    "agpl-details": "See the GNU Affero General Public License for more details.",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by4": "Licensed under CC BY 4.0.",
    "cc-by-sa4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc4": "Licensed under CC BY-NC 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
           " this work.",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and"
            " to alter it and redistribute it freely, subject to the following restrictions:",
    "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
             ' and accompanying documentation covered by this license (the "Software") to use, reproduce, display,'
             " distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to"
             " permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Licence and the sentence identifiers that state it, in order. Tried from the top, so fuller notices come first.
RULES = [
    ("Apache-2.0", ["apache2-grant", "apache2-copy"]),
    ("Apache-2.0", ["apache2-grant"]),
    ("Apache-2.0", ["apache2-short"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-asis", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-author"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl3-later", "gpl-hope", "gpl-details"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later", "gpl-hope", "gpl-details"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("MPL-2.0", ["mpl2"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4"]),
    ("CC-BY-4.0", ["cc-by4"]),
    ("CC0-1.0", ["cc0"]),
    ("Zlib", ["zlib"]),
    ("BSL-1.0", ["boost"]),
    ("Unlicense", ["unlicense"]),
]


def _license_names() -> dict[str, str]:
    """Licence by name, as ``_named`` writes it: without "GNU", "license", "version" and a final ".0"."""
    names = {
        "MIT": "mit|expat|mit expat|x11 mit", "ISC": "isc", "Zlib": "zlib|zlib libpng", "Unlicense": "unlicense", "WTFPL": "wtfpl",
        "Apache-2.0": "apache 2|apache software 2|asl 2|apache software foundation 2",
        "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd|freebsd|two clause bsd|bsd two clause",
        "BSD-3-Clause": "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd|three clause bsd|bsd three clause",
        "BSD-4-Clause": "bsd 4 clause|4 clause bsd|original bsd|four clause bsd", "BSL-1.0": "boost software 1|boost 1|bsl 1",
        "CC0-1.0": "cc0|cc0 1|cc0 1 universal|creative commons zero 1 universal|creative commons cc0 1 universal",
        "Artistic-2.0": "artistic 2", "EUPL-1.1": "european union public 1.1|eupl 1.1", "EUPL-1.2": "european union public 1.2|eupl 1.2",
        "CDDL-1.0": "common development and distribution 1|cddl 1", "CDDL-1.1": "common development and distribution 1.1|cddl 1.1",
    }
    for v in ("1.0", "1.1", "2.0"):
        names[f"MPL-{v}"] = "|".join(f"{n} {v.removesuffix('.0')}" for n in ("mozilla public", "mpl"))
    for v in ("1.0", "2.0"):
        names[f"EPL-{v}"] = "|".join(f"{n} {v.removesuffix('.0')}" for n in ("eclipse public", "epl"))
    words = {"BY": "attribution", "SA": "sharealike", "NC": "noncommercial", "ND": "noderivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = " ".join(words[k] for k in kind.split("-"))
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            n = v.removesuffix(".0")
            names[f"CC-{kind}-{v}"] = "|".join(f"{a} {n}{b}" for a in (f"cc {kind.lower().replace('-', ' ')}", f"creative commons {full}")
                                               for b in ("", " international", " unported", " generic"))
    # Without a version any published one may be chosen, as these licences say themselves.
    for code, titles, versions in (("GPL", ["general public"], ("1.0", "2.0", "3.0")), ("AGPL", ["affero general public"], ("3.0",)),
                                   ("LGPL", ["lesser general public", "library general public"], ("2.0", "2.1", "3.0"))):
        called = [code.lower(), *titles, *(f"{t} {code.lower()}" for t in titles)]
        for v in versions:
            names[f"{code}-{v}-only"] = "|".join(f"{n} {v.removesuffix('.0')}" for n in called)
            names[f"{code}-{v}-or-later"] = "|".join(f"{n} {v.removesuffix('.0')} later" for n in called)
        names[f"{code}-{versions[0]}-or-later"] += "|" + "|".join(called)
    return {name: spdx for spdx, either in names.items() for name in either.split("|")}


NAMES = _license_names()

#: What leads to the name of a licence in a short notice. Denials and conditions ("not licensed under") state none.
LEAD = (r"^(?:(?!(?:not|never|longer|previously|formerly|cannot|t|if|unless|whether)\b)\S+ ){0,20}?"
        r"(?:(?:licen[sc]ed|released|distributed|available|published|provided|redistribute it and or modify it|redistributed and or modified)"
        r" under|subject to) (?:the )?(?:terms (?:and conditions )?of )?")
#: Words that texts with short notices hold.
LEAD_ANCHORS = ("licen", "gpl", "ed under", "le under")
#: Patterns, and what replaces them, that leave the plain name after ``LEAD``.
PLAIN_NAME = [
    (r" (?:which (?:accompanies|is available)|the licen[sc]e you may not use) .*$", ""),
    (r"\bas published by the free software foundation(?: inc)?\b|\bof the licen[sc]e\b|\bat your (?:option|choice|discretion)\b", " "),
    (r"\s+", " "),
    (r"\b(?:and|or) (?:any )?(?:later|newer|higher)\b", "later"),
    (r"(?<=\p{L})v(?=\d)|\bv ?(?=\d)", " "),
    (r"\b(?:the|gnu|versions?|licen[sc]es?|only|either)\b", " "),
    (r"(?<=\d)\.0(?![\d.])", ""),
    (r"\s+", " "),
    (r"^ ?(\d[\d.]*(?: later)?) of (.*?) ?$", "$2 $1"),
]
#: Clauses that name a holder, and their wording in the catalogue. They're replaced before texts are
#: split, since a name such as "Foo Inc." would end the sentence.
HOLDERS = [
    (r"(?is)(must\s+display\s+the\s+following\s+)acknowledge?ment\b.{1,500}?(?=(?:\W\d)?\W+(?:neither\s+the|the\s+names?\s+of)\s)",
     "$1acknowledgement.\n\n"),
    (r"(?is)\bneither\s+the\s+names?\s+of\s(?:(?!\bneither\s).){1,500}?\smay\s+be\s+used\s+to\s+endorse\b",
     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    (r"(?is)\bthe\s+names?\s+of\s(?:(?!\bredistribution).){1,500}?\smay\s+not\s+be\s+used\s+to\s+endorse\b",
     "The name of the author may not be used to endorse"),
]

#: A full stop (but not of an initial), a colon before a capital, or a blank line.
ENDS = r"(?<=[.!?])(?<!\b\p{L}\.)\s+|(?<=:)\s+(?=\p{Lu})|\n\s*\n"


def _normalised(sentence: Column) -> Column:
    """Lower-case words and numbers joined by single spaces; dots stay only inside numbers."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+", " ")
    return F.trim(F.regexp_replace(words, r"(?<!\p{N})\.|\.(?!\p{N})|\s{2,}", " "))


def _squeezed(sentence: Column) -> Column:
    return F.regexp_replace(_normalised(sentence), r"\s+", " ")


def _replaced(text: Column, steps: list[tuple[str, str]]) -> Column:
    for pattern, by in steps:
        text = F.regexp_replace(text, pattern, by)
    return text


def _named(sentence: Column) -> Column:
    """What a normalised sentence names as its licence, or null if it's no short notice."""
    return F.when(F.rlike(sentence, F.lit(LEAD)), F.trim(_replaced(F.regexp_replace(sentence, LEAD, ""), PLAIN_NAME)))


def _anchors(sentences: dict[str, str], least: int = 6) -> list[str]:
    """Few words such that every sentence holds one: the test that lets other texts be skipped."""
    left = [re.sub(r"[^\w]+", " ", s.lower()).split() for s in sentences.values()]
    found: list[str] = []
    while left:
        words = [w for s in left for w in {x for x in s if len(x) >= least} or set(s)]
        best = max(sorted(set(words)), key=words.count)
        found.append(best)
        left = [s for s in left if best not in s]
    return found


def _edge_patterns(sentences: dict[str, str]) -> tuple[str, str]:
    """Patterns of a line break before the first three words, and after the last two, of a known sentence.

    The same words can stand inside another sentence. A break there is a mere line wrap, which the
    word before or after it tells.
    """
    words = [re.findall(r"[\w.]*\w", s.lower()) for s in sentences.values()]
    openings, closings = sorted({tuple(w[:3]) for w in words}), sorted({tuple(w[-2:]) for w in words})

    def beside(part: tuple[str, ...], step: int) -> str:
        """The words that stand right before (-1) or after (1) ``part`` inside known sentences."""
        n = len(part)
        at = [(w, i - 1 if step < 0 else i + n) for w in words for i in range(len(w) - n + 1) if tuple(w[i:i + n]) == part]
        return "|".join(sorted({re.escape(w[i]) for w, i in at if 0 <= i < len(w)}))

    def joined(part: tuple[str, ...]) -> str:
        return r"[^\w\n]+".join(map(re.escape, part))

    first = "|".join((rf"(?<!\b(?:{x})[^\w\n]{{0,9}})" if (x := beside(p, -1)) else "") + rf"\n(?=\W*{joined(p)}\b)" for p in openings)
    last = "|".join(rf"\b{joined(p)}[^\w\n]*(?=\n" + (rf"(?!\W*(?:{x})\b)" if (x := beside(p, 1)) else "") + ")" for p in closings)
    return f"(?i)(?:{first})", f"(?i)({last})\n"


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: dict[str, str] | None = None, rules: list | None = None) -> DataFrame:
    """Licences stated in each document.

    Returns one row per document that holds a catalogue sentence: the id, ``licenses`` (each
    recognised licence once, in rule order, then those of short notices), ``sentence_ids`` (in text
    order; a short notice outside the catalogue has its licence's name) and ``unexplained``
    (identifiers that no rule used). Null, empty and other texts give no row.
    Sentences end at ``.!?`` before white space, at a colon before a capital, at blank lines, and at line breaks next to
    the opening or closing words of a known sentence, so notices wrapped over lines and notices
    after an unfinished line are both found. Rows with equal ids are read as one document each.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    spark = docs.sparkSession
    text = F.col("text")
    anchored = F.lit(False)
    for word in [*_anchors(sentences), *LEAD_ANCHORS]:
        anchored = anchored | F.contains(F.lower(text), F.lit(word))
    opening, closing = _edge_patterns(sentences)
    body = F.regexp_replace(text, r"(?m)^[ \t]*(?:/?\*+/?|//+|#+|--+|;+|%+)[ \t]*", "")
    body = _replaced(body, [
        *HOLDERS, (r"(?<=\d)\+(?!\w)", " or later"),
        (r"(?i)\bSPDX-License-Identifier:[ \t]*([^\n]*)", "\n\nLicensed under $1\n\n"),
        # A short notice often ends with its line, without a full stop.
        (r"(?i)(\bunder\b[^\n]{0,200}?(?:\d|\blater|\blicen[sc]e|\bversion|\bGPL)\)?)[ \t]*\n(?!\W*(?:v?\d|\(|(?:or|of|as|only|and|clause|v|version|either|which|international|unported|is)\b))",
         "$1\n\n")])
    body = F.regexp_replace(F.regexp_replace(body, closing, "$1\n\n"), opening, "\n\n")
    # An enumerator such as "1." or "(b)" is no sentence and doesn't part its neighbours.
    parts = F.filter(F.transform(F.split(body, ENDS), _squeezed),
                     lambda s: ~F.rlike(s, F.lit(r"^\w?$")))
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(anchored)
             .withColumn("row", F.monotonically_increasing_id())
             .select("id", "row", F.posexplode(parts).alias("pos", "sentence")))
    # The catalogue is a constant of this library, so it's safe to broadcast.
    known = spark.createDataFrame(list(sentences.items()), "name string, wording string").select(
        "name", _squeezed(F.col("wording")).alias("sentence"))
    names = spark.createDataFrame(list(NAMES.items()), "named string, spdx string")
    stated = found.withColumn("named", _named(F.col("sentence"))).join(F.broadcast(known), "sentence", "left").join(
        F.broadcast(names), "named", "left").withColumn("name", F.coalesce("name", "spdx")).where("name IS NOT NULL")
    hits = stated.groupBy("id", "row").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("hits"))
    # "<a><b>" for neighbours and "<a>|<b>" where other sentences lie between.
    start = F.struct(F.lit("").alias("seq"), F.lit(-1).alias("last"))
    sequence = F.aggregate("hits", start, lambda acc, h: F.struct(
        F.concat(acc["seq"], F.when(h["pos"] == acc["last"] + 1, "").otherwise("|"), F.lit("<"), h["name"], F.lit(">")).alias("seq"),
        h["pos"].alias("last")), lambda acc: acc["seq"])
    out = hits.select("id", F.transform("hits", lambda h: h["name"]).alias("sentence_ids"), sequence.alias("left"))
    flags = []
    for i, (_, names) in enumerate(rules):
        pattern = F.lit("".join(f"<{n}>" for n in names))
        out = out.select("*", F.contains(F.col("left"), pattern).alias(f"rule{i}"))
        out = out.withColumn("left", F.replace(F.col("left"), pattern, F.lit("|")))
        flags.append(F.when(F.col(f"rule{i}"), F.lit(rules[i][0])))
    # A GNU notice goes on with the same sentences whatever its version.
    left = F.regexp_replace("left", r"(<[AL]?GPL-[^>]+>)(?:<a?l?gpl2?-(?:hope|details)>)+", "$1")
    out = out.withColumn("left", F.regexp_extract_all(left, F.lit(r"<([^>]+)>"), F.lit(1)))
    short = sorted(set(NAMES.values()))
    return out.select(
        F.col("id").alias(id_col),
        F.array_distinct(F.concat(F.array_compact(F.array(*flags)), F.filter("left", lambda n: n.isin(short)))).alias("licenses"),
        "sentence_ids",
        F.filter("left", lambda n: ~n.isin(short)).alias("unexplained"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in the documents of a folder, for licence-aware filtering."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
