"""Licence scans: known sentences, and rules over their order.

A text is normalised (lower case, anything but letters and digits as one space, no
"version" or "v" before a number, holders' names as "the author"), so that line breaks,
comment marks, quotes and names do not matter. Its known licence sentences become a
sequence of identifiers in text order. A notice such as "distributed under the terms of
the zlib license" or a tag such as "SPDX-License-Identifier: MIT OR Apache-2.0" gives the
identifier ``names MIT`` for each licence of ``NAMES`` in it, which needs no rule. ``RULES`` are tried in
order: a rule whose identifiers stand one after another in the sequence names a
licence and takes them away, so that a long notice is not found again by the
rule of one of its sentences. What no rule takes is reported as left over.

Edge cases: null and empty texts have no sentences; rows that repeat get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences of licence texts and notices, by identifier.
SENTENCES = {
    "all-rights": "All rights reserved",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2-comply": "you may not use this file except in compliance with the License",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-as-is": 'Unless required by applicable law or agreed to in writing, software distributed '
    'under the License is distributed on an "AS IS" BASIS',
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software without '
    "restriction",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted",
    "isc-as-is": 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display "
    "the following acknowledgement",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific "
    "prior written permission",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the GNU General Public License as published by the Free Software Foundation",
    "gpl-free-semicolon": "This program is free software; you can redistribute it and/or modify it under "
    "the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "version-3-later": "either version 3 of the License, or (at your option) any later version",
    "version-2-later": "either version 2 of the License, or (at your option) any later version",
    "version-2.1-later": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation",
    "agpl-free": "you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-2-notice": "made available under the terms of the Eclipse Public License 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty. In no event "
    "will the authors be held liable for any damages arising from the use of this software",
    "zlib-origin": "The origin of this software must not be misrepresented; you must not claim that you wrote "
    "the original software",
    "zlib-altered": "Altered source versions must be plainly marked as such, and must not be misrepresented as "
    "being the original software",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
    "of the software and accompanying documentation covered by this license",
    "cc0": "To the extent possible under law, the author has waived all copyright",
}

# Licences by the sentences that make them up, the fuller notices first.
RULES = [
    ("Apache-2.0", ["apache-2-notice", "apache-2-comply", "apache-2-copy", "apache-2-as-is"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-comply"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-notice", "mit-grant", "mit-condition", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-free", "version-3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "version-2-later"]),
    ("GPL-2.0-only", ["gpl-free-semicolon"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "version-3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "version-2.1-later"]),
    ("AGPL-3.0-or-later", ["agpl-free", "version-3-later"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("EPL-2.0", ["epl-2-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    ("Zlib", ["zlib-as-is", "zlib-origin", "zlib-altered"]),
    ("Zlib", ["zlib-origin", "zlib-altered"]),
    ("BSL-1.0", ["boost-grant"]),
    ("All-rights-reserved", ["all-rights"]),
]

# Licences by the names that notices and tags give them. GNU licences are completed with
# "only" or "or later".
NAMES = {
    "0BSD": ["0BSD", "BSD Zero Clause"],
    "AFL-3.0": ["AFL-3.0", "Academic Free License 3.0"],
    "AGPL-3.0": ["AGPL-3.0", "AGPL 3", "AGPLv3", "Affero General Public License 3"],
    "Apache-2.0": ["Apache-2.0", "Apache License 2.0", "Apache Software License 2.0"],
    "Artistic-2.0": ["Artistic-2.0", "Artistic License 2.0"],
    "BSD-2-Clause": ["BSD-2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "BSD-4-Clause": ["BSD-4-Clause", "4-Clause BSD", "Original BSD"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0-1.0", "CC0", "Creative Commons Zero"],
    "CDDL-1.0": ["CDDL-1.0", "Common Development and Distribution License 1.0"],
    "EPL-1.0": ["EPL-1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0"],
    "EUPL-1.2": ["EUPL-1.2", "European Union Public Licence 1.2"],
    "GFDL-1.3": ["GFDL-1.3", "Free Documentation License 1.3"],
    "GPL-2.0": ["GPL-2.0", "GPL 2", "GPLv2", "General Public License 2"],
    "GPL-3.0": ["GPL-3.0", "GPL 3", "GPLv3", "General Public License 3"],
    "ISC": ["ISC"],
    "LGPL-2.1": ["LGPL-2.1", "LGPLv2.1", "Lesser General Public License 2.1"],
    "LGPL-3.0": ["LGPL-3.0", "LGPL 3", "LGPLv3", "Lesser General Public License 3"],
    "MIT": ["MIT", "Expat License"],
    "MIT-0": ["MIT-0", "MIT No Attribution"],
    "MPL-1.1": ["MPL-1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License 2.0"],
    "MS-PL": ["MS-PL", "Microsoft Public License"],
    "OFL-1.1": ["OFL-1.1", "SIL Open Font License 1.1", "Open Font License 1.1"],
    "PostgreSQL": ["PostgreSQL License"],
    "PSF-2.0": ["PSF-2.0", "Python Software Foundation License 2"],
    "Unlicense": ["Unlicense"],
    "UPL-1.0": ["UPL-1.0", "Universal Permissive License 1.0"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib", "zlib/libpng"],
}
for _short, _long in {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_long} {_version}"]

# What stands before a licence's name in normalised text.
_BEFORE_NAME = (
    "(?:spdx license identifier |(?:(?:licen[cs]ed|released|distributed|redistributed|published|available|provided"
    "|offered) under|(?:covered|governed) by) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:gnu )?)"
)
_NEXT_NAME = "(?<=[a-z0-9])\\G(?: licen[cs]e)? (?:or|and) (?:the )?(?:gnu )?"
_LATER = "(?: or (?:at your option )?(?:any )?later(?: version)?)"
_GNU = "^A?L?GPL|^GFDL"

# Words around the name of a holder in normalised text.
HOLDERS = [("to the extent possible under law", "has waived"), ("is provided as is and", "disclaims all")]

# Each known sentence or notice holds one of these, so texts without any are done at once.
_ANCHOR = (
    "(?i)licen[cs]e|reserved|redistribut|copyright|permission|version|software|endorse|advertising"
    "|under .{0,40}(?:gpl|bsd|mit|cc|apache|isc|pl|zlib)"
)

_PLUS = r"(?<=[0-9])\+"
_BREAK = "[^a-z0-9]+(?:v(?:ersion)?[^a-z0-9]*(?=[0-9]))?"


def normalised(text: str) -> str:
    """Lower-case letters and digits, with one space for anything between."""
    return re.sub(_BREAK, " ", re.sub(_PLUS, " or later", text.lower())).strip()


def _either(phrases: Iterable[str]) -> str:
    return "(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + ")"


def _lookup(table: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in table.items() for x in pair)), key)


def find_sentences(text: Column) -> Column:
    """Identifiers of the known sentences and named licences in ``text``, in order."""
    known = {normalised(sentence): name for name, sentence in SENTENCES.items()}
    names = {normalised(name): licence for licence, said in NAMES.items() for name in said}
    named = f"{_either(names)}(?: only|{_LATER})?"
    pattern = (f"(?:(?<![a-z0-9])(?:{_either(known)}|{_BEFORE_NAME}{named})|{_NEXT_NAME}{named})(?![a-z0-9])")
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _PLUS, " or later"), _BREAK, " ")
    for before, after in HOLDERS:
        plain = F.regexp_replace(plain, f"(?<={before} )(?:[a-z0-9]+ ){{1,12}}?(?={after})", "the author ")

    def identifier(found: Column) -> Column:
        later = F.regexp_like(found, F.lit(f"{_LATER}$"))
        name = F.regexp_replace(found, f"^(?:{_BEFORE_NAME}|(?: licen[cs]e)? (?:or|and) (?:the )?(?:gnu )?)", "")
        licence = _lookup(names, F.regexp_replace(name, f"(?: only|{_LATER})$", ""))
        which = F.when(~F.regexp_like(licence, F.lit(_GNU)), "").when(later, "-or-later").otherwise("-only")
        return F.coalesce(_lookup(known, found), F.concat(F.lit("names "), licence, which))

    found = F.regexp_extract_all(plain, F.lit(pattern), F.lit(0))
    return F.when(F.regexp_like(text, F.lit(_ANCHOR)), F.transform(found, identifier)).otherwise(
        F.array().cast("array<string>"))


def match_rules(sentences: Column) -> Column:
    """Licences that the rules find in a sequence of identifiers, and what is
    left: a struct of ``licenses`` and ``unmatched``."""
    rules = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit("".join(f"<{s}>" for s in parts)).alias("parts"))
        for name, parts in RULES
    ))
    start = F.struct(
        F.array_join(F.transform(sentences, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("left"),
        F.array().cast("array<string>").alias("licenses"),
    )

    def apply(done: Column, rule: Column) -> Column:
        return F.when(
            F.contains(done["left"], rule["parts"]),
            F.struct(
                F.replace(done["left"], rule["parts"], F.lit("|")).alias("left"),
                F.array_union(done["licenses"], F.array(rule["license"])).alias("licenses"),
            ),
        ).otherwise(done)

    return F.aggregate(rules, start, apply, lambda done: F.struct(
        F.array_union(
            done["licenses"], F.regexp_extract_all(done["left"], F.lit("<names ([^>]+)>"), F.lit(1))
        ).alias("licenses"),
        F.regexp_extract_all(done["left"], F.lit("<(?!names )([^>]+)>"), F.lit(1)).alias("unmatched"),
    ))


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` in the order of the rules, then
    those named, ``sentences`` in text order, and ``unmatched`` sentences."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = documents.select(F.col(id_col).alias("doc_id"), find_sentences(text).alias("sentences"))
    found = found.withColumn("match", match_rules(F.col("sentences")))
    return found.select("doc_id", "match.licenses", "sentences", "match.unmatched")
