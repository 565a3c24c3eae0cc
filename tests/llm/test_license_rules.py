"""Licences by their sentences, whatever the layout."""

from docsync.llm import license_rules

from .conftest import frame

APACHE = """
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""


def test_rules(spark, odd_rows, no_rows):
    texts = {
        APACHE: ["Apache-2.0"],
        "Text.\nThis work is licensed under the GNU General Public License, version 3.\nMore": ["GPL-3.0-only"],
        "Released under the MIT License. All rights reserved.": ["MIT", "All-rights-reserved"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1-only"],
        "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
        "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, "
        "or\n * (at your option) any later version.": ["GPL-3.0-or-later"],
        "She is a licensed driver and all rights are reserved.": [],
    }
    rows = license_rules.scan_licenses(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == list(texts.values())
    assert rows[0].sentences == ["apache-2-notice", "apache-2-comply", "apache-2-copy"]
    assert rows[0].unmatched == ["apache-2-copy"]
    assert license_rules.scan_licenses(odd_rows).count() == odd_rows.count()
    assert license_rules.scan_licenses(no_rows).collect() == []


def test_every_sentence_has_an_anchor_and_a_rule():
    import re

    used = {s for _, parts in license_rules.RULES for s in parts}
    for name, sentence in license_rules.SENTENCES.items():
        assert re.search(license_rules._ANCHOR, sentence), name
    assert used <= set(license_rules.SENTENCES)


def test_notices_tags_and_names(spark):
    texts = {
        "To the extent possible under law, Jane Q. Doe has waived all copyright and related rights.": ["CC0-1.0"],
        "Distributed under the MIT license.": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */ and more": ["MIT", "Apache-2.0"],
        "Available under the terms of the GNU General Public License, version 2 or (at your option) any later "
        "version": ["GPL-2.0-or-later"],
        "released under GPLv3": ["GPL-3.0-only"],
        "Published under a Creative Commons Attribution-ShareAlike 3.0 licence": ["CC-BY-SA-3.0"],
        "The report was distributed by MIT and the BSD team.": [],
        "Dual-licensed under the MIT License and the Boost Software License, Version 1.0": ["MIT", "BSL-1.0"],
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original "
        "software. If you use it, say so.\n2. Altered source versions must be plainly marked as such, and must not "
        "be misrepresented as being the original software.": ["Zlib"],
    }
    rows = license_rules.scan_licenses(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == list(texts.values())


def test_every_licence_is_found_by_each_of_its_names(spark):
    said = [(licence, name) for licence, names in license_rules.NAMES.items() for name in names]
    texts = [f"This is licensed under the {name}." for _, name in said]
    rows = license_rules.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert len({licence for licence, _ in said}) >= 30
    for (licence, name), row in zip(said, rows):
        assert [found.removesuffix("-only") for found in row.licenses] == [licence], name
