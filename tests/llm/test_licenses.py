"""License statements: labels, suppression and places."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from llm.conftest import DOCUMENTS
from worksmith.llm.license_rules import BASE_PHRASES, license_rules
from worksmith.llm.licenses import GATE, license_statements


def labels(documents, *texts):
    rows = license_statements(documents(texts)).orderBy("doc_id").collect()
    return [sorted({one.label for one in r.licenses}) for r in rows]


def test_surer_and_more_specific_statements_win(documents):
    assert labels(
        documents,
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: MPL-2.0",
        "Available under the terms of the Frobnitz licence",
        "a permit like no other", "", None,
    ) == [["mit"], ["apache-2", "apache-2.0"], ["gpl-3.0"], ["mpl-2.0"], ["unknown-license"], [], [], []]


def test_places_count_words_across_punctuation(documents):
    text = "CC-BY-NC cc by\nnc, é under the MIT  license"
    row = license_statements(documents([text])).first()
    assert [(one.label, one.start, one.end) for one in row.licenses if one.base] == [
        ("cc-by-nc", 0, 3), ("cc-by-nc", 3, 6), ("mit", 7, 11)]


def shortest(pattern):
    """The texts that ``pattern`` matches with every optional part left out, one per choice it offers."""
    group = re.search(r"\(\?:([^()]*)\)(\?|\{\d+,\d+\}\??)?", pattern)
    if group:
        left_out = (group[2] or "").startswith(("?", "{0"))
        options = [""] if left_out else group[1].split("|")
        return [text for one in options for text in shortest(pattern[: group.start()] + one + pattern[group.end() :])]
    if "[cs]" in pattern:
        return [text for letter in "cs" for text in shortest(pattern.replace("[cs]", letter))]
    for part, least in [("[a-z]*", ""), ("[^ ]+", "x"), ("[0-9]{4}", "2020"), ("[0-9]+", "1")]:
        pattern = pattern.replace(part, least)
    return [re.sub(r".\?", "", pattern)]


def test_rules_are_many_and_pass_the_gate_on_their_shortest_texts():
    rules = license_rules()
    assert len(rules) >= 200
    for _, keyword, pattern, _ in rules:
        for text in shortest(pattern):
            assert re.fullmatch(pattern, text) and keyword in text and any(one in text for one in GATE), (pattern, text)
    assert all(any(one in phrase for one in GATE) for _, phrase in BASE_PHRASES)


def test_names_without_the_word_license(documents):
    assert labels(documents, "Creative Commons Attribution-ShareAlike 4.0 International", "Zero-Clause BSD") == [["cc-by-sa-4.0"], ["0bsd"]]


BINARY = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution. """
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the University of California, Berkeley and its contributors. """
ENDORSE = """4. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """
NOTICE_TEXTS = [
    ("bsd-2-clause", BINARY), ("bsd-3-clause", BINARY + ENDORSE), ("bsd-4-clause", BINARY + ADVERTISING + ENDORSE),
    ("bsd-3-clause", ENDORSE), ("bsd-4-clause", ADVERTISING),
    ("zlib", "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-2.0-or-later", """GNU General Public License as published by the Free Software Foundation; either version 2 of the License,
     or (at your option) any later version."""),
    ("gpl-3.0-or-later", """GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
     or (at your option) any later version."""),
    ("lgpl-2.1-or-later", """GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
     License, or (at your option) any later version."""),
    ("apache-2.0", "you may not use this file except in compliance with the License."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("public-domain", "The authors dedicate this work to the public domain."),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("lgpl-2.1", "[This is the first released version of the Lesser GPL.  It also counts"),
    ("artistic-1.0", "such that the Copyright Holder maintains some semblance of artistic control"),
    ("0bsd", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

     THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""),
    ("ecl-2.0", """Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License."""),
    ("cc-by-sa-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("proprietary", "Copyright (c) 2020 Example Corporation. All rights reserved."),
]


def test_notices_are_found_in_the_words_of_their_licenses(documents):
    assert labels(documents, *[text for _, text in NOTICE_TEXTS]) == [[label] for label, _ in NOTICE_TEXTS]


def test_empty_table_and_clashing_column(spark, documents):
    frame = documents(["under the mit license"], licenses=F.lit(1))
    assert len(license_statements(frame).first().licenses) == 2
    assert license_statements(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_words_are_counted_in_texts_of_any_kind(documents):
    texts = [None, "", " .;", "One", "-MIT- é\x00[x]", "a_b ÀÉ 7"]
    assert [r.n_words for r in license_statements(documents(texts)).orderBy("doc_id").collect()] == [0, 0, 0, 1, 3, 4]
