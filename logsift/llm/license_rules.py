"""Recognise licences in documents by their sentences.

Every sentence of a text is normalised, names of programs and holders left out, and looked up among known licence sentences.  The identifiers found, in the order of the text, are
then matched with rules: a rule is a licence and the sentences that state it, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Names under which short notices mention a licence, by SPDX identifier.
NAMES = {
    "MIT": ["the mit license", "the mit licence", "mit"],
    "Apache-2.0": ["the apache license version 2 0", "apache 2 0", "the apache license 2 0"],
    "GPL-2.0": ["the gnu general public license version 2", "gpl v2", "the gnu gpl version 2"],
    "GPL-3.0": ["the gnu general public license version 3", "gpl v3", "the gnu gpl version 3"],
    "LGPL-3.0": ["the gnu lesser general public license version 3", "lgpl v3"],
    "AGPL-3.0": ["the gnu affero general public license version 3", "agpl v3"],
    "MPL-2.0": ["the mozilla public license version 2 0", "mpl 2 0"],
    "BSD-3-Clause": ["the bsd 3 clause license", "the 3 clause bsd license"],
    "BSD-2-Clause": ["the bsd 2 clause license", "the 2 clause bsd license"],
    "ISC": ["the isc license"],
    "CC-BY-4.0": ["cc by 4 0", "the creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "the creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "the creative commons attribution noncommercial 4 0 international license"],
}
#: The GNU licences: names, and versions with the SPDX identifier of each.
GNU = [
    (["GNU General Public License", "GNU GPL", "GPL"], {"2": "GPL-2.0", "3": "GPL-3.0"}),
    (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
     {"2": "LGPL-2.0", "2.1": "LGPL-2.1", "3": "LGPL-3.0"}),
    (["GNU Affero General Public License", "GNU AGPL", "AGPL"], {"3": "AGPL-3.0"}),
]

#: Sentences of full licence texts and file headers.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
                 "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
                 "whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                 "conditions are met",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                   "derived from this software without specific prior written permission",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "gpl3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: A licence and the sentences that state it, in order.  Of rules that fit at one place the longest counts.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]), ("MIT", ["mit-grant"]), ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-advert", "bsd-endorse"]), ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("Apache-2.0", ["apache-notice", "apache-use"]), ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-or-later", ["gpl3-terms"]), ("GPL-2.0-or-later", ["gpl2-terms"]), ("MPL-2.0", ["mpl-terms"]),
]
_WORD = re.compile(r"[a-z0-9]+")
_SPACE = re.compile(r"\s+")
#: After a colon or semicolon a GNU header goes on; comment marks may stand between.
_GOES_ON = re.compile(r"\W{0,20}(?:you can redistribute it|(?:either\W{1,20})?version\W{1,20}\d)", re.I)
#: How notices begin, and how they go on after the name of a program.
_RELEASED = r"(?:licen[sc]ed|released|distributed|available|provided|published)"
_NOTICE = re.compile(rf"{_RELEASED} under |spdx license identifier ")
_IS_RELEASED = re.compile(rf" (?:is|are) (?:also |now |dual |hereby )?{_RELEASED}$")
_TERMS = re.compile(r"(?:the terms of )?(?:(?:the|an?) )?")
#: Words with which a sentence states no licence: "Foo is not released under the", "If Foo is released under the".
_OPEN = re.compile(r" (?:if|whether|unless|not?|never|neither|nor|none|nothing) ")
_GNU_TERMS = " you can redistribute it and or modify it under the terms of "
_NAME = re.compile(r" the names? of ")
_NO_NAME = re.compile(r" n(?:either|or) the names? of ")


def normalised(sentence: str) -> str:
    """ASCII letters and digits in lower case, words apart by one space."""
    return " ".join(_WORD.findall(sentence.lower()))


def sentences(text: str) -> Iterator[str]:
    """Parts of a text that end with a full stop, colon or the like, or an empty line.

    The parts of a GNU header and "v. 2.0" stay together, as does an SPDX line.  Every white space is looked at once.
    """
    begin = 0
    for space in _SPACE.finditer(text):
        at, last = space.start(), text[max(0, space.start() - 11):space.start()].lower()
        if last.endswith((".", "!", "?")):
            ends = not last.endswith(" v.")
        elif last.endswith((":", ";")):
            ends = not last.endswith("identifier:") and not _GOES_ON.match(text, space.end())
        else:
            ends = False
        if ends or space.group().count("\n") > 1:
            yield text[begin:at]
            begin = space.end()
    yield text[begin:]


def unnamed(sentence: str) -> str:
    """A normalised sentence without the names of programs and holders, which differ from text to text."""
    whole = f" {sentence} "
    notice = _NOTICE.match(sentence)
    begin = notice.end() + 1 if notice else None
    under = whole.find(" under ")
    if not notice and under >= 0 and whole.find(" under ", under + 1) < 0 and _IS_RELEASED.search(whole[max(0, under - 40):under]) and not _OPEN.search(whole):
        begin = under + len(" under ")
    if begin:
        return f"notice {whole[_TERMS.match(whole, begin).end():-1]}"
    terms = whole.rfind(_GNU_TERMS)
    if terms >= 0:
        return whole[terms + 1:-1]
    endorse = whole.rfind(" used to endorse ")
    if endorse >= 0:
        before = whole[:endorse]
        if before.endswith(" may be") and _NO_NAME.search(before) or before.endswith(" may not be") and _NAME.search(before):
            return whole[endorse + 1:-1]
    return sentence


def known_sentences() -> dict[str, str]:
    """Identifiers by normalised sentence without names, with the short notices for every name of a licence."""
    known = {unnamed(normalised(s)): k for k, s in SENTENCES.items()}
    for licence, names in NAMES.items():
        for name in [*names, normalised(licence)]:
            for end in ("", " license", " licence"):
                known.setdefault(f"notice {name.removeprefix('the ')}{end}", f"notice-{licence}")
    for names, versions in GNU:
        for version, licence in versions.items():
            for name in names:
                _add_gnu(known, name, version, licence)
    return known


def _add_gnu(known: dict[str, str], name: str, version: str, licence: str) -> None:
    """Add the notices and file headers of one version of a GNU licence, for that version only and with later ones."""
    later, only = f"{licence}-or-later", f"{licence}-only"
    for number in {version, licence.rpartition("-")[2]}:
        for form in (f"version {number}", f"v{number}", number):
            for end, meant in (("", licence), (" only", only), (" or later", later), (" or any later version", later),
                               (" or (at your option) any later version", later)):
                known.setdefault(normalised(f"notice {name} {form}{end}"), f"notice-{meant}")
    terms, by = f"you can redistribute it and/or modify it under the terms of the {name}", "as published by the Free Software Foundation"
    for start in ("", "either "):
        known.setdefault(normalised(f"{terms} {by} {start}version {version} of the License or (at your option) any later version"),
                         f"notice-{later}")
    for header in (f"{terms} {by} version {version} of the License", f"{terms} {by} version {version}", f"{terms} version {version} {by}",
                   f"{terms} {by} version {version} only"):
        known.setdefault(normalised(header), f"notice-{only}")


def sentence_ids(text: str | None, known: dict[str, str]) -> list[str]:
    """Identifiers of the known sentences of a text, in order.  A sentence may run over lines, or be one to three lines among others."""
    found = []
    for sentence in sentences(text or ""):
        whole = known.get(unnamed(normalised(sentence)))
        if whole:
            found.append(whole)
        elif "\n" in sentence:
            lines, at = [normalised(line) for line in sentence.split("\n")], 0
            while at < len(lines):
                spans = ((size, known.get(unnamed(" ".join(lines[at:at + size])))) for size in (3, 2, 1))
                size, own = next((span for span in spans if span[1]), (1, None))
                found += [own] if own else []
                at += size
    return found


def matched_rules(ids: list[str], rules: list[tuple[str, list[str]]]) -> list[str]:
    """Licences whose rules the identifiers follow, from left to right, each identifier used once."""
    found, at = [], 0
    while at < len(ids):
        fits = [(len(own), licence) for licence, own in rules if ids[at:at + len(own)] == own]
        size, licence = max(fits, key=lambda f: f[0], default=(1, None))
        if licence:
            found.append(licence)
        at += size
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, sentence_ids, licenses)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``licenses`` has SPDX identifiers, each once, in order of first mention; it is empty where no rule fits, as for null and empty texts.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = known_sentences()
        notices = sorted({key for key in known.values() if key.startswith("notice-")})
        rules = RULES + [(key.removeprefix("notice-"), [key]) for key in notices]
        for rows in batches:
            ids = [sentence_ids(text, known) for text in rows.text]
            yield pd.DataFrame({"doc_id": rows.doc_id, "sentence_ids": ids,
                                "licenses": [list(dict.fromkeys(matched_rules(x, rules))) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, sentence_ids array<string>, licenses array<string>")
