"""Recognise licences by their sentences.

Known licence sentences are looked up in the normalised text wherever a
sentence may begin, however its lines are wrapped. Where wordings differ only in a
name or a turn of phrase, one wording stands for all. The identifiers found, in
the text's order, are then matched against rules: a licence is present where all
its sentences follow each other. Other sentences may stand between them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.tables import read_table

#: Known sentences by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                 "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                 "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-line": "This work is licensed under the GNU General Public License, version 2.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related "
                  "or neighboring rights to this work.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-line": "Licensed under CC0 1.0.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                   "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                   "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
                   "to whom the Software is furnished to do so, all subject to the following:",
    "boost-line": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "mit-line": "Released under the MIT License.",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0.",
}
#: Licences by SPDX identifier, each with the sentences that prove it, in order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-line",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("Apache-2.0", ("apache-line",)),
    ("GPL-3.0-only", ("gpl3-line",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-line",)),
    ("CC-BY-4.0", ("cc-by-line",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-line",)),
    ("GPL-2.0-only", ("gpl2-line",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-line",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("BSL-1.0", ("boost-line",)),
    ("Zlib", ("zlib-grant",)),
)
#: GNU licences: SPDX identifier, name and version as notices write them.
_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
for _spdx, _name, _version in _GNU:
    for _work in ("program", "library"):
        _grant = f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
        _by = "as published by the Free Software Foundation"
        for _form, _which, _text in (("", "or-later", f"{_grant} {_by}, either version {_version} of the License, or (at your option) any later version."),
                                     ("", "only", f"{_grant} {_by}, version {_version}."),
                                     ("-2", "only", f"{_grant} {_by}, version {_version} of the License."),
                                     ("-3", "only", f"{_grant}, version {_version}, {_by}.")):
            _id = f"{_spdx.lower()}-{_which}-{_work}{_form}"
            SENTENCES[_id] = _text
            RULES += ((f"{_spdx}-{_which}", (_id,)),)
#: Creative Commons licences as their own notice names them.
for _spdx, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    SENTENCES[f"cc-{_spdx.lower()}-notice"] = f"This work is licensed under a Creative Commons {_name} 4.0 International License."
    RULES += ((f"CC-{_spdx}-4.0", (f"cc-{_spdx.lower()}-notice",)),)
#: Licences by the names that other short statements call them.
for _spdx, _names in (("MIT", ("MIT License (MIT)", "MIT")), ("Apache-2.0", ("Apache License 2.0", "Apache 2.0 License")),
                      ("BSD-2-Clause", ("BSD 2-Clause License", "Simplified BSD License")),
                      ("BSD-3-Clause", ("BSD 3-Clause License", "New BSD License")), ("ISC", ("ISC License",)),
                      ("MPL-2.0", ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0")),
                      ("GPL-2.0-only", ("GNU General Public License v2.0",)), ("GPL-3.0-only", ("GNU General Public License v3.0",))):
    for _number, _name in enumerate(_names, 1):
        SENTENCES[f"{_spdx.lower()}-name-{_number}"] = f"Licensed under the {_name}."
        RULES += ((_spdx, (f"{_spdx.lower()}-name-{_number}",)),)
#: The line by which a source file names its licence; older files leave out ``-only`` or write a plus sign.
for _spdx in dict.fromkeys(name for name, _ in RULES):
    for _form, _text in {"": _spdx, "-old": _spdx.removesuffix("-only").replace("-or-later", " plus")}.items():
        if not _form or _text != _spdx:
            SENTENCES[f"spdx-{_spdx.lower()}{_form}"] = f"SPDX-License-Identifier: {_text}"
            RULES += ((_spdx, (f"spdx-{_spdx.lower()}{_form}",)),)
#: A licence with more sentences hides these where both match the same ones.
HIDES = {"BSD-3-Clause": "BSD-2-Clause"}

#: Wordings that may replace each other in a sentence, as its normalised words, and the one that stands for them.
WORDINGS = (
    ("neither the name of (?:[a-z0-9]+ ){1,16}?nor the names? of (?:its |the |any )?contributors", "neither name nor contributors"),
)
#: The same for the words with which a sentence begins.
OPENINGS = (
    ("(?:this [a-z]+ is )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the )?", "licensed under "),
)
#: Where a sentence may begin or end: at white space after a mark, at a line without words, and before a line that starts
#: with a capital. Known sentences may run on over such places.
_ENDS = r"[.!?;:][\"')\]]{0,3}\s|\n[^\p{L}\p{N}\n]*+(?:\n|(?=\p{Lu}))"
#: Stands for such a place in a normalised text.
_END = "\x1e"
_GAP = f"[ {_END}]++"


def words(sentence: str) -> str:
    """The words by which sentences are compared: marks, case, line breaks and equal wordings don't count."""
    text = " ".join(re.findall("[a-z0-9]+", sentence.lower()))
    for wording, one in WORDINGS:
        text = re.sub(wording, one, text)
    for opening, one in OPENINGS:
        text = re.sub(f"^{opening}", one, text)
    return text


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: Sequence[tuple[str, tuple[str, ...]]] = RULES,
                  hides: dict[str, str] = HIDES) -> DataFrame:
    """Add ``sentence_ids``, the known sentences of each text in order, and
    ``licences``, the SPDX identifiers they prove, sorted. Columns of these names
    are replaced. Null and empty texts have none; repeated rows get equal answers.
    Of known sentences that begin at one place, the longest counts.

    Pass ``SENTENCES | {...}`` and ``(*RULES, ...)`` to know more licences.
    Identifiers of sentences hold no spaces.
    """
    by_words = {words(text): name for name, text in sentences.items()}
    known = F.create_map(*[F.lit(x) for item in by_words.items() for x in item])
    longest_first = sorted(by_words, key=len, reverse=True)
    spaced = lambda text: text.replace(" ", _GAP)
    # The number of a list item may stand in front.
    sentence = f"{_END} ?(?:[0-9]{{1,2}} )?(?=({'|'.join(map(spaced, longest_first))}) ?{_END})"
    # A line with a licence identifier is a sentence, whatever stands before or after it.
    text = F.regexp_replace(F.concat(F.lit("\n\n"), "text", F.lit("\n\n")), r"SPDX-License-Identifier:[^\n]*+", "\n\n$0\n\n")
    text = F.regexp_replace(text, r"(?<=GPL-[0-9]\.[0-9])\+", " plus")
    text = F.regexp_replace(F.lower(F.regexp_replace(text, _ENDS, _END)), f"[^a-z0-9{_END}]+", " ")
    for wording, one in WORDINGS:
        text = F.regexp_replace(text, spaced(wording), one)
    for opening, one in OPENINGS:
        text = F.regexp_replace(text, f"{_END} ?{spaced(opening)}", f"{_END}{one}")
    ids = F.transform(F.regexp_extract_all(text, F.lit(sentence), F.lit(1)), lambda s: F.element_at(known, F.regexp_replace(s, _GAP, " ")))
    docs = docs.withColumn("sentence_ids", F.coalesce(ids, F.array().cast("array<string>")))

    inside = lambda ids: "".join(f" {x} " for x in ids)
    chain = F.array_join(F.transform("sentence_ids", lambda x: F.concat(F.lit(" "), x, F.lit(" "))), "")
    rest = {less: chain for less in hides.values()}  # what other licences leave of the text's sentences
    for name, less in hides.items():
        for rule in (ids for n, ids in rules if n == name):
            rest[less] = F.replace(rest[less], F.lit(inside(rule)), F.lit("|"))
    found = F.array(*[F.when(rest.get(name, chain).contains(inside(rule)), F.lit(name)) for name, rule in rules])
    return docs.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(found))))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences stated in each text of the ``documents`` table."""
    return find_licences(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
