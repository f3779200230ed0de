"""Finding licence statements and notices in documents.

Stretches of a text about as long as a licence template are compared with it by
the Dice coefficient of their word pairs: twice the number of common pairs,
divided by the pairs of both. A stretch can't be like a template without some of
its longest word pairs, so only places around these are compared.

Relatives differ in few words: a version, "Lesser", "NonCommercial". These telling
words are left out of the pairs and must agree exactly with those of a licence, so
a relative that has no template is no licence at all rather than the wrong one. It
is all column expressions over literal templates; no join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The GNU licences: SPDX name, what stands before "General Public License", version, date.
_GNU = (
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library ", "2", "June 1991"),
    ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
)
# The Creative Commons licences by attribution: SPDX ending and what follows "Attribution".
_CREATIVE_COMMONS = (
    ("", ""),
    ("-SA", "-ShareAlike"),
    ("-NC", "-NonCommercial"),
    ("-ND", "-NoDerivatives"),
    ("-NC-SA", "-NonCommercial-ShareAlike"),
    ("-NC-ND", "-NonCommercial-NoDerivatives"),
)
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_NO_ENDORSEMENT = (
    " {}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Licence names (SPDX) with the public wordings that grant or name them, or open their full text.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ),
    ("BSD-2-Clause", _REDISTRIBUTION.format("", "")),
    ("BSD-2-Clause", _REDISTRIBUTION.format("1. ", "2. ")),
    ("BSD-3-Clause", (_REDISTRIBUTION + _NO_ENDORSEMENT).format("", "", "")),
    ("BSD-3-Clause", (_REDISTRIBUTION + _NO_ENDORSEMENT).format("1. ", "2. ", "3. ")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version, _ in _GNU),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
        )
        for name, kind, version, _ in _GNU
    ),
    *(
        (
            name,
            f"GNU {kind}General Public License Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone "
            "is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
        )
        for name, kind, version, date in _GNU
    ),
    *(
        (f"CC-BY{ending}-{version}", wording)
        for version in ("2.0", "2.5", "3.0", "4.0")
        for ending, kind in _CREATIVE_COMMONS
        for wording in (
            f"Licensed under CC BY{ending} {version}.",
            f"This work is licensed under a Creative Commons Attribution{kind} {version} International License.",
        )
    ),
)

# Words that tell related licences apart, besides versions, or turn a statement into its opposite.
TELLING_WORDS = (
    "affero", "lesser", "nc", "nd", "neither", "never", "noderivatives", "noncommercial", "not", "sa", "sharealike"
)
_VERSION = r"^v?([0-9])(?:\.0|(\.[1-9]))?$"

# What separates words: everything but letters, digits and dots inside numbers.
SEPARATORS = r"(?:[^\p{L}\p{N}.]|\.(?!\d))+"


def _template_words(text: str) -> list[str]:
    return re.sub(r"(?:[^\w.]|_|\.(?!\d))+", " ", text.lower()).split()


def _tells(word: str) -> bool:
    return word in TELLING_WORDS or re.match(_VERSION, word) is not None


def _telling(words: Sequence[str]) -> str:
    """The telling words of a wording, each once and in order, with versions as plain numbers."""
    return " ".join(sorted({re.sub(_VERSION, r"\1\2", word) for word in words if _tells(word)}))


def _pairs_of(words: Sequence[str]) -> list[str]:
    rest = [word for word in words if not _tells(word)]
    return sorted({f"{one} {other}" for one, other in zip(rest, rest[1:])})


def _stretches(words: Sequence[str], pairs: Sequence[str], least: float) -> set[tuple[str, int, int]]:
    """Where a stretch like the template begins and how long it is, seen from
    each of its longest pairs of neighbours. These are so many that without any of
    them less than the share ``least`` of all pairs is left."""
    places = {f"{one} {other}": place for place, (one, other) in reversed([*enumerate(zip(words, words[1:]))])}
    signs = sorted(places.keys() & set(pairs), key=lambda pair: (-len(pair), pair))[: int((1 - least) * len(pairs)) + 1]
    sizes = {len(words) + change for part in (8, 4) for change in (0, len(words) // part, -(len(words) // part))}
    return {(pair, places[pair], size) for pair in signs for size in sizes if size > 1}


def _known(templates: Sequence[tuple[str, str]], least: float) -> dict[str, list[dict]]:
    """By sign, a pair of words: the word pairs to compare with, the stretches to take around
    the sign, and the licences by their telling words. Wordings that differ in
    telling words only are compared once."""
    alike: dict[tuple[str, ...], list[tuple[str, list[str]]]] = {}
    for name, text in templates:
        words = _template_words(text)
        if pairs := _pairs_of(words):
            alike.setdefault(tuple(pairs), []).append((name, words))
    found: dict[str, list[dict]] = {}
    for pairs, wordings in alike.items():
        names = {_telling(words): name for name, words in wordings}
        for sign, before, size in sorted(set().union(*(_stretches(words, pairs, least) for _, words in wordings))):
            found.setdefault(sign, []).append({"pairs": pairs, "names": names, "before": before, "size": size})
    return found


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    joined = F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda one, other: F.concat_ws(" ", one, other))
    return F.array_distinct(joined)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences that documents state: rows ``(id, licence, dice, statements)``
    with the best coefficient and the number of matching stretches.

    A stretch counts from ``similarity`` on if its telling words are exactly those
    of a licence and no "not" or "never" stands before it. Of overlapping ones only
    that with the most common pairs counts; of equal ones the likest, then the last
    licence by name. Case, punctuation, white space and line ends don't matter,
    so statements are found in comments and running text too. NULL and empty
    texts state nothing. Rows with the same id are told together.
    """
    known = _known(templates, similarity / (2 - similarity))
    if not known:
        raise ValueError("at least one template needs two words")
    first_words = sorted({sign.split()[0] for sign in known})
    stretches = F.from_json(
        F.lit(json.dumps(known)),
        "map<string, array<struct<pairs: array<string>, names: map<string, string>, before: int, size: int>>>",
    )
    words = F.split(F.trim(F.regexp_replace(F.lower(F.col(text_col)), SEPARATORS, " ")), " ")

    def tells(word: Column) -> Column:
        return word.isin(*TELLING_WORDS) | word.rlike(_VERSION)

    def licence(stretch: Column, start: Column, names: Column) -> Column:
        telling = F.transform(F.filter(stretch, tells), lambda word: F.regexp_replace(word, _VERSION, "$1$2"))
        denied = F.coalesce(F.get("words", start - 1).isin("not", "never"), F.lit(False))
        return F.when(~denied, F.try_element_at(names, F.concat_ws(" ", F.array_sort(F.array_distinct(telling)))))

    def likeness(place: Column, one: Column) -> Column:
        start = F.greatest(place - one["before"], F.lit(0))

        def compared(stretch: Column) -> Column:
            def rated(pairs: Column) -> Column:
                common = F.size(F.array_intersect(pairs, one["pairs"]))
                return F.struct(common.alias("common"), (2 * common / (F.size(pairs) + F.size(one["pairs"]))).alias("dice"))

            def named(rate: Column) -> Column:
                name = F.when(rate["dice"] >= similarity, licence(stretch, start, one["names"]))
                return F.struct(
                    start.alias("start"), rate["common"].alias("common"), rate["dice"].alias("dice"),
                    name.alias("licence"), (start + one["size"]).alias("end"),
                )

            return _with(_with(_pairs(F.filter(stretch, lambda word: ~tells(word))), rated), named)

        # Taken word by word, as slicing copies the whole text each time.
        return _with(F.transform(F.sequence(start, start + one["size"] - 1), lambda k: F.get("words", k)), compared)

    def sign_at(place: Column) -> Column:
        return F.concat_ws(" ", F.get("words", place), F.get("words", place + 1))

    def rank(one: Column) -> Column:
        return F.struct(one["common"], one["dice"], one["licence"])

    def next_hit(state: Column, one: Column) -> Column:
        """Holds a hit against the last one before it only, as they come by place."""
        last = state["last"]
        better = F.when(rank(one) > rank(last), one).otherwise(last)
        return (
            F.when(last.isNull(), F.struct(state["kept"].alias("kept"), one.alias("last")))
            .when(one["start"] < last["end"], F.struct(state["kept"].alias("kept"), better.alias("last")))
            .otherwise(F.struct(F.concat(state["kept"], F.array(last)).alias("kept"), one.alias("last")))
        )

    # Exploding keeps each step from being repeated for every use of its result.
    split = docs.select(F.col(id_col).alias("id"), F.explode(F.array(words)).alias("words"))
    places = F.transform("words", lambda word, k: F.when(word.isin(first_words) & sign_at(k).isin([*known]), k))
    signed = split.select("id", "words", F.explode(F.array(F.filter(places, lambda k: k.isNotNull()))).alias("places"))
    found = F.flatten(
        F.transform(
            "places", lambda k: F.transform(stretches[sign_at(k)], lambda one: likeness(k, one))
        )
    )
    like = F.array_sort(F.filter(found, lambda one: one["licence"].isNotNull()))
    hits = signed.where(F.size("places") > 0).select("id", F.explode(F.array(like)).alias("like"))
    nothing = F.filter("like", lambda one: F.lit(False))
    best = F.aggregate(
        "like",
        F.struct(nothing.alias("kept"), F.get(nothing, F.lit(0)).alias("last")),
        next_hit,
        lambda state: F.when(state["last"].isNull(), state["kept"]).otherwise(F.concat(state["kept"], F.array(state["last"]))),
    )
    return (
        hits.select("id", F.explode(best).alias("best"))
        .groupBy(F.col("id").alias(id_col), F.col("best.licence").alias("licence"))
        .agg(F.max("best.dice").alias("dice"), F.count("*").alias("statements"))
    )
