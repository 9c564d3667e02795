"""Finding licence terms in texts.

One Aho-Corasick automaton goes once over the words of a block of texts and finds both
notice phrases ("licensed under the Apache License, Version 2.0") and identifier tags
("SPDX-License-Identifier:", or "license" before a colon or equals sign).  What follows a tag
is a licence expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND
CC-BY-4.0``.  A shunting-yard parser evaluates it to how much it restricts reuse: of an "or"
the milder side counts, of an "and" the stricter one, and "with" an exception copyleft binds
no more than a library licence does.
"""

from __future__ import annotations

import re
import sys
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from carepulse.llm.text import ALPHANUMERIC, add_text_columns, utf8

#: How much licences restrict reuse, from 0 to 1, with their SPDX identifiers.
LICENSES = {
    0.1: ["CC0-1.0", "Unlicense", "0BSD", "PDDL-1.0", "WTFPL"],
    0.2: ["MIT", "MIT-0", "ISC", "Zlib", "BSL-1.0", "BSD-2-Clause", "BSD-3-Clause", "Apache-1.1", "Apache-2.0", "PSF-2.0", "Python-2.0", "NCSA", "PostgreSQL"],
    0.3: ["CC-BY-1.0", "CC-BY-2.0", "CC-BY-2.5", "CC-BY-3.0", "CC-BY-4.0", "ODC-By-1.0", "BSD-4-Clause"],
    0.4: ["LGPL-2.0-only", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CDDL-1.0", "CDDL-1.1"],
    0.6: ["GPL-1.0-only", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "CC-BY-SA-2.0", "CC-BY-SA-2.5", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "ODbL-1.0", "GFDL-1.3-only", "EUPL-1.2"],
    0.7: ["AGPL-3.0-only", "AGPL-3.0-or-later", "SSPL-1.0"],
    0.8: ["CC-BY-ND-4.0", "CC-BY-NC-2.0", "CC-BY-NC-2.5", "CC-BY-NC-3.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-3.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-3.0", "CC-BY-NC-ND-4.0", "BUSL-1.1"],
}
#: Short identifiers still in use for licences that now say "only" or "or later".
OLDER_NAMES = {
    "gpl-2.0": "GPL-2.0-only",
    "gpl-2.0+": "GPL-2.0-or-later",
    "gpl-3.0": "GPL-3.0-only",
    "gpl-3.0+": "GPL-3.0-or-later",
    "lgpl-2.1": "LGPL-2.1-only",
    "lgpl-2.1+": "LGPL-2.1-or-later",
    "lgpl-3.0": "LGPL-3.0-only",
    "lgpl-3.0+": "LGPL-3.0-or-later",
    "agpl-3.0": "AGPL-3.0-only",
    "agpl-3.0+": "AGPL-3.0-or-later",
}
#: Words of notices and of the licence texts themselves.
NOTICES = {
    "the mit license": "MIT",
    "permission is hereby granted free of charge to any person obtaining a copy": "MIT",
    "apache license version 2 0": "Apache-2.0",
    "general public license version 2": "GPL-2.0-only",
    "general public license version 3": "GPL-3.0-only",
    "lesser general public license version 3": "LGPL-3.0-only",
    "affero general public license version 3": "AGPL-3.0-only",
    "mozilla public license version 2 0": "MPL-2.0",
    "eclipse public license version 2 0": "EPL-2.0",
    "permission to use copy modify and or distribute this software for any purpose": "ISC",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "creative commons attribution 4 0 international": "CC-BY-4.0",
    "creative commons attribution sharealike 4 0 international": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4 0 international": "CC-BY-NC-4.0",
}
#: Restriction by names that aren't listed, and the least that copyleft with an exception has.
UNLISTED, WITH_EXCEPTION = 0.9, 0.4
#: Words before a licence expression.
TAGS = ("spdx license identifier", "license", "licence")

_KNOWN = {name.lower(): (value, name.lower()) for value, names in LICENSES.items() for name in names}
_KNOWN |= {old: _KNOWN[name.lower()] for old, name in OLDER_NAMES.items()}
_BINDING = {"or": 1, "and": 2, "with": 3}
_AFTER_TAG = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")


class Terms(NamedTuple):
    """What a licence expression comes to."""

    restriction: float
    licenses: frozenset[str]


def _apply(values: list[Terms], operator: str) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(Terms(min(left.restriction, WITH_EXCEPTION), left.licenses))
    else:
        pick = min if operator == "or" else max
        values.append(Terms(pick(left.restriction, right.restriction), left.licenses | right.licenses))


def evaluate(text: bytes, at: int = 0, end: int = sys.maxsize) -> tuple[Terms | None, int]:
    """Evaluates the licence expression that begins at ``at``; None if there is none.

    Also returns where it ends.

    The expression ends where no further operator or operand fits; an operator or a
    parenthesis left open there is ignored.  It must begin with a known licence.  Other
    names after an operator count as strict, unlisted terms.
    """
    values: list[Terms] = []
    operators: list[str] = []
    operand = True  # whether one is due
    while match := _TOKEN.match(text, at, end):
        token = match[1].decode("ascii").lower()
        if operand and token == "(":
            operators.append(token)
        elif operand:
            name = token if token in _KNOWN else token.rstrip(".")
            if operators and operators[-1] == "with":
                values.append(Terms(0.0, frozenset()))
            elif name in _KNOWN:
                values.append(Terms(_KNOWN[name][0], frozenset([_KNOWN[name][1]])))
            elif values and token not in (")", *_BINDING):
                values.append(Terms(UNLISTED, frozenset(["unlisted"])))
            else:
                break
            operand = False
            if token != name:  # a full stop ends the sentence
                at = match.end()
                break
        elif token == ")" and "(" in operators:
            while (operator := operators.pop()) != "(":
                _apply(values, operator)
        elif token in _BINDING:
            while operators and _BINDING.get(operators[-1], 0) >= _BINDING[token]:
                _apply(values, operators.pop())
            operators.append(token)
            operand = True
        else:
            break
        at = match.end()
    while operand and operators:  # what was left open
        operand = operators.pop() == "("
    while operators and values:
        if (operator := operators.pop()) in _BINDING and len(values) > 1:
            _apply(values, operator)
    return values[0] if values else None, at


@cache
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds tags, notices, versioned identifiers and the given phrases among spaced words."""
    meaning: dict[str, list[tuple[str, str]]] = {tag: [("tag", tag.split()[-1])] for tag in TAGS}
    spelled = {" ".join(re.split("[^a-z0-9]+", name)): label for name, (_, label) in _KNOWN.items()}
    notices = {words: label for words, label in spelled.items() if words.count(" ") > 1}
    for words, name in (notices | NOTICES).items():
        meaning.setdefault(words, []).append(("notice", name.lower()))
    for phrase in phrases:
        meaning.setdefault(phrase, []).append(("phrase", phrase))
    found = ahocorasick.Automaton()
    for words, entries in meaning.items():
        found.add_word(f" {words} ", (words.count(" ") + 1, len(words) + 2, entries))
    found.make_automaton()
    return found


def _scan(texts: pa.Array, phrases: dict[str, str]) -> list[pa.Array]:
    data, offsets = utf8(texts)
    n = len(texts)
    inside = ALPHANUMERIC[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]  # a text's first word, though the text before ends without a gap
    word_at = np.flatnonzero(first)
    row = np.searchsorted(offsets, word_at, side="right") - 1
    begin = np.searchsorted(row, np.arange(n + 1))
    # words in lower case, one space before each and one at the end
    spaced = np.full(int(inside.sum()) + len(word_at) + 1, 32, np.uint8)
    letters = data[inside]
    spaced[np.arange(len(letters)) + np.cumsum(first)[inside]] = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    gaps = np.flatnonzero(spaced == 32)

    places: list[list[dict]] = [[] for _ in range(n)]
    licenses: list[set[str]] = [set() for _ in range(n)]
    restriction = np.zeros(n)
    raw, read = data.tobytes(), 0  # the end of the last expression read
    for end, (words, size, entries) in _automaton(tuple(phrases)).iter(spaced.tobytes().decode("latin-1")):
        word = int(np.searchsorted(gaps, end - size + 1))
        doc = int(row[word])
        if row[word + words - 1] != doc:
            continue
        for kind, name in entries:
            if kind == "phrase":
                places[doc].append({"label": phrases[name], "word": word - int(begin[doc])})
                continue
            terms = None
            if kind == "tag":
                stop = int(offsets[doc + 1])
                if tag := _AFTER_TAG.match(raw, int(word_at[word + words - 1]) + len(name), stop):
                    terms, read = evaluate(raw, tag.end(), stop)
            elif word_at[word] >= read:  # names within an expression count by its rules alone
                terms = Terms(_KNOWN[name][0], frozenset([name]))
            if terms:
                licenses[doc] |= terms.licenses
                restriction[doc] = max(restriction[doc], terms.restriction)
    return [pa.array(np.diff(begin)), pa.array(places, _PLACES), pa.array([sorted(x) for x in licenses], pa.list_(pa.string())), pa.array(restriction)]


def license_terms(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Adds the licence terms that each document's ``text`` names.

    ``phrases`` maps phrases, written as lower-case words with single spaces, to labels of
    the caller's.  New columns, which replace existing ones of the same name:

    * ``n_words``: words of ASCII letters, digits and everything beyond ASCII;
    * ``places``: where each of ``phrases`` begins, as ``label`` and ``word``, the number of
      words before; overlapping ones all count;
    * ``licenses``: lower-case SPDX identifiers of notices and expressions, sorted; "unlisted"
      for other names in an expression;
    * ``restriction``: from 0 (no terms found) to 1, the strictest notice or expression.

    A null or empty text has no words, no places and no licences.
    """
    return add_text_columns(docs, _FIELDS, lambda texts: _scan(texts, phrases))


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_FIELDS = [
    StructField("n_words", LongType()),
    StructField("places", ArrayType(StructType([StructField("label", StringType()), StructField("word", LongType())]))),
    StructField("licenses", ArrayType(StringType())),
    StructField("restriction", DoubleType()),
]
