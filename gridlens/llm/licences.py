"""Licences recognised from their sentences.

Each sentence of a text is normalised and looked up in a map of known licence sentences, or among patterns of
those that vary. What remains of the text is a sequence of sentence identifiers, and a licence is found where the sequence holds its sentences in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Says that something is under a licence that is named next or a few words on.
UNDER = r"(?<!\b(not|never|longer) (be )?\w{1,12} )\bunder ((?!(not|than|unlike|instead) )\S+ ){0,12}?"
#: Starts a line that names licences by their short identifiers, joined by "or" and "and".
SHORT = r"\bspdx licen[cs]e identifier (\S+ (\S+ ){0,3}?(or|and) )*"
VERSION = r"( as published by the free software foundation)?( either)?( version)? ?v?"
GPL = r"(gnu general public licen[cs]e|(gnu )?gpl)" + VERSION
LGPL = r"((gnu )?lesser general public licen[cs]e|(gnu )?lgpl)" + VERSION
CC_BY = r"(cc by|(creative commons )?attribution)"
NC, SA, ND = " (nc|non ?commercial)", " (sa|share ?alike)", " (nd|no ?deriv(ative)?s)"
#: Licence, the identifier of sentences that name it, and the pattern of its name in them.
NAMES = (
    ("MIT", "mit-name", r"(mit|expat) licen[cs]e\b"),
    ("Apache-2.0", "apache2-name", r"apache( software)?( licen[cs]e)?( version)? v?2(\.0)?\b"),
    ("GPL-3.0", "gpl3-name", GPL + r"3\b"),
    ("GPL-2.0", "gpl2-name", GPL + r"2\b"),
    ("LGPL-3.0", "lgpl3-name", LGPL + r"3\b"),
    ("LGPL-2.1", "lgpl21-name", LGPL + r"2\.1\b"),
    ("AGPL-3.0", "agpl3-name", r"((gnu )?affero general public licen[cs]e|(gnu )?agpl)" + VERSION + r"3\b"),
    ("MPL-2.0", "mpl2-name", r"(mozilla public licen[cs]e|mpl)( version)? ?v?2(\.0)?\b"),
    ("ISC", "isc-name", r"isc licen[cs]e\b"),
    ("BSD-3-Clause", "bsd3-name", r"(bsd 3 clause|(3|three) clause bsd|(new|modified|revised) bsd)\b"),
    ("BSD-2-Clause", "bsd2-name", r"(bsd 2 clause|(2|two) clause bsd|simplified bsd)\b"),
    ("CC0-1.0", "cc0-name", r"(creative commons )?(cc0|cc zero)\b"),
    ("CC-BY-NC-4.0", "ccbync4-name", CC_BY + NC + r" 4\.0\b"),
    ("CC-BY-NC-SA-4.0", "ccbyncsa4-name", CC_BY + NC + SA + r" 4\.0\b"),
    ("CC-BY-NC-ND-4.0", "ccbyncnd4-name", CC_BY + NC + ND + r" 4\.0\b"),
    ("CC-BY-SA-4.0", "ccbysa4-name", CC_BY + SA + r" 4\.0\b"),
    ("CC-BY-ND-4.0", "ccbynd4-name", CC_BY + ND + r" 4\.0\b"),
    ("CC-BY-4.0", "ccby4-name", CC_BY + r" 4\.0\b"),
)
#: Headings and notices of licences, normalised, and the identifier of each.
HEADINGS = {
    "mit license": "mit-name",
    "the mit license": "mit-name",
    "the mit license mit": "mit-name",
    "apache license version 2.0": "apache2-name",
    "apache license version 2.0 january 2004": "apache2-name",
    "apache license version 2.0 january 2004 http www.apache.org licenses": "apache2-name",
    "gnu general public license version 3 29 june 2007": "gpl3-name",
    "gnu general public license version 2 june 1991": "gpl2-name",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-name",
    "gnu lesser general public license version 2.1 february 1999": "lgpl21-name",
    "gnu affero general public license version 3 19 november 2007": "agpl3-name",
    "mozilla public license version 2.0": "mpl2-name",
    "mozilla public license 2.0": "mpl2-name",
    # Its notice goes on with "v. 2.0", where the sentence ends; earlier versions have another notice.
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-name",
    "isc license": "isc-name",
    "the isc license": "isc-name",
    "bsd 3 clause license": "bsd3-name",
    "bsd 2 clause license": "bsd2-name",
    "attribution 4.0 international": "ccby4-name",
    "attribution sharealike 4.0 international": "ccbysa4-name",
    "attribution noncommercial 4.0 international": "ccbync4-name",
}


def _short(licence: str) -> str:
    """A licence's short identifier as it stands in a normalised sentence."""
    return licence.lower().replace("-", " ")


#: Identifier of whole sentences: headings, and fields such as "License: MIT".
KNOWN = HEADINGS | {f"{field} {_short(licence)}": name for licence, name, _ in NAMES for field in ("license", "licence")}
#: Identifier and pattern of sentences that vary, in lower case with all but letters, digits and dots as single spaces.
SENTENCES = (
    *((name, f"({UNDER}{pattern}|{SHORT}{_short(licence)}(?! 0)\\b)") for licence, name, pattern in NAMES),
    ("reserved", r"\ball rights reserved\b"),
    ("mit-grant", r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software\b"),
    ("notice", r"\bthe above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies\b"),
    ("as-is", r"\bthe software is provided as is without warranty of any kind\b"),
    ("isc-grant", r"\bpermission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted\b"),
    ("isc-as-is", r"\bthe software is provided as is and the author disclaims all warranties\b"),
    ("bsd-use", r"\bredistribution and use in source and binary forms.* are permitted provided that the following conditions are met\b"),
    ("bsd-source", r"\bredistributions of source code must retain the above copyright notice\b"),
    ("bsd-binary", r"\bredistributions in binary form must reproduce the above copyright notice\b"),
    ("bsd-names", r"\bneither the names? of .* may be used to endorse or promote products\b"),
    ("apache2-comply", r"\byou may not use this file except in compliance with the license\b"),
    ("gpl3-free", r"\bunder the terms of the gnu general public license.{1,60} version 3 of the license\b"),
    ("gpl2-free", r"\bunder the terms of the gnu general public license.{1,60} version 2 of the license\b"),
)
#: Licence and the identifiers that its text has in this order; others may stand between them.
RULES = (
    *((licence, (name,)) for licence, name, _ in NAMES),
    ("MIT", ("mit-grant", "notice", "as-is")),
    ("GPL-3.0", ("gpl3-free",)),
    ("GPL-2.0", ("gpl2-free",)),
    ("ISC", ("isc-grant", "isc-as-is")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("proprietary", ("reserved",)),
)
#: Words of which every known sentence has one; other sentences need no lookup.
TELLING = r"licen[cs]e|permission|redistribut|reserved|warrant|neither|apache|gpl|\bmpl|\bbsd|\bcc0?\b|attribution"
#: Where sentences end. Stars also lead the lines of comments, so they are not taken for list items; "1." ends
#: one by its full stop.
ENDS = r"(?<=[.!?])\s+|\n[^\S\n]*\n\s*|\n[^\S\n]*(?=([-\u2022]|\(\w{1,2}\))\s)"


def scan_licences(docs: DataFrame, *, text: str = "text", keep_text: bool = True) -> DataFrame:
    """`docs` with `licence_sentences`, the identifiers in order, and `licences`, those whose rules match.

    A sentence ends at a blank line, before a list item, or at a full stop, question or exclamation mark before
    white space; single line breaks are white space. A sentence can hold several known ones. Null and empty texts
    have no sentences; repeated sentences are listed as often as they occur. A longer rule hides one that is its
    beginning, and rights reserved right before a grant are part of that licence. Existing columns of these names
    are replaced.
    """
    sentences = F.filter(F.split(text, ENDS), lambda s: F.lower(s).rlike(TELLING))
    plain = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}.]+", " "), r"\.(?= |$)", "")))

    known = F.create_map(*(F.lit(value) for entry in KNOWN.items() for value in entry))

    def identified(sentence: Column) -> Column:
        places = F.array(*(F.struct(F.regexp_instr(sentence, F.lit(pattern)).alias("at"), F.lit(name).alias("name")) for name, pattern in SENTENCES))
        varied = F.transform(F.array_sort(F.filter(places, lambda p: p["at"] > 0)), lambda p: p["name"])
        whole = F.try_element_at(known, sentence)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(varied)

    found = F.flatten(F.transform(plain, identified))
    found = F.when(F.lower(text).rlike(TELLING), found)
    out = docs.withColumn("licence_sentences", F.coalesce(found, F.array().cast("array<string>")))
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", " "), F.lit(" "))
    matched = []
    for name, rule in RULES:
        hit = sequence.rlike(_in_order(rule))
        for _, longer in RULES:
            if len(longer) > len(rule) and longer[: len(rule)] == rule:
                hit &= ~sequence.rlike(_in_order(longer))
        matched.append(F.when(hit, F.lit(name)))
    out = out.withColumn("licences", F.array_distinct(F.array_compact(F.array(*matched))))
    return out if keep_text else out.drop(text)


def _in_order(rule: tuple[str, ...]) -> str:
    return " " + " (?:.* )?".join(rule) + (" (?!mit-grant|isc-grant|bsd-use)" if rule == ("reserved",) else " ")
