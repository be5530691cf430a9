"""License scans by sentences: known license sentences, then rules over their order.

Texts are cut into sentences and normalised. Each known sentence has a name;
a text becomes the sequence of names found in it, and ordered rules turn
sequences into licenses. All of it is one projection inside the JVM: nothing
is shuffled, and each text is handled where it is read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a statement of a license may begin.
_UNDER = "((this .* is |it is )?(released|licensed|distributed|available|provided) under )?"

#: Identifiers of licenses in the SPDX list, for lines that give one.
IDENTIFIERS = (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

#: Begins the names of lines with an identifier.
_LISTED = "spdx-"

#: Names of license sentences, with a pattern for the normalised sentence: small letters and digits, words apart by one space.
SENTENCES = {
    "mit-name": f"{_UNDER}(the )?(terms of the )?mit license( mit)?",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .*",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied .*",
    "mit-liability": "in no event shall the authors or copyright holders be liable for any claim damages or other liability .*",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .*",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-source": "(1 )?redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "(2 )?redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation .*",
    "bsd-endorse": "(3 )?neither the name .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-name": f"{_UNDER}(the )?bsd license",
    "apache-2": f"{_UNDER}(the )?apache license version 2 0( the license)?",
    "apache-head": "apache license( version 2 0 january 2004.*)?",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl-2": "this .* is licensed under the gnu general public license version 2( only)?",
    "gpl-3": "this .* is licensed under the gnu general public license version 3( only)?",
    "gpl-free": "(.* free software )?you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-only-2": "version 2 of the license( only)?",
    "gpl-only-3": "version 3 of the license( only)?",
    "gpl-later-2": "(either )?version 2( of the license)? or at your option any later version",
    "gpl-later-3": "(either )?version 3( of the license)? or at your option any later version",
    "lgpl": "this .* is licensed under the gnu lesser general public license.*",
    "lgpl-free": "(.* free software )?you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-free": "(.* free software )?you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "lgpl-later-2.1": "(either )?version 2 1( of the license)? or at your option any later version",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc-by": "(this work is )?licensed under (a )?(cc by|creative commons attribution)( [1-4] 0)?( international)?( license)?",
    "cc-by-sa": "(this work is )?licensed under (a )?(cc by sa|creative commons attribution sharealike)( [1-4] 0)?( international)?( license)?",
    "cc-by-nc": "(this work is )?licensed under (a )?(cc by nc|creative commons attribution noncommercial)( [1-4] 0)?( international)?( license)?",
    "cc0": "(this work is )?(licensed|released) under cc0( 1 0)?( universal)?",
    "reserved": "(copyright .* )?all rights reserved",
    "gpl-text-2": "gnu general public license version 2 june 1991.*",
    "gpl-text-3": "gnu general public license version 3 29 june 2007.*",
    "lgpl-text-3": "gnu lesser general public license version 3 29 june 2007.*",
    "agpl-text-3": "gnu affero general public license version 3 19 november 2007.*",
    "mpl-text-2": "mozilla public license version 2 0.*",
}

#: Licenses and the sentence names that must follow one another, with other known sentences in between, except within one string; the first rules come first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-name",)),
    ("Apache-2.0", ("apache-2",)),
    ("GPL-2.0", ("gpl-2",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0", ("gpl-free gpl-only-2",)),
    ("GPL-3.0", ("gpl-free gpl-only-3",)),
    ("GPL-2.0-or-later", ("gpl-free gpl-later-2",)),
    ("GPL-3.0-or-later", ("gpl-free gpl-later-3",)),
    ("LGPL", ("lgpl",)),
    ("LGPL-2.1-or-later", ("lgpl-free lgpl-later-2.1",)),
    ("LGPL-3.0-or-later", ("lgpl-free gpl-later-3",)),
    ("AGPL-3.0-or-later", ("agpl-free gpl-later-3",)),
    ("Apache-2.0", ("apache-head", "apache-terms")),
    ("MPL-2.0", ("mpl-2",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY", ("cc-by",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC0-1.0", ("cc0",)),
    ("GPL-2.0", ("gpl-text-2",)),
    ("GPL-3.0", ("gpl-text-3",)),
    ("LGPL-3.0", ("lgpl-text-3",)),
    ("AGPL-3.0", ("agpl-text-3",)),
    ("MPL-2.0", ("mpl-text-2",)),
    # Rights reserved in front of a license sentence are part of that license's copyright line.
    ("Proprietary", ("reserved(?= $)",)),
)
#: Where a rule and a shorter one of the same family hold, only the first counts.
INSTEAD = {"BSD-2-Clause": "BSD-3-Clause"}

#: Every license sentence has one of these words; others need no further look.
_TELLING = "(?i)licen[sc]e|permi|copyright|redistribut|software|warrant|liab|endorse|cc0|reserved|later\\W+version|terms\\W+and\\W+conditions"
#: Ends of sentences within a line: not the point of "v. 2.0" or the colon before an identifier, but the comma before the version in notices of the GPL, which others write as a semicolon.
_ENDS = r"(?<=[.!?;:])(?!(?<=\b[vV]\.)\s+\d)(?<!Identifier:)\s+|(?<=Foundation,)[^A-Za-z0-9]+(?=(?:either\s+)?version\s)"


def sentences(text: Column, wrapped: bool) -> Column:
    """Sentences of a text that may have to do with a license, normalised. ``wrapped``: single line ends are spaces, else they end sentences."""
    ends = _ENDS + (r"|\n\s*\n" if wrapped else r"|\n")
    telling = F.filter(F.split(text, ends), lambda s: s.rlike(_TELLING))
    return F.transform(telling, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))


def sentence_names(found: Column) -> Column:
    """The names of the known ones among normalised sentences, in order."""
    def name(sentence: Column) -> Column:
        named = F.lit(None).cast("string")
        for one, pattern in reversed(SENTENCES.items()):
            named = F.when(sentence.rlike(f"^{pattern}$"), one).otherwise(named)
        # A line with an identifier is looked up, whatever comments it stands in.
        listed = F.create_map(*[F.lit(x) for one in IDENTIFIERS for x in (re.sub("[^a-z0-9]+", " ", one.lower()), _LISTED + one)])
        identifier = F.regexp_extract(sentence, "spdx license identifier (.*)$", 1)
        return F.coalesce(named, F.when(sentence.contains("spdx license identifier "), F.try_element_at(listed, identifier)))

    return F.filter(F.transform(found, name), lambda x: x.isNotNull())


def licenses(names: Column) -> Column:
    """The licenses whose rules the sequence of names follows, in the order of the rules, then those given by identifier."""
    text = F.concat(F.lit(" "), F.array_join(names, " "), F.lit(" "))
    held = F.array_distinct(F.array_compact(F.array(*[F.when(text.rlike(" " + " (.* )?".join(rule) + " "), license_) for license_, rule in RULES])))
    listed = F.transform(F.filter(names, lambda x: x.startswith(_LISTED)), lambda x: F.replace(x, F.lit(_LISTED), F.lit("")))
    held = F.array_distinct(F.concat(held, listed))
    return F.filter(held, lambda x: ~F.coalesce(F.array_contains(held, F.element_at(F.create_map(*[F.lit(y) for pair in INSTEAD.items() for y in pair]), x)), F.lit(False)))


def find_licenses(documents: DataFrame, text: str = "text", keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Recognise the licenses that whole texts state.

    Returns the columns ``keep``, ``license_sentences`` (names of known
    sentences in order) and ``licenses``. Line ends may be part of a sentence or
    end it, so each text is read both ways and the reading with more known
    sentences counts. Null and empty texts have none; repeated rows are each
    reported.
    """
    rows = documents.select(*[F.col(f"`{c}`").alias(f"keep{i}") for i, c in enumerate(keep)], F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    likely = F.when(F.col("text").rlike(_TELLING), F.col("text")).otherwise("")
    rows = rows.select(*rows.columns[:-1], sentence_names(sentences(likely, True)).alias("wrapped"), sentence_names(sentences(likely, False)).alias("lines"))
    rows = rows.select(*rows.columns[:-2], F.when(F.size("wrapped") > F.size("lines"), F.col("wrapped")).otherwise(F.col("lines")).alias("names"))
    return rows.select(*rows.columns[:-1], "names", licenses(F.col("names")).alias("licenses")).toDF(*keep, "license_sentences", "licenses")
