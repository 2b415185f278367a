"""License detection: ordered signature rules over normalised text.

A keyword prefilter decides which texts are looked at and which rules are tried on them.
Detections that overlap are resolved by priority and containment: one that lies inside a
detection of equal or higher priority is dropped.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.columns import PUNCTUATION, ascii_lower, let

#: Phrases that name a license by themselves, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Families: label, keyword that must occur, pattern of the name in normalised words, versions.
FAMILIES = (
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", ("1", "2", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3")),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[sc]e", ("2 1", "3")),
    ("lgpl", "library general", "(?:gnu )?library general public licen[sc]e", ("2",)),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1", "3")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("3",)),
    ("fdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache(?: software)? licen[sc]e", ("1 0", "1 1", "2 0")),
    ("mit", "mit", "(?:mit|expat|x11) licen[sc]e", ()),
    ("bsd", "bsd", "(?:(?:[234]|two|three|four|zero|0) clause )?bsd(?: style)? licen[sc]e", ()),
    ("isc", "isc", "isc licen[sc]e", ()),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1 0", "2 0")),
    ("eupl", "european union", "european union public licen[sc]e", ("1 1", "1 2")),
    ("cddl", "common development", "common development and distribution licen[sc]e", ("1 0", "1 1")),
    ("cpl", "common public", "common public licen[sc]e", ("1 0",)),
    ("artistic", "artistic", "artistic licen[sc]e", ("1 0", "2 0")),
    ("boost", "boost", "boost software licen[sc]e", ("1 0",)),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", ()),
    ("unlicense", "unlicense", "(?:the )?unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("2",)),
    ("postgresql", "postgresql", "postgresql licen[sc]e", ()),
    ("python", "python", "python(?: software foundation)? licen[sc]e", ("2", "2 0")),
    ("cc0", "cc0", "cc0", ("1 0",)),
    ("cc-by-sa", "by sa", "(?:cc|creative commons) by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "by nc", "(?:cc|creative commons) by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "by nd", "(?:cc|creative commons) by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "attribution share", "creative commons attribution share ?alike", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "attribution non", "creative commons attribution non ?commercial", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", "cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "commons attribution", "creative commons attribution", ("2 0", "2 5", "3 0", "4 0")),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in ?to|in|to) the public domain", ()),
    ("proprietary", "all rights reserved", "copyright .{1,60} all rights reserved", ()),
)
#: SPDX short identifiers of each label, as they are written.
IDENTIFIERS = {
    "mit": "MIT MIT-0 X11",
    "isc": "ISC",
    "apache": "Apache-1.0 Apache-1.1 Apache-2.0",
    "bsd": "0BSD BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSD-Source-Code",
    "gpl": "GPL-1.0 GPL-2.0 GPL-3.0",
    "lgpl": "LGPL-2.0 LGPL-2.1 LGPL-3.0",
    "agpl": "AGPL-1.0 AGPL-3.0",
    "fdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3",
    "mpl": "MPL-1.0 MPL-1.1 MPL-2.0",
    "epl": "EPL-1.0 EPL-2.0",
    "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2",
    "cddl": "CDDL-1.0 CDDL-1.1",
    "cpl": "CPL-1.0",
    "artistic": "Artistic-1.0 Artistic-2.0",
    "boost": "BSL-1.0",
    "zlib": "Zlib",
    "unlicense": "Unlicense",
    "wtfpl": "WTFPL",
    "postgresql": "PostgreSQL",
    "python": "PSF-2.0 Python-2.0",
    "ofl": "OFL-1.0 OFL-1.1",
    "ncsa": "NCSA",
    "ms-pl": "MS-PL",
    "ms-rl": "MS-RL",
    "upl": "UPL-1.0",
    "afl": "AFL-2.1 AFL-3.0",
    "osl": "OSL-3.0",
    "odbl": "ODbL-1.0",
    "cecill": "CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C",
    "sspl": "SSPL-1.0",
    "busl": "BUSL-1.1",
    "cc0": "CC0-1.0",
    "cc-by": "CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc-by-nc": "CC-BY-NC-2.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "cc-by-nd": "CC-BY-ND-2.0 CC-BY-ND-3.0 CC-BY-ND-4.0",
}
#: Sentences that stand in the text of one license only: label, keyword, pattern in normalised words.
SENTENCES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost", "hereby granted", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification (?:are|is) permitted"),
    ("apache", "redistribution and use", "redistribution and use in source and binary forms .{1,2500} products derived from this software may not be called apache"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("bsd", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    ("postgresql", "hereby granted", "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "implied warranty", "provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want to public", "do what the f[a-z]+ you want to public licen[sc]e"),
    ("python", "psf hereby", "psf hereby grants licensee"),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e"),
    ("apache", "apache", "apache(?: v| version)? ?2(?: 0)? licen[sc]e"),
    ("apache", "apache org", "apache org licenses license [12] [01]"),
    ("cc-by", "creativecommons org", "creativecommons org licenses by(?= [1-9])"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licenses by nd"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero"),
)
#: Ways to grant a license: text before the name, and the priority of such a detection.
GRANTS = (
    ("spdx license identifier ", 4),
    ("(?:re)?licen[sc]ed under (?:the (?:terms of )?)?(?:the )?", 3),
    ("(?:distributed|released|available|published) under (?:the (?:terms of )?)?(?:the )?", 3),
    ("", 1),
)
#: One pattern that some text of every rule and phrase matches.
_GATE = (
    r"(?i)licen[sc]|gpl|wtfpl|cc0|cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by|creative|public|rights|hereby|redistribution|implied|apache"
    r"|[a-z]-[0-9]\.[0-9]|[0-9]-clause|bsd-source|cecill|ms-[pr]l|(?:released|distributed|available|published)[^a-z0-9]+under|open[^a-z0-9]+font"
)


def _plain(identifier: str) -> str:
    """An identifier in normalised words."""
    return identifier.lower().replace("-", " ").replace(".", " ")


def _any_of(identifiers: list[str]) -> str:
    return f"(?:{'|'.join(sorted(map(_plain, identifiers), key=len, reverse=True))})(?: only| or later)?"


def signature_rules() -> list[tuple[str, str, str, int]]:
    """All rules, most specific first: (keyword, pattern, label, priority).

    A keyword with capitals must occur in the text as it is written, any other in the normalised text.
    """
    rules = []
    for (label, keyword, name, versions), (before, priority) in product(FAMILIES, GRANTS):
        for version in versions:
            rules.append((keyword, f" {before}{name}(?: v| version)? ?{version}(?= )", label, priority + 1))
        rules.append((keyword, f" {before}{name}(?= )", label, priority))
    rules += [(keyword, f" {sentence}(?= )", label, 3) for label, keyword, sentence in SENTENCES]
    # Up to four earlier terms of a license expression, such as "MIT OR" or "GPL-2.0 WITH Classpath-exception-2.0 AND".
    # Written out, as a look-behind takes no repeated groups.
    stems = {re.sub(r"(?: [0-9])+( clause)?.*", "", _plain(i)) for names in IDENTIFIERS.values() for i in names.split()}
    stem = "|".join(sorted(stems, key=lambda x: (-len(x), x)))
    term = f"(?:(?:{stem})(?: [0-9])?(?: [0-9])?(?: clause)?(?: patent| clear| only| or later)?|[a-z0-9]{{1,20}} exception(?: [0-9] [0-9])?|linux syscall note)"
    earlier = f"(?: {term}(?: or| and| with)?)?" * 4
    for label, names in IDENTIFIERS.items():
        own = _any_of(names.split())
        for keyword, between in (("spdx license identifier", earlier), ("opensource org licenses", "")):
            rules.append((keyword, f" {own}(?= )(?<= {keyword}{between} {own})", label, 4))
        rules.append((" under ", f" (?:licen[sc]ed|distributed|released|available|published) under (?:the (?:terms of )?)?(?:the )?{own}(?= )", label, 3))
        for name in names.split():
            if "-" in name:
                rules.append((name, f" {_plain(name)}(?= )", label, 2))
            else:
                rules.append((name, f" (?:licen[sc]es?(?: text| type| name| id)? {_plain(name)}|{_plain(name)} licen[sc]ed)(?= )", label, 2))
    return sorted(rules, key=lambda r: -r[3])


def _places(text: Column, pattern: Column, label: Column, priority: Column) -> Column:
    """Every match of a pattern as (start, end, priority, label), in character positions."""
    between = F.split(text, pattern, F.lit(-1))

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(F.get(between, F.size(seen["found"])))
        place = F.struct(start.alias("start"), (start + F.length(match)).alias("end"), priority.alias("priority"), label.alias("label"))
        return F.struct((start + F.length(match)).alias("at"), F.concat(seen["found"], F.array(place)).alias("found"))

    none = F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>")
    return F.aggregate(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"]
    )


def _detections(text: Column, written: Column) -> Column:
    """Detections in a normalised text that no other detection of equal or higher priority contains."""
    rules = lambda cased: F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(p).alias("p"), F.lit(name).alias("label"), F.lit(n).alias("n"))
        for k, p, name, n in signature_rules() if (k != k.lower()) == cased
    ])
    tried = F.concat(F.filter(rules(False), lambda r: F.contains(text, r["k"])), F.filter(rules(True), lambda r: F.contains(written, r["k"])))
    found = F.array_distinct(F.flatten(F.transform(tried, lambda r: _places(text, r["p"], r["label"], r["n"]))))
    inside = lambda x, y: (
        (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (y["priority"] >= x["priority"])
        & ((y["end"] - y["start"] > x["end"] - x["start"]) | (y["priority"] > x["priority"]))
    )
    return let(found, lambda all_: F.filter(all_, lambda x: ~F.exists(all_, lambda y: inside(x, y))))


def _word_index(before: Column) -> Column:
    """Number of words in normalised text before a match."""
    return F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))


def detect_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``: word count, phrase places, detections and labels of every text.

    Fields: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the phrases in ``PHRASES``
    (words count from 0, null without a phrase); ``base_labels`` and ``labels``, sorted arrays;
    ``detections`` (start, end, priority, label in normalised text); ``score``, 0 without a label and
    higher for an explicit grant.  Null and empty texts have no words.  All other columns stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    separated = F.concat(F.lit(" "), F.regexp_replace(ascii_lower(body), PUNCTUATION, " "), F.lit(" "))
    normal = F.when(body.rlike(_GATE), F.regexp_replace(separated, " {2,}", " ")).otherwise(F.lit(" "))

    def facts(t: Column) -> Column:
        count = lambda p: F.regexp_count(t, F.lit(f" {p}(?= )"))
        first = [F.when(F.instr(t, f" {p} ") > 0, _word_index(F.substring_index(t, f" {p} ", 1))) for p in PHRASES]
        last = [
            F.when(F.instr(t, f" {p} ") > 0, _word_index(F.regexp_extract(t, f"(?s)^(.*) {p} ", 1))) for p in PHRASES
        ]
        base = F.array_distinct(F.array_compact(F.array(*[F.when(count(p) > 0, F.lit(name)) for p, name in PHRASES.items()])))
        return F.struct(
            sum((count(p) for p in PHRASES), F.lit(0)).cast("long").alias("n_base"),
            F.least(*first).cast("long").alias("first_word"),
            F.greatest(*last).cast("long").alias("last_word"),
            F.array_sort(base).alias("base_labels"),
            F.when(F.length(t) > 1, _detections(t, body)).alias("detections"),
        )

    found = F.col("_f.detections")
    named = F.array_union("_f.base_labels", F.coalesce(F.transform(found, lambda d: d["label"]), F.array().cast("array<string>")))
    # "All rights reserved" also heads the notices of open licenses; it decides only where no license is granted.
    labels = F.array_sort(F.when(F.size(named) > 1, F.array_remove(named, "proprietary")).otherwise(named))
    best = F.coalesce(F.array_max(F.transform(found, lambda d: d["priority"])), F.lit(0))
    words = F.regexp_count(body, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    return (
        docs.withColumn("_f", let(normal, facts))
        .withColumn("licenses", F.struct(
            words.alias("n_words"), "_f.n_base", "_f.first_word", "_f.last_word", "_f.base_labels",
            labels.alias("labels"), "_f.detections",
            F.when(F.size(labels) == 0, F.lit(0.0)).otherwise(F.greatest(best, F.lit(1)) / 5).alias("score"),
        ))
        .drop("_f")
    )
