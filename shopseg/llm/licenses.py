"""Finding licence statements in texts by known sentences and ordered rules.

Texts are normalised (lower case, single spaces, no punctuation, one spelling of licence)
and searched for phrases that licence texts, notices and tags are made of. Every phrase of
a sentence counts, so one that names two licences gives both. The identifiers found, in the
order of the text, are then read by rules: each names a licence for a sequence of
identifiers. An earlier rule takes its sentences away from later ones, so a three-clause
licence isn't also reported as a two-clause one.

A licence "or any later version" is reported as the version named. Mentions without a
version, such as "under the GPL", name no licence.
"""

from __future__ import annotations

from itertools import groupby, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences with versions: identifier, licence, names in texts, versions.
FAMILIES = [
    ("Gpl{}Ref", "GPL-{}", ["general public license", "gpl"], ["1.0", "2.0", "3.0"]),
    ("Lgpl{}Ref", "LGPL-{}", ["lesser general public license", "library general public license", "lesser gpl", "lgpl"], ["2.0", "2.1", "3.0"]),
    ("Agpl{}Ref", "AGPL-{}", ["affero general public license", "affero gpl", "agpl"], ["1.0", "3.0"]),
    ("Gfdl{}Ref", "GFDL-{}", ["gnu free documentation license", "gfdl"], ["1.1", "1.2", "1.3"]),
    ("Apache{}Ref", "Apache-{}", ["apache license", "apache software license", "apache org licenses license"], ["1.1", "2.0"]),
    ("Mpl{}Ref", "MPL-{}", ["mozilla public license", "mpl"], ["1.0", "1.1", "2.0"]),
    ("Epl{}Ref", "EPL-{}", ["eclipse public license", "epl"], ["1.0", "2.0"]),
    ("Cddl{}Ref", "CDDL-{}", ["common development and distribution license", "cddl"], ["1.0", "1.1"]),
    ("Eupl{}Ref", "EUPL-{}", ["european union public license", "eupl"], ["1.0", "1.1", "1.2"]),
    ("Boost{}Ref", "BSL-{}", ["boost software license"], ["1.0"]),
    ("Artistic{}Ref", "Artistic-{}", ["artistic license"], ["1.0", "2.0"]),
    ("Ofl{}Ref", "OFL-{}", ["sil open font license", "ofl"], ["1.0", "1.1"]),
]
GNU = FAMILIES[:3]

#: Terms of Creative Commons licences, as they are spelled out.
CC_TERMS = {"by": ["attribution"], "nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
            "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"]}


def _creative_commons(terms: str) -> tuple[str, str, list[str], list[str]]:
    spelled = ["creative commons " + " ".join(words) for words in product(*[CC_TERMS[t] for t in terms.split()])]
    names = [f"cc {terms}", f"creative commons {terms}", f"creativecommons org licenses {terms}", *spelled, *[f"{s} license" for s in spelled]]
    return (f"Cc{terms.title().replace(' ', '')}{{}}", f"CC-{terms.upper().replace(' ', '-')}-{{}}", names, ["1.0", "2.0", "2.5", "3.0", "4.0"])


FAMILIES += [_creative_commons(terms) for terms in ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd")]


def _short(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ")


def _versioned() -> list[tuple[str, str]]:
    """Phrases that name a licence of a family with its version."""
    found = []
    for family in FAMILIES:
        identifier, _, names, versions = family
        for name, version in product(names, versions):
            full, short = version.replace(".", " "), _short(version)
            forms = [f"{name} {full}", *[f"{name} {v}{n}" for v in ("version ", "v ", "v") for n in (short, full)]]
            if family in GNU:
                published = f"{name} as published by the free software foundation"
                forms += [f"{published} either version {short}", f"{published} version {short}", f"{name} either version {short}",
                          f"version {short} of the {name}", f"version {short} of the gnu {name}", f"version {full} of the gnu {name}"]
                if " " not in name:
                    forms += [f"{name} {short}", f"{name}v{short}", f"{name}{short}"]
            found += [(form, identifier.format(short.replace(" ", ""))) for form in dict.fromkeys(forms)]
    return found


#: Normalised phrase of a licence sentence, and its identifier. Of several that begin at one word, the longest counts.
SENTENCES = [
    *_versioned(),
    *[(f"{name} as published by the free software foundation", identifier.format("").replace("Ref", "Terms"))
      for identifier, _, names, _ in GNU for name in names],
    # Licence texts that mention other licences.
    ("licensed under version 3 of the gnu affero general public license into a single combined work", "Gpl3Ref"),
    ("licensed under version 3 of the gnu general public license into a single combined work", "Agpl3Ref"),
    ("incorporates the terms and conditions of version 3 of the gnu general public license", "Lgpl3Ref"),
    ("refer to the ordinary gnu general public license version 2", "LgplTerms"),
    ("secondary license means either the gnu general public license version 2 0 the gnu lesser general public license "
     "version 2 1 the gnu affero general public license version 3 0", "Mpl2Ref"),
    ("apache 2 0 license", "Apache2Ref"),
    ("apache 2 0 licensed", "Apache2Ref"),
    ("apache 2 license", "Apache2Ref"),
    ("you may not use this file except in compliance with the license", "ApacheUse"),
    ("the mit license", "MitRef"),
    ("mit licensed", "MitRef"),
    ("opensource org licenses mit", "MitRef"),
    *[(f"{how} {name}", identifier) for how in ("licensed under", "released under", "distributed under", "available under")
      for name, identifier in [("mit", "MitRef"), ("the mit", "MitRef"), ("apache 2 0", "Apache2Ref"), ("the apache 2 0", "Apache2Ref")]],
    *[(f"{word} mit license", "MitRef") for word in ("or", "and", "under", "an")],
    ("mit no attribution", "Mit0Ref"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "MitGrant"),
    ("shall be included in all copies or substantial portions of the software", "MitNotice"),
    ("permission is hereby granted free of charge to any person or organization obtaining a copy", "Boost1Ref"),
    ("redistributions of source code must retain the above copyright notice", "BsdSource"),
    ("redistributions in binary form must reproduce the above copyright notice", "BsdBinary"),
    ("all advertising materials mentioning features or use of this software must display the following acknowledgement", "BsdAds"),
    ("all advertising materials mentioning features or use of this software must display the following acknowledgment", "BsdAds"),
    ("names of its contributors may be used to endorse or promote products derived from this software", "BsdNames"),
    ("names of contributors may be used to endorse or promote products derived from this software", "BsdNames"),
    ("may not be used to endorse or promote products derived from this software", "BsdNames"),
    *[(phrase, f"Bsd{n}Ref") for n, word, others in [(2, "two", ["simplified", "freebsd"]), (3, "three", ["new", "modified", "revised"]), (4, "four", ["original"])]
      for phrase in [f"bsd {n} clause", f"{n} clause bsd", f"{word} clause bsd", *[f"{o} bsd license" for o in others]]],
    ("bsd zero clause", "Bsd0Ref"),
    ("zero clause bsd", "Bsd0Ref"),
    ("permission to use copy modify and or distribute this software for any purpose", "IscGrant"),
    ("permission to use copy modify and distribute this software for any purpose", "IscGrant"),
    ("provided that the above copyright notice and this permission notice appear in all copies", "IscNotice"),
    ("isc license", "IscRef"),
    ("zlib license", "ZlibRef"),
    ("in no event will the authors be held liable for any damages arising from the use of this software", "ZlibRef"),
    ("this is free and unencumbered software released into the public domain", "UnlicenseRef"),
    ("do what the fuck you want to public license", "WtfplRef"),
    ("cc0 1 0", "Cc0"),
    ("licensed under cc0", "Cc0"),
    ("creative commons zero", "Cc0"),
    ("creativecommons org publicdomain zero 1 0", "Cc0"),
    ("all rights reserved", "AllRights"),
]

#: Short names that stand for a licence only behind a tag, up to the end of its line.
TAGGED = {"mit": "MitRef", "mit 0": "Mit0Ref", "apache 2 0": "Apache2Ref", "apache 1 1": "Apache11Ref", "isc": "IscRef", "zlib": "ZlibRef",
          "0bsd": "Bsd0Ref", "unlicense": "UnlicenseRef", "wtfpl": "WtfplRef", "bsl 1 0": "Boost1Ref", "artistic 1 0": "Artistic1Ref",
          "artistic 2 0": "Artistic2Ref"}

#: Sequence of identifiers, and the licence it stands for; earlier rules take their sentences first, single sentences come last.
#: Other identifiers may stand between those of a sequence.
RULES = [
    (["BsdSource", "BsdBinary", "BsdAds", "BsdNames"], "BSD-4-Clause"),
    (["BsdSource", "BsdBinary", "BsdNames"], "BSD-3-Clause"),
    (["BsdSource", "BsdBinary"], "BSD-2-Clause"),
    (["MitGrant", "MitNotice"], "MIT"),
    (["Mit0Ref", "MitGrant"], "MIT-0"),
    (["IscGrant", "IscNotice"], "ISC"),
    (["Bsd0Ref", "IscGrant"], "0BSD"),
    (["Apache2Ref", "ApacheUse"], "Apache-2.0"),
    *[([identifier.format("").replace("Ref", "Terms"), identifier.format(_short(v).replace(" ", ""))], licence.format(v))
      for identifier, licence, _, versions in GNU for v in versions],
    *[([identifier.format(_short(v).replace(" ", ""))], licence.format(v)) for identifier, licence, _, versions in FAMILIES for v in versions],
    (["MitRef"], "MIT"),
    (["Mit0Ref"], "MIT-0"),
    (["IscGrant"], "0BSD"),
    (["IscRef"], "ISC"),
    (["Bsd0Ref"], "0BSD"),
    (["Bsd2Ref"], "BSD-2-Clause"),
    (["Bsd3Ref"], "BSD-3-Clause"),
    (["Bsd4Ref"], "BSD-4-Clause"),
    (["ZlibRef"], "Zlib"),
    (["UnlicenseRef"], "Unlicense"),
    (["WtfplRef"], "WTFPL"),
    (["Cc0"], "CC0-1.0"),
]

#: Every known phrase has a word that begins like this; texts without one need no search.
KEYWORDS = ["licen", "permission", "redistribution", "copyright", "creative", "endorse", "reserved", "released", "distributed", "available",
            "advertising", "attribution", "gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl", "ofl", "cc", "bsd", "liable", "substantial"]

#: Marks in normalised texts: the end of a sentence, and the start of a tag's licences.
END, TAG = "\ue000", "\ue001"
#: An SPDX tag, or a field such as "license": "MIT" in a package description.
TAG_LINE = (r"spdx-license-identifier:([^\n]*)|licen[sc]e[\"']?[ \t]*[:=][ \t\"'(\[]*"
            r"((?:mit|isc|zlib|0bsd|unlicense|wtfpl|[a-z-]{1,20}-\d)(?![a-z])[^\n]*)")


def _any_of(phrases: list[str]) -> str:
    """Regular expression for the longest of some phrases, read word by word."""
    split = sorted(p.split(" ", 1) for p in set(phrases))
    branches = []
    for word, group in groupby(split, lambda p: p[0]):
        rests = [p[1] for p in group if len(p) > 1]
        whole = len(rests) < sum(p[0] == word for p in split)
        branches.append(f"{word}(?= )" + (f"(?: {_any_of(rests)})" + "?" * whole if rests else ""))
    return f"(?:{'|'.join(branches)})"


def licence_sentences(text: Column) -> Column:
    """Identifiers of all licence phrases of a text, in its order (array<string>)."""
    lowered = F.lower(text)
    suspect = F.rlike(lowered, F.lit(f"(?<![a-z0-9])(?:{'|'.join(KEYWORDS)})"))
    plain = F.regexp_replace(lowered, TAG_LINE, f" {END} {TAG} $1$2 {END} ")
    plain = F.regexp_replace(plain, r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n", f" {END} ")
    plain = F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), rf"[^\p{{L}}\p{{N}}{END}{TAG}]+", " ")
    plain = F.replace(plain, F.lit("licenc"), F.lit("licens"))
    phrases = rf"(?<= )(?:{_any_of([p for p, _ in SENTENCES])}|(?<={TAG} [^{END}]{{0,200}}){_any_of(list(TAGGED))})"
    names = F.str_to_map(F.lit(",".join(f"{phrase}:{name}" for phrase, name in (TAGGED | dict(SENTENCES)).items())))
    found = F.transform(F.regexp_extract_all(plain, F.lit(phrases), F.lit(0)), lambda phrase: names[phrase])
    return F.when(suspect, found).otherwise(F.array().cast("array<string>"))


def found_licences(docs: DataFrame) -> DataFrame:
    """Licences of every document: doc_id, ``sentences`` (identifiers in order), ``licences`` and ``unexplained``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out, and each row gives one
    row. ``licences`` is sorted and without repeats, ``unexplained`` counts known sentences
    that no rule took. Null, empty and unlicensed texts have empty lists.
    """
    rows = docs.select("doc_id", F.coalesce(licence_sentences(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    # One character for each identifier, so that a sequence is a short pattern.
    signs = {name: chr(0xE100 + i) for i, name in enumerate(dict.fromkeys([*dict(SENTENCES).values(), *TAGGED.values()]))}
    sign = F.str_to_map(F.lit(",".join(f"{name}:{s}" for name, s in signs.items())))
    rows = rows.withColumn("left", F.array_join(F.transform("sentences", lambda name: sign[name]), ""))
    found = []
    for i, (names, licence) in enumerate(rule for rule in RULES if len(rule[0]) > 1):
        sequence = [signs[name] for name in names]
        pattern = f"([^{''.join(sequence)}]*+)".join(sequence)
        rows = rows.withColumn(f"rule{i}", F.when(F.rlike("left", F.lit(pattern)), F.lit(licence)))
        rows = rows.withColumn("left", F.regexp_replace("left", pattern, "".join(f"${k}" for k in range(1, len(names)))))
        found.append(f"rule{i}")
    single = F.str_to_map(F.lit(",".join(f"{signs[names[0]]}:{licence}" for names, licence in RULES if len(names) == 1)))
    rows = rows.withColumn("single", F.transform(F.regexp_extract_all("left", F.lit("."), F.lit(0)), lambda s: single[s]))
    return rows.select("doc_id", "sentences",
                       F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*found), "single")))).alias("licences"),
                       F.size(F.filter("single", lambda licence: licence.isNull())).alias("unexplained"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    return found_licences(spark.read.parquet(f"{folder}/documents.parquet"))
