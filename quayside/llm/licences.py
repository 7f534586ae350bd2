"""Recognising licence texts and notices by the digest of a canonical form.

Two texts that differ only in case, punctuation, line breaks, copyright lines or equivalent
spellings get the same digest, so an equality join with the digests of known texts finds them.
Both the whole document and each of its lines are looked up, as entire texts.
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

# Spellings that count as the second one.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "centre": "center", "favour": "favor", "fulfilment": "fulfillment", "honour": "honor",
    "licence": "license", "licenced": "licensed", "merchantibility": "merchantability",
    "non infringement": "noninfringement", "organisation": "organization", "recognised": "recognized",
    "sub license": "sublicense", "whilst": "while",
}
# Titles that stand above a licence text besides the one in its file.
TITLES = {
    "BSD-2-Clause": ["The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License",
                     "BSD-2-Clause"],
    "BSD-3-Clause": ["The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License",
                     "BSD-3-Clause", "Modified BSD License"],
    "ISC": ["The ISC License", "ISC License (ISC)", "ISC"],
    "MIT": ["The MIT License (MIT)", "The MIT License", "MIT License (MIT)", "MIT"],
}
# Wordings of a licence text that are as usual as the one in its file.
WORDINGS = {
    "BSD-2-Clause": [(r"(?m)^\d\. ", ""), ("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")],
    "BSD-3-Clause": [(r"(?m)^\d\. ", ""), ("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")],
    "ISC": [("and/or distribute", "and distribute")],
    **dict.fromkeys(["Apache-2.0", "GPL-2.0", "GPL-3.0"], [(r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"), ("http:", "https:")]),
    "MPL-2.0": [("http:", "https:")],
}
# Ways to name a licence in a notice such as "This work is licensed under the MIT License".
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
}
SUBJECTS = ["", "This work is ", "This file is ", "This software is ", "This project is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "available under "]

# A line that states a copyright: a sign, year, placeholder or name follows. Body text that wraps before
# "copyright notice" or "(c) You must" doesn't.
STATEMENT = (r"^\s*(?:(?i:copyright)[\s:,]*(?:(?i:\(c\))|[©\d<\[{])"
             r"|Copyright:?\s+(?!(?i:notice|licen[sc]e|holder|owner|law|and\b|or\b|similar|right|statement))\S"
             r"|\((?i:c)\)\s*(?:[\d<\[{]|(?i:copyright)|\p{Lu}\S*\s+\p{Lu})|©|(?i:all rights reserved))")


def canonical(text: Column) -> Column:
    """Lower case, words only, equivalent spellings united; a copyright statement becomes empty."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    united = F.concat(F.lit(" "), words, F.lit(" "))
    for other, usual in EQUIVALENT.items():
        united = F.replace(united, F.lit(f" {other} "), F.lit(f" {usual} "))
    spelled = F.when(words.rlike(r"\b(" + "|".join(EQUIVALENT) + r")\b"), F.trim(united)).otherwise(words)
    return F.when(text.rlike(STATEMENT), "").otherwise(spelled)


def digests(texts: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``digest`` and ``line`` of each text: the whole as line 0, then its lines from 1.

    Empty forms are left out, so NULL and wordless texts have no digest.
    """
    lines = F.transform(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n"), canonical)
    forms = texts.select(*keep, F.explode(F.array(lines)).alias("_lines"))
    whole = F.array_join(F.array_remove("_lines", ""), " ")
    return forms.select(*keep, F.posexplode(F.concat(F.array(whole), F.col("_lines"))).alias("line", "_form")) \
        .filter("_form != ''").select(*keep, "line", F.sha2("_form", 256).alias("digest"))


def usual_forms(licence: str, text: str) -> list[str]:
    """The text in its usual wordings, each with every usual title and without one."""
    title, body = text.strip().split("\n\n", 1)
    bodies = [body]
    for pattern, other in WORDINGS.get(licence, []):
        bodies += [re.sub(pattern, other, b) for b in bodies]
    return [f"{t}\n\n{b}" for t in [title, "", *TITLES.get(licence, [])] for b in dict.fromkeys(bodies)]


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text): the usual forms of the licence texts kept beside this module, and the usual one-line notices."""
    folder = Path(__file__).with_name("licence_texts")
    texts = [(path.stem, form) for path in sorted(folder.glob("*.txt")) for form in usual_forms(path.stem, path.read_text())]
    notices = [(licence, f"{subject}{verb}{article}{name}") for licence, names in NAMES.items()
               for subject, verb, article, name in product(SUBJECTS, VERBS, ["", "the "], names)]
    return spark.createDataFrame(texts + notices, "licence string, text string")


def known_digests(known: DataFrame) -> DataFrame:
    """(digest, licence) of the known texts."""
    return digests(known, ["licence"]).filter("line = 0").select("digest", "licence").distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, licence): each entire document (line 0) or line that is a known text.

    Repeated documents are reported each. ``known`` is one row per known text, from ``known_digests``. Mark it
    with ``broadcast`` only if its size is bounded.
    """
    return digests(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"]).join(known, "digest") \
        .select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents.

    The built-in texts are about a thousand, whatever the documents' number, so their digests go to every task.
    """
    return find_licences(read_table(spark, folder, "documents"), F.broadcast(known_digests(known_licences(spark))))
