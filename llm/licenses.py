"""Recognise licence texts by canonical digests.

A text is brought to a canonical form: copyright statements go, case, punctuation and white space are
levelled, and equivalent spellings become one. Its digest is then joined to those of the known
licences. The known texts are the files in the folder license_texts, named by their SPDX identifier
and, after an underscore, the variant; they are also known without an appendix on how to apply them.
Notices are one-line statements of a licence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from llm.batches import add_text_columns

TEXTS = Path(__file__).with_name("license_texts")

#: Spellings that mean the same in licences, the second one being used.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "copyright holder": "copyright owner", "favour": "favor",
    "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment", "https": "http", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "labour": "labor", "licence": "license", "licenced": "licensed",
    "maximise": "maximize", "modelled": "modeled", "non commercial": "noncommercial", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "sub license": "sublicense", "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while",
    "wilful": "willful",
}

#: One-line notices and their licences.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License.": "MIT",
    "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
    "Licensed under the Mozilla Public License, Version 2.0.": "MPL-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
}


_YEAR = r"(\d{4}|[\[<{]|y{4}\b|year\b)"  # or a placeholder for it
#: Lines of the terms can start with "copyright" or "(c)" too.
_COPYRIGHT_LINE = re.compile(rf"\W*(copyright:?\s*(\(c\)|©|{_YEAR})|©|\(c\)\s*(copyright\b|{_YEAR})|all rights reserved\W*$)")
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_BETWEEN_WORDS = re.compile(r"[\W_]+")
_SINGLE = {spelling: usual for spelling, usual in SPELLINGS.items() if " " not in spelling}
_PAIRS = {f" {spelling} ": f" {usual} " for spelling, usual in SPELLINGS.items() if " " in spelling}


def canonical(text: str) -> str:
    """The words of a text as far as they matter for telling licences apart."""
    lines = (line for line in text.lower().split("\n") if not _COPYRIGHT_LINE.match(line))
    words = _BETWEEN_WORDS.sub(" ", "\n".join(lines)).split()
    if not _SINGLE.keys().isdisjoint(words):
        words = [_SINGLE.get(word, word) for word in words]
    padded = f" {' '.join(words)} "
    for spelling, usual in _PAIRS.items():
        padded = padded.replace(spelling, usual)
    return padded.strip()


def digest(text: str | None) -> str | None:
    """The digest of the canonical form; None if nothing is left of the text."""
    words = canonical(text or "")
    return hashlib.sha256(words.encode()).hexdigest() if words else None


def _text_digests() -> Callable[[pa.Array], list[pa.Array]]:
    return lambda texts: [pa.array([digest(text) for text in texts.to_pylist()], pa.string())]


def _line_digests() -> Callable[[pa.Array], list[pa.Array]]:
    def run(texts: pa.Array) -> list[pa.Array]:
        lines = [{digest(line) for line in (text or "").split("\n")} - {None} for text in texts.to_pylist()]
        return [pa.array([list(found) for found in lines], pa.list_(pa.string()))]

    return run


def known_licenses(spark) -> DataFrame:
    """(digest, license) of the known licence texts and notices, few enough to travel to every task."""
    texts = [(path.read_text(encoding="utf-8"), path.stem.partition("_")[0]) for path in sorted(TEXTS.glob("*.txt"))]
    for text, name in texts[:]:
        terms, end, _ = text.partition(_END_OF_TERMS)
        texts += [(terms, name), (terms + end, name)] if end else []
    known = {(digest(text), name) for text, name in [*texts, *NOTICES.items()]}
    return F.broadcast(spark.createDataFrame(sorted(known), "digest string, license string"))


def find_licenses(documents: DataFrame, text: str = "text", known: DataFrame | None = None) -> DataFrame:
    """Add digest, license (the whole text is this licence) and notices (licences named by its lines).

    `known` has a row for each digest; Spark picks the join by its size. Texts without words have no digest and no licence. Columns of
    the added names are replaced.
    """
    known = (known_licenses(documents.sparkSession) if known is None else known).select("digest", "license")
    text_key = F.sha2(F.col(text).cast("binary"), 256).alias("_text_key")
    lines = add_text_columns(documents.select(text), text, "digests array<string>", _line_digests)
    notices = (
        lines.select(text_key, F.explode("digests").alias("digest")).join(known, "digest")
        .groupBy("_text_key").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    )
    rows = add_text_columns(documents.drop("license", "notices"), text, "digest string", _text_digests)
    none = F.array().cast("array<string>")
    return (
        rows.join(known, "digest", "left").withColumn("_text_key", text_key).join(notices, "_text_key", "left")
        .withColumn("notices", F.coalesce("notices", none)).drop("_text_key")
    )
