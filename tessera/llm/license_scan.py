"""Finding licences by the digest of their canonical text.

Texts are brought to one canonical form: lower case, no punctuation, no copyright
lines, one spelling for equivalent words.  The digests of entire texts are then joined with those of known licences.
An entire text is a document, a paragraph of it or a line of it, so a notice inside a document is found too.
Full terms are also found as a passage: as many words as they have, from a line that begins like them, however
those words are split into lines and paragraphs.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]{0,8}(?:copyright[^\p{L}\p{N}\n]{1,4}(?:c[^\p{L}\n]|\d{4})|\(c\)|©)[^\n]*"

#: Equivalent spellings of lower-case words with one blank between them, and the strings one of which such a text has.
_SPELLINGS = (
    (r"\blicence", "license"),
    (r"\bgnu gpl\b|\bgpl\b", "gnu general public license"),
    (r"\b(?:v|ver|version) ?(?=\d)", "version "),
    (r"\bcreative commons attribution non ?commercial\b", "cc by nc"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bcopyright owner\b", "copyright holder"),
    (r"\bneither the name of [^\n]{1,100}?(?:\n[^\n]{1,100}?)?\bnor the\b", "neither the name of the copyright holder nor the"),
)
_SPELLED = ("licen", "gpl", "creative commons", "copyright owner", "neither the name")
_START = 14  # signs that a line shares with the terms that begin there

#: Names under which licences are cited.
_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    **{f"GPL-{v}.0": (f"GNU General Public License, version {v}", f"GNU General Public License v{v}.0") for v in (1, 2, 3)},
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    **{f"CC-{kind.replace(' ', '-')}-{v}": (f"CC {kind} {v}",)
       for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for v in ("2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": ("CC0 1.0",),
}
_NOTICES = ("{}", "Licensed under {}", "Licensed under the {}", "This work is licensed under {}",
            "This work is licensed under the {}", "Released under {}", "Released under the {}",
            "Distributed under the {}", "License: {}")

_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_TERMS = {"MIT": (_MIT_TERMS, "MIT License\n" + _MIT_TERMS), "ISC": (_ISC_TERMS, "ISC License\n" + _ISC_TERMS)}


def _full_terms() -> list[tuple[str, str]]:
    """Licences and their full terms, with and without what usually stands around them."""
    texts = [(n, t) for n, terms in _TERMS.items() for t in terms]
    for file in files(__package__).joinpath("licenses").iterdir():
        if file.name.endswith(".txt"):
            name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
            terms = text.split("END OF TERMS AND CONDITIONS")[0]
            texts += [(name, text), (name, terms), (name, terms + "END OF TERMS AND CONDITIONS")][:3 if terms != text else 1]
            texts += [(name, part) for part in re.split(r"(?m)^={20,}$", text) if 5000 < len(part) < len(text) - 100]
            if name.startswith("BSD"):  # its conditions are numbered or not
                texts.append((name, re.sub(r"(?m)^\d\. ", "", text)))
    return texts


def _inlined(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def canonical(rows: DataFrame, text: str, form: str) -> DataFrame:
    """Add the canonical form of a text: words with single blanks between them, on the lines of the text."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    spelled = F.col(form)
    for pattern, spelling in _SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, spelling)
    about = reduce(or_, (F.contains(F.col(form), F.lit(s)) for s in _SPELLED))
    return rows.withColumn(form, plain).withColumn(form, F.when(about, spelled).otherwise(F.col(form)))


def _joined(form: Column) -> Column:
    """The words of a canonical text on one line."""
    return F.trim(F.regexp_replace(form, r" *\n[ \n]*", " "))


def _digest(words: Column) -> Column:
    return F.md5(words.cast("binary"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of the built-in notices and terms: ``license``, ``digest``, ``length``, ``start``.

    ``start`` is how the first line of full terms begins, null for notices.  Tables of the same form can be added.
    """
    texts = [{"license": n, "text": notice.format(name), "full": False}
             for n, names in _NAMES.items() for name in names for notice in _NOTICES
             if notice != "{}" or not name.isalpha()]  # a line with "MIT" alone may mean the university
    texts += [{"license": n, "text": t, "full": True} for n, t in _full_terms()]
    form = canonical(_inlined(spark, texts, "license:string,text:string,full:boolean"), "text", "form")
    words = _joined(F.regexp_replace("form", r"^\s+", ""))
    start = F.when(F.col("full"), F.substring(F.trim(F.regexp_extract("form", r"^\s*([^\n]+)", 1)), 1, _START))
    found = form.select("license", _digest(words).alias("digest"), F.length(words).alias("length"), start.alias("start")).groupBy(
        "digest", "length").agg(F.min("license").alias("license"), F.min("start").alias("start"))
    # The texts themselves are long, and the plans of the scan need not carry them.
    return _inlined(spark, [r.asDict() for r in found.collect()], "license:string,digest:string,length:int,start:string")


def _passages(form: Column, starts: dict[str, list[int]]) -> Column:
    """Words from every line that begins like known terms, as many as those have."""
    lines = F.filter(F.transform(F.split(form, r"\n"), lambda x: F.trim(x)), lambda x: x != "")
    lengths = F.create_map(*(x for k, n in starts.items() for x in (F.lit(k), F.array(*map(F.lit, n)))))
    at = F.filter(F.transform(lines, lambda x, i: F.when(F.substring(x, 1, _START).isin(*starts), F.struct(
        (i + 1).alias("at"), F.substring(x, 1, _START).alias("start")))), lambda x: x.isNotNull())
    # A line has a sign and a blank at least.
    return F.flatten(F.transform(at, lambda x: F.transform(F.try_element_at(lengths, x["start"]), lambda n: F.substring(
        F.array_join(F.slice(lines, x["at"], n), " "), F.lit(1), n))))


def scan(docs: DataFrame, known: DataFrame | None = None, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every document that has one: ``doc_id``, ``license``, ``scope``, ``times``.

    ``scope`` is ``text`` if the whole document is the licence's text, else ``paragraph``, ``line`` or, for full terms
    inside a document, ``passage``.
    A null or empty text has no licence; repeated rows of a document add to ``times``.
    ``known`` is a table of digests (by default the built-in one); Spark picks the join by its size.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    longest = known.agg(F.max("length")).first()[0] or 0
    starts: dict[str, list[int]] = {}
    if "start" in known.columns:
        for row in known.where("start is not null").select("start", "length").distinct().orderBy("start", "length").collect():
            starts.setdefault(row["start"], []).append(row["length"])
    form = canonical(docs.select(F.col(document).alias("doc_id"), F.col(text).alias("text")), "text", "form")

    def named(scope: str, texts: Column) -> Column:
        return F.transform(texts, lambda part: F.struct(F.lit(scope).alias("scope"), part.alias("part")))

    parts = form.select("doc_id", F.explode(F.concat(
        named("text", F.array("form")), named("paragraph", F.split("form", r"\n ?\n")), named("line", F.split("form", r"\n")),
        *([named("passage", _passages(F.col("form"), starts))] if starts else [])
    )).alias("x"))
    # A text longer than every known one, line ends and blanks aside, has none of their digests.
    short = parts.where(F.length(F.trim("x.part")) <= 2 * longest).select(
        "doc_id", "x.scope", _joined(F.col("x.part")).alias("words")).where(F.length("words").between(1, longest))
    found = short.select("doc_id", "scope", _digest(F.col("words")).alias("digest")).join(known.select("digest", "license"), "digest")
    return found.groupBy("doc_id", "license", "scope").agg(F.count(F.lit(1)).alias("times"))
