"""Licence scan: digests of canonical texts looked up in a catalogue.

A text is made canonical by lower-casing it, dropping copyright lines,
unifying equivalent spellings and reducing punctuation and white space to
single blanks. The digest of the whole canonical text is joined to those of
the known licences. Lines are looked up the same way, since a document often
carries its licence as a one-line notice.

A null or empty text has no licence. Every row gives one row.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, with the one that is kept.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "wilful": "willful",
    "per cent": "percent",
    "https:": "http:",
}
COPYRIGHT_LINE = r"(?m)^[\s#*/;%-]*(?:copyright\s*(?:\(c\)|©|:|<|\[|\d)|\(c\)\s*\d|©).*$"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_0BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
"""
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Whole public licence texts, each in a file named by its licence.
TEXTS = Path(__file__).parent / "licence_texts"
#: Where the Free Software Foundation was or is found, as its licences say.
FSF_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
FSF_ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>")
#: Blanks to fill in, with other common ways to write them.
PLACEHOLDERS = {"Copyright [yyyy] [name": "Copyright {yyyy} {name", "<one line to give the program's name and a brief idea of what it does.>": "{description}"}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _bsd_forms(licence: str, text: str) -> list[str]:
    """With and without title, numbers and the line that reserves all rights."""
    name = licence.replace("-", " ", 1)
    titles = ("", f"{name} License\n", f"The {name} License\n", "BSD License\n")
    bodies = (text, re.sub(r"(?m)^\d\. ", "", text))
    return [title + rights + body for title in titles for rights in ("", "All rights reserved.\n") for body in bodies]


def _forms(text: str) -> list[str]:
    """With and without title and the advice after the terms, with each address and placeholder."""
    moved = [text, *(re.sub(FSF_ADDRESS, address, text, count=n) for address in FSF_ADDRESSES for n in (0, 1))]
    for usual, other in PLACEHOLDERS.items():
        moved += [t.replace(usual, other) for t in moved if usual in t]
    terms, end, _ = zip(*(t.partition(END_OF_TERMS) for t in moved))
    whole = [*moved, *terms, *(t + e for t, e in zip(terms, end))]
    return [*whole, *(t.strip().partition("\n\n")[2] for t in whole)]


def stored_texts() -> list[tuple[str, str]]:
    """(licence, text) of all files of ``TEXTS``, in the forms in which they are usually found."""
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        forms = _bsd_forms(path.stem, text) if path.stem.startswith("BSD") else _forms(text)
        found += [(path.stem, form) for form in dict.fromkeys(forms)]
    return found


#: (licence, text): public licence texts without titles and copyright lines, and usual one-line notices.
CATALOGUE = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", _ISC + _NO_WARRANTY),
    ("ISC", "ISC License\n" + _ISC + _NO_WARRANTY),
    ("0BSD", _0BSD + _NO_WARRANTY),
    ("0BSD", "BSD Zero Clause License\n" + _0BSD + _NO_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *stored_texts(),
]


def canonical_lines(text: F.Column) -> F.Column:
    """Canonical text with its line breaks kept: words parted by one blank."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for other, kept in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(kept))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def one_line(lines: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(lines, r" ?\n[ \n]*", " "))


def scan(docs: DataFrame, catalogue: list[tuple[str, str]] = CATALOGUE) -> DataFrame:
    """One row per row of ``docs``: doc_id, canonical_digest (SHA-256 of the
    whole canonical text), licence (of the whole text, or null) and notices
    (licences named by single lines, sorted, each once)."""
    spark = docs.sparkSession
    known = (
        spark.createDataFrame(catalogue, "licence string, text string")
        .select("licence", one_line(canonical_lines(F.col("text"))).alias("text"))
        .groupBy(F.sha2("text", 256).alias("canonical_digest"))
        .agg(F.min("licence").alias("licence"), F.max(F.length("text")).alias("length"))
    )
    listed = known.collect()  # as many rows as the catalogue
    names = F.create_map(*(F.lit(x) for r in listed for x in (r["canonical_digest"], r["licence"])))
    lengths = sorted({r["length"] for r in listed})
    # only a line as long as a known text can equal it, so few lines are hashed
    candidates = lambda lines: F.filter(F.transform(F.split(lines, "\n"), lambda line: F.trim(line)), lambda line: F.length(line).isin(lengths))
    named = lambda lines: F.transform(candidates(lines), lambda line: F.try_element_at(names, F.sha2(line, 256)))
    return (
        docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
        .select("doc_id", F.sha2(one_line(F.col("lines")), 256).alias("canonical_digest"), F.array_sort(F.array_distinct(F.array_compact(named(F.col("lines"))))).alias("notices"))
        .join(F.broadcast(known.select("canonical_digest", "licence")), "canonical_digest", "left")
        .select("doc_id", "canonical_digest", "licence", "notices")
    )
