"""Finding licence texts by the digest of their canonical form.

A text is brought into a canonical form in which copies of one licence are
equal: lower case, no copyright lines and titles, one spelling for words with
several, no punctuation, single spaces.  Compared are all runs of consecutive
paragraphs that are as long as a known licence, so it does not matter how a
copy is divided, and each line.  A run or line counts if its digest is known,
always entirely: a licence that someone changed is not that licence.
"""

from __future__ import annotations

import hashlib
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub license": "sublicense", "non infringement": "noninfringement", "merchantibility": "merchantability",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners", "favour": "favor",
    "organisation": "organization", "wilful": "willful", "acknowledgement": "acknowledgment", "per cent": "percent",
    "https": "http", "v2": "version 2", "v3": "version 3",
}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<http://www.gnu.org/licenses/>."""


def _full_text(name: str) -> str:
    return resources.files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8")


#: Known licence texts and notices: (licence, text).
LICENSES = (
    ("Apache-2.0", _full_text("Apache-2.0")),
    # many copies leave out the appendix
    ("Apache-2.0", _full_text("Apache-2.0").partition("APPENDIX:")[0]),
    ("Apache-2.0", _APACHE_HEADER),
    ("GPL-2.0", _full_text("GPL-2.0")),
    ("GPL-2.0", _GPL_HEADER.format(2)),
    ("GPL-3.0", _full_text("GPL-3.0")),
    ("LGPL-2.1", _full_text("LGPL-2.1")),
    ("LGPL-3.0", _full_text("LGPL-3.0")),
    ("MPL-2.0", _full_text("MPL-2.0")),
    ("CC0-1.0", _full_text("CC0-1.0")),
    ("GPL-3.0", _GPL_HEADER.format(3)),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_GRANT + """3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: Lines that only say who holds the rights, up to their end.
_COPYRIGHT = (r"(?im)^[^\p{L}\p{N}\n]*(copyright\b[ \t]*(\(c\)|©|[12][0-9]{3}|by\b|[\[{<]yyyy).*"
              r"|(\(c\)|©)[ \t]*(copyright\b|[12][0-9]{3}).*|all rights reserved[^\p{L}\p{N}\n]*)$")
# Repeated groups are possessive (++): Java's regular expressions would recurse once per repetition of others.
#: Lines that only name a short licence, such as "The MIT License (MIT)" or "BSD 3-Clause License".
_TITLE = (r"(?im)^(?=.*\b(mit|expat|isc|bsd)\b)(?=.*\blicen[cs]e\b)[^\p{L}\p{N}\n]*"
          r"(?:(?:the|mit|expat|isc|bsd|new|simplified|modified|revised|freebsd|or|[023]|two|three|clause|licen[cs]e)"
          r"\b[^\p{L}\p{N}\n]*+)++$")
#: Lines without letters and digits, which part paragraphs also within comments of source code.
_BLANK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
#: Stands between the paragraphs of a canonical text.
PARAGRAPH = "\u2029"


def canonical(text: Column) -> Column:
    """Canonical form of a text, its paragraphs parted by ``PARAGRAPH``; equal for copies of one licence."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, _COPYRIGHT, " "), _TITLE, " "))
    plain = F.regexp_replace(F.regexp_replace(plain, PARAGRAPH, "\n\n"), _BLANK, PARAGRAPH)
    plain = F.regexp_replace(F.regexp_replace(plain, rf"[^\p{{L}}\p{{N}}{PARAGRAPH}]+", " "), PARAGRAPH, f" {PARAGRAPH} ")
    plain = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def _paragraphs(text: str) -> list[str]:
    return [" ".join(p.split()) for p in text.split(PARAGRAPH) if p.strip()]


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _first_word(text: str) -> str:
    return text.partition(" ")[0]


#: Licences by first word, length and digest of their canonical texts.
Known = dict[str, dict[int, dict[bytes, str]]]


def known_digests(spark: SparkSession, licenses: tuple[tuple[str, str], ...] = LICENSES) -> Known:
    """Digests of ``licenses``: (licence, text)."""
    texts = spark.createDataFrame(list(licenses), "license string, text string")
    known: Known = {}
    for name, text in texts.select("license", canonical(F.col("text"))).collect():
        whole = " ".join(_paragraphs(text))
        known.setdefault(_first_word(whole), {}).setdefault(len(whole), {})[_digest(whole)] = name
    return known


def _runs(paragraphs: list[str], known: Known) -> list[tuple[str, int, int]]:
    """``(license, first, end)`` of the runs of paragraphs that are a licence and not part of a longer run of it."""
    whole = " ".join(paragraphs)
    starts = [0]
    for p in paragraphs:
        starts.append(starts[-1] + len(p) + 1)
    place = {at: i for i, at in enumerate(starts)}
    found: list[tuple[str, int, int]] = []
    for first, at in enumerate(starts[:-1]):
        begun = known.get(_first_word(paragraphs[first]), {})
        for size in sorted(begun, reverse=True):
            end = place.get(at + size + 1)
            name = begun[size].get(_digest(whole[at:at + size])) if end else None
            if name and not any(n == name and end <= e for n, _, e in found):
                found.append((name, first, end))
    return found


def find_licenses(docs: DataFrame, licenses: tuple[tuple[str, str], ...] = LICENSES) -> DataFrame:
    """Licences found in ``docs`` (``doc_id, text``): ``doc_id, license, scope, n_places``.

    ``scope`` is the largest unit that is the licence: ``text`` (all of it but
    titles and copyright lines), ``paragraph`` (one or several in a row) or
    ``line``; ``n_places`` counts the units of that kind.  Documents without a
    known licence, NULL and empty texts give no rows; rows that share a
    ``doc_id`` are counted together.  Other columns are ignored.
    """
    # licences always speak of a licence, of permission or of redistribution; other texts and lines need no digest
    telling = r"(?i)licen[cs]e|permission|redistribut"
    known = known_digests(docs.sparkSession, licenses)

    def run(batches):
        for batch in batches:
            rows, names, ranks = [], [], []
            for i, (text, lines) in enumerate(zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist())):
                paragraphs = _paragraphs(text)
                found = [(name, int(end - first < len(paragraphs))) for name, first, end in _runs(paragraphs, known)]
                for line in lines:
                    name = known.get(_first_word(line), {}).get(len(line), {}).get(_digest(line))
                    if name:
                        found.append((name, 2))
                rows += [i] * len(found)
                names += [name for name, _ in found]
                ranks += [rank for _, rank in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(ranks, pa.int32())], ["doc_id", "license", "rank"])

    told = docs.filter(F.col("text").rlike(telling)).select(
        "doc_id", canonical(F.col("text")).alias("text"),
        F.transform(F.filter(F.split("text", "\n"), lambda p: p.rlike(telling)), canonical).alias("lines"))
    schema = docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("rank")).schema
    for field in schema:
        field.nullable = True
    return (told.mapInArrow(run, schema).groupBy("doc_id", "license", "rank").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("doc_id", "license").agg(F.min(F.struct("rank", "n")).alias("best"))
            .select("doc_id", "license",
                    F.element_at(F.array(*map(F.lit, ("text", "paragraph", "line"))), F.col("best.rank") + 1)
                    .alias("scope"), F.col("best.n").alias("n_places")))
