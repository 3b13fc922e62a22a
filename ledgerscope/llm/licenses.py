"""Licence scans: texts that are a known licence or licence notice.

Texts and known licences are brought into one canonical form and joined by its
digest, so a match means the same entire wording, whatever the case, the
punctuation, the line breaks, the copyright holder or the spelling.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import fresh_key, read_table

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

#: Complete wordings: a folder for each licence, a file for each edition of its text.
WORDINGS = Path(__file__).parent / "wordings"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Names by which notices refer to a licence.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "0BSD": ["the BSD Zero Clause License", "the Zero-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    **{f"{short}GPL-{version}": [f"the GNU {long}General Public License{mark}{number}"
                                 for mark in (", version ", " v") for number in {version, version.removesuffix(".0")}]
       for short, long, version in [("", "", "1.0"), ("", "", "2.0"), ("", "", "3.0"), ("L", "Library ", "2.0"),
                                    ("L", "Lesser ", "2.1"), ("L", "Lesser ", "3.0"), ("A", "Affero ", "3.0")]},
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "the Mozilla Public License 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "BSL-1.0": ["the Boost Software License, version 1.0", "the Boost Software License 1.0"],
    "OFL-1.1": ["the SIL Open Font License, version 1.1", "the SIL Open Font License 1.1"],
    "Artistic-1.0": ["the Artistic License 1.0"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{f"CC-{code}-4.0": [f"CC {code} 4.0", *[f"{article} Creative Commons {long} 4.0 International License" for article in ("a", "the")]]
       for code, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
}


def _titled(text: str, *titles: str) -> list[str]:
    """A licence text below each of its titles and below none, with and without the reservation of rights."""
    return [title + rights + text for title in (*[f"{t}\n" for t in titles], "") for rights in ("", "All rights reserved.\n")]


def _gnu_headers(name: str, version: str) -> list[str]:
    """Notices at the head of files under a GNU licence, and their first paragraphs."""
    found = []
    for work in ("program", "library"):
        start = f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
        rest = f"""
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this {work}; if not, """
        address = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
        found += [start, start + rest + "see <http://www.gnu.org/licenses/>.", start + rest + address]
    return found


def _notices(license: str) -> list[str]:
    """Lines that place a work under a licence."""
    starts = ["Licensed", "Released", "Distributed", *[f"This {work} is licensed" for work in ("project", "work", "software")]]
    codes = [license, *[license + end for end in ("-only", "-or-later") if license.split("-")[0] in ("GPL", "LGPL", "AGPL", "GFDL")]]
    return [*[f"{start} under {name}." for start in starts for name in NAMES[license]],
            *[f"SPDX-License-Identifier: {code}" for code in codes]]


def _complete(license: str) -> list[str]:
    """All editions of a licence's text, also without the advice on its use that follows the terms."""
    found = []
    for file in sorted((WORDINGS / license).glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        found += [text, terms + end, terms] if end else [text]
    return found


_SHORT = {
    "MIT": _titled(_MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": _titled(_PERMISSION + ", provided that the above copyright notice and this permission notice appear in all copies."
                   + _WARRANTY, "ISC License", "The ISC License"),
    "0BSD": _titled(_PERMISSION + "." + _WARRANTY, "BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": _titled(_BSD_START + _BSD_END, "BSD 2-Clause License"),
    "BSD-3-Clause": _titled(_BSD_START + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""" + _BSD_END, "BSD 3-Clause License"),
    "Apache-2.0": [_APACHE_HEADER, _APACHE_HEADER.split("\n")[0]],
    "MPL-2.0": [_MPL_HEADER],
    "GPL-2.0": _gnu_headers("GNU General Public License", "2"),
    "GPL-3.0": _gnu_headers("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_headers("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_headers("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_headers("GNU Affero General Public License", "3"),
}

#: Wordings of public licences and of the notices that refer to one.
KNOWN = {name: [*_SHORT.get(name, []), *_complete(name), *_notices(name)] for name in NAMES}

#: Patterns and replacements that bring equivalent spellings together: -ise and
#: -ize, licence and license, -our and -or, doubled and single consonants, https and http.
SPELLINGS = [
    (r"s(?=e|ing|ation)(?<=[a-z]{3}is)", "z"),
    (r"c(?=e)(?<=licenc)", "s"),
    (r"[uel](?:(?=r)(?<=\b(?:col|fav|hon|lab|behavi)ou)|(?=ment)(?<=\b(?:acknowledg|judg)e)|(?<=\b(?:fulfil|wil)l))", ""),
    (r"https", "http"),
]


def canonical(text: Column) -> Column:
    """Canonical wording: one run of letters and digits per line of the text.

    Lines that state a copyright are left out, as they name the holder or leave room for the name.
    """
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}©\n]*(?:\(c\)|©|copyright\b(?=[^\p{L}\n]*(?:\(c\)|©|\d|y{4}\b|year\b))).*$", "")
    for pattern, replacement in SPELLINGS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _digest(wording: Column) -> Column:
    return F.sha2(F.regexp_replace(wording, "\n", ""), 256)


def known_digests(spark: SparkSession, known: Mapping[str, list[str]] = KNOWN) -> DataFrame:
    """Digests of known wordings, as (digest, license)."""
    rows = [(name, text) for name, texts in known.items() for text in texts]
    return (spark.createDataFrame(rows, "license string, text string")
            .select(_digest(canonical(F.col("text"))).alias("digest"), "license").dropDuplicates(["digest"]))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without text, with ``license`` and ``notices``.

    ``license`` is the known licence that the entire text is, else NULL.
    ``notices`` lists, in alphabetical order, the licences that an entire line
    of the text is a notice of. ``known`` comes from ``known_digests``.

    A NULL text and one without letters and digits match nothing. Repeated rows
    get equal results; an empty table stays empty. Input columns named like an
    added one are replaced.
    """
    docs = docs.drop("license", "notices")
    key = F.xxhash64("doc_id", "text")
    wording = docs.select(key.alias("key"), canonical(F.col("text")).alias("wording"))
    parts = F.array_union(F.array(F.struct(F.lit(True).alias("entire"), F.col("wording").alias("part"))),
                          F.transform(F.split("wording", "\n"), lambda line: F.struct(F.lit(False).alias("entire"), line.alias("part"))))
    found = (wording.select("key", F.explode(parts).alias("p")).where("p.part != ''")
             .select("key", "p.entire", _digest(F.col("p.part")).alias("digest"))
             .join(known, "digest").groupBy("key")
             .agg(F.max(F.when(F.col("entire"), F.col("license"))).alias("license"),
                  F.sort_array(F.collect_set(F.when(~F.col("entire"), F.col("license")))).alias("notices")))
    rest = [c for c in docs.columns if c != "text"]
    return (docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("rest"), fresh_key(key).alias("key"))
            .join(found.withColumn("key", fresh_key(F.col("key"))), "key", "left")
            .select(*[F.col("rest")[c].alias(c) for c in rest], "license",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return scan(read_table(spark, folder, "documents").select("doc_id", "text"), known_digests(spark))
