"""Find licence texts and notices by the digest of their canonical form.

Letter case, punctuation, white space, titles, copyright lines and equivalent
spellings do not matter; every other word does. The whole text of a document,
each of its lines and short licences within it are brought to canonical form,
hashed and joined with the digests of known licences.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same, with the one used in canonical texts.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "https": "http",
    "organisation": "organization", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "copyright owner": "copyright holder", "per cent": "percent", "favour": "favor", "v": "version",
}

_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
_BSD_HEAD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_TAIL = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Short full licence texts and some one-line notices, by SPDX identifier. The
#: longer texts are the files in license_texts.
KNOWN_TEXTS = [
    ("MIT", _GRANT + (
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        'or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, '
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", _BSD_HEAD + _BSD_TAIL),
    ("BSD-3-Clause", _BSD_HEAD + (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. ") + _BSD_TAIL),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License);"),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]


#: Names of licences as notices give them.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
}
for _kind, _title, _versions in (("GPL", "GNU General Public License", ["2.0", "3.0"]),
                                 ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
                                 ("AGPL", "GNU Affero General Public License", ["3.0"])):
    for _version in _versions:
        _short = _version.removesuffix(".0")
        NAMES[f"{_kind}-{_version}"] = [
            form.format(name, v) for v in dict.fromkeys((_short, _version))
            for form, name in (("{}, version {}", _title), ("{} {}", _title), ("{} v{}", _title), ("{}v{}", _kind),
                               ("{} v{}", _kind), ("{} {}", _kind), ("{}, version {}", _kind))]
for _part, _words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("3.0", "4.0"):
        _tail = "International" if _version == "4.0" else "Unported"
        NAMES[f"CC-{_part}-{_version}"] = [
            f"CC {_part} {_version}", f"Creative Commons {_part} {_version}",
            f"Creative Commons {_words} {_version}", f"Creative Commons {_words} {_version} {_tail}"]

#: How one-line notices begin; all mean the same.
_LEAD = (r"^(?:(?:(?:this|the|all) )?(?:project|work|software|program|library|code|source code|file|package|document|"
         r"documentation|text|article|content|site) (?:is |are )?)?(?:licensed|released|distributed|published|"
         r"available|made available|provided) under (?:the terms of )?(?:the |a |an )?")

#: Titles above licence texts that have none of their own, and the words such texts begin with.
#: Title words are taken for good (``*+``): going back over thousands of them would overflow the stack.
_TITLE = (r"^(?:(?:the|a|mit|expat|x11|isc|bsd|freebsd|new|old|original|modified|revised|simplified|license|licenses|"
          r"open|source|initiative|osi|approved|2|3|two|three|clause|internet|systems|consortium|software|"
          r"spdx|identifier) )*+(?:copyright .{1,300}? )?"
          r"(?=permission is hereby granted|permission to use copy|redistribution and use in )")

#: Whole short licences in canonical form, also between other words, by how they begin and end.
_WITHIN = (r"permission is hereby granted free of charge .{1,3000}? dealings in the software|"
           r"permission to use copy .{1,3000}? performance of this software|"
           r"redistribution and use in source .{1,3000}? possibility of such damage")

#: Lines that name a holder, up to a licence on the same line. What follows the word in running text is no name.
_HOLDER = (r"(?m)^[^\p{L}\p{N}\n\r\u0085\u2028\u2029©]*"
           r"(?:(?:portions )?copyrights?[^\S\n]*+[:,]?[^\S\n]*+(?:©|\(c\)|\d|[<\[{]|"
           r"(?!(?:holder|notice|and|law|interest|owner|on|resulting|permission|treat|are|is|if|doctrine|license|"
           r"licence|patent|statement|or|for|of|disclaimer|in|to|by|the (?:software|library|program))"
           r"(?:s|y|ies|ship)?\b)\p{L})|"
           r"©|\(c\)[^\S\n]+(?!you |under |the licen|representations)|all rights reserved[^\p{L}\p{N}\n]*$)"
           r".*?(?=permission is hereby granted|permission to use, copy|redistribution and use in source|$)")

#: Addresses of the Free Software Foundation, which moved.
_ADDRESS = r" (?:51 franklin|59 temple|675 mass) [\p{L}\p{N} ]{0,60}?usa(?= )"


def canonical(text: str | Column) -> Column:
    """Lower case words with single spaces, without titles and copyright lines, in one spelling.

    A text of copyright lines or signs only becomes empty.
    """
    text = F.lower(text)
    text = F.regexp_replace(text, _HOLDER, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {usual} "))
    text = F.when(F.contains(text, F.lit(" free software foundation ")),
                  F.regexp_replace(text, _ADDRESS, "")).otherwise(text)
    return F.regexp_replace(F.regexp_replace(F.trim(text), _TITLE, ""), _LEAD, "licensed under ")


def shipped_texts() -> list[tuple[str, str]]:
    """(license, text) of the longer licences, with and without the advice on their use at the end.

    Each is given with its own lines and with a line for each paragraph, since
    copyright lines are then part of longer ones.
    """
    out = []
    for file in (files("threadwork.llm") / "license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        ends = [len(text)]
        for end in re.finditer(r"(?m)^ *(END OF TERMS AND CONDITIONS\n|ADDENDUM: |EXHIBIT A -|Exhibit A - )", text):
            ends += [end.start(), end.end()] if end[1].startswith("END") else [end.start()]
        for end in ends:
            paragraphs = re.split(r"\n\s*\n", text[:end])
            out += [(file.name.removesuffix(".txt"), t)
                    for t in (text[:end], "\n".join(" ".join(p.split()) for p in paragraphs))]
    return out


def notices() -> list[tuple[str, str]]:
    """(license, text) of one-line notices with every name, and SPDX tags."""
    return [(license, f"Licensed under {name}{end}") for license, names in NAMES.items() for name in names
            for end in ("", " license", " or later", " or any later version", " or at your option any later version")] + [
        (license, f"SPDX-License-Identifier: {license}{end}") for license in NAMES for end in ("", "-only", "-or-later")]


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(license, digest, within) of the known texts, or of other ``(license, text)`` pairs.

    ``within`` marks the short licences that are also found between other words.
    """
    known = spark.createDataFrame(texts or KNOWN_TEXTS + shipped_texts() + notices(), "license string, known string")
    return known.select("license", canonical("known").alias("known")).select(
        "license", F.sha2("known", 256).alias("digest"), F.col("known").rlike(f"^(?:{_WITHIN})$").alias("within")).distinct()


def find_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences of documents: doc_id, license, whole_text, line and digest.

    ``whole_text`` tells whether the document is nothing but the licence. If
    not, one of its lines is, and ``line`` is its number from 1; or it holds an
    MIT, ISC or BSD text over any number of lines, such as in a comment, and
    ``line`` is null. A document can have several. Null, empty and blank texts
    and lines have none. Null ids and repeated rows give rows of their own.
    """
    known = known_digests(docs.sparkSession, texts)  # as many rows as there are known texts
    none = F.lit(None).cast("int")
    # Most texts have neither word and are not searched further.
    within = F.when(F.contains("whole", F.lit("permission")) | F.contains("whole", F.lit("redistribution")),
                    F.array_distinct(F.regexp_extract_all("whole", F.lit(_WITHIN), F.lit(0))))
    texts_found = docs.select("doc_id", canonical("text").alias("whole")).select(
        "doc_id", "whole", F.explode(F.array_union(F.array("whole"), F.coalesce(within, F.array("whole")))).alias("unit"))
    lines = docs.where(F.instr("text", "\n") > 0).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "unit")).select(
        "doc_id", F.lit(False).alias("whole_text"), (F.col("at") + 1).alias("line"), canonical("unit").alias("unit"))
    units = texts_found.select("doc_id", (F.col("unit") == F.col("whole")).alias("whole_text"), none.alias("line"), "unit")
    found = (units.unionByName(lines).withColumn("digest", F.sha2("unit", 256)).drop("unit")
             .join(F.broadcast(known), "digest").where("line IS NULL OR NOT within"))
    return found.select("doc_id", "license", "whole_text", "line", "digest")
