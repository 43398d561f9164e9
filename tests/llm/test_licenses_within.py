"""Licences on one line with their copyright notice, in comments and between other text."""

from __future__ import annotations

import textwrap

from threadwork.llm import licenses

# Invented holders.
HOLDER = "Copyright (c) 2020 Jane Doe. All rights reserved."


def test_short_licenses_are_found_in_any_layout(spark):
    short = {name: text for name, text in reversed(licenses.KNOWN_TEXTS) if len(text) > 300}
    docs, want = [], set()
    for name, text in short.items():
        for title in ("", "MIT License "):
            want.add((len(docs), name, True, None))
            docs.append(f"{title}{HOLDER} {text}")
        lines = [HOLDER, "", *textwrap.wrap(text, 60)]
        for before, lead, after in (("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "// ", "")):
            want.add((len(docs), name, False, None))
            docs.append(before + "\n".join(lead + line for line in lines) + after + "\n\nint main() { return 0; }\n")
        want.add((len(docs), name, False, None))
        docs.append(f"About this\n\n{text}\n\nThanks.")
        docs.append("# " + text.replace(" this ", " that ", 1) + "\nx = 1")
        docs.append(text[:len(text) // 2] + "\nand so on")
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license, r.whole_text, r.line) for r in found} == want
    assert len(found) == len(want)


def test_long_runs_of_title_words_and_line_ends(spark):
    mit = licenses.KNOWN_TEXTS[0][1]
    # Made up for the test: far more title words than any title has.
    docs = ["The " * 20_000, "license " * 20_000 + mit, "\r" * 100_000, f"\r\r{HOLDER}\r\r{mit}", "Copyright" + " " * 100_000]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license, r.whole_text) for r in found} == {(1, "MIT", True), (3, "MIT", True)}
