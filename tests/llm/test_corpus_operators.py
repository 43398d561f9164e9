"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import random
import time
import re
import textwrap
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from threadwork.llm import (components, decontaminate, gru, licenses, minhash, mixing, passages, quality, simhash,
                            tokencounts, toxicity)
from threadwork.llm.xxh64 import xxh64

SCHEMA = "doc_id bigint, text string, source string, bits string, size string, n_chars bigint"
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "é", "os", "ing", "ra", "ße"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


def odd_documents(spark, texts):
    """Documents with columns that clash with names the operators use, plus odd rows."""
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(900, None, None), (901, "", "s1"), (902, " \n\t", None), (None, "kalo mi", "s2"),
             (903, "x" * 200_000, "s0"), (904, texts[0], "s0"), (904, texts[0], "s0")]
    return spark.createDataFrame([(i, t, s, "b", "z", len(t or "")) for i, t, s in rows], SCHEMA), rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = [prose(rng, rng.choice([1, 2, 6, 40, 120, 300])) for _ in range(40)]
    shared = prose(rng, 70)
    out += [prose(rng, 30) + "\n" + shared + " " + prose(rng, 20), shared + " " + prose(rng, 90), out[5], out[5] + " end"]
    return out


def groups_by_brute_force(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in combinations(nodes, 2):
        if linked(a, b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_xxh64_equals_the_library_for_every_length():
    data = np.random.default_rng(0).integers(0, 256, 4000).astype(np.uint8)
    starts = np.arange(0, 200)
    ends = starts + np.arange(200)
    raw = data.tobytes()
    assert xxh64(data, starts, ends, 42).tolist() == [xxhash.xxh64_intdigest(raw[a:b], 42) for a, b in zip(starts, ends)]


def test_xxh64_of_long_spans():
    data = np.random.default_rng(0).integers(0, 256, 140_000).astype(np.uint8)
    starts, ends = np.array([0, 5, 69_000, 7]), np.array([70_000, 305, 69_000, 66_007])
    want = [xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]
    assert xxh64(data, starts, ends, 42).tolist() == want
    assert len(xxh64(data, starts[:0], ends[:0], 42)) == 0


def test_few_pairs_of_fingerprints_are_compared_but_all_near_ones():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 64, 1000, dtype=np.uint64)
    values[500:] = np.where(rng.random(500) < 0.3, values[:500] ^ np.uint64(1 << 40 | 1 << 3 | 1), values[500:])
    left, right = np.arange(500), np.arange(500, 1000)
    compared = {(u, v) for rows, near in simhash._comparable(values, left, right, 3) for u in rows for v in near}
    near = np.argwhere(np.bitwise_count(values[left][:, None] ^ values[right]) <= 3)
    assert len(near) > 100 and {(left[i], right[j]) for i, j in near} <= compared
    assert len(compared) < 0.1 * len(left) * len(right)


def test_simhash_groups_equal_brute_force(spark, texts):
    docs, rows = odd_documents(spark, texts)

    def fingerprint(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = [fingerprint(t) for _, t, _ in rows]
    group = groups_by_brute_force(sorted(set(bits)), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (i, _, _), b in zip(rows, bits):
        if i is not None:
            least[group[b]] = min(i, least.get(group[b], i))
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.bits % (1 << 64), r.component_id) for r in got) == sorted(
        (i if i is not None else -1, b, least.get(group[b])) for (i, _, _), b in zip(rows, bits))


def test_near_links_join_the_same_groups_for_any_tile_size(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(9)})
    want = groups_by_brute_force(values, lambda a, b: (a ^ b).bit_count() <= 3)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    bits = spark.createDataFrame([(v,) for v in signed], "bits bigint")
    for rows in (7, 1 << 15):
        links = {(r.left % (1 << 64), r.right % (1 << 64)) for r in simhash.near_links(bits, 3, rows).collect()}
        assert groups_by_brute_force(values, lambda a, b: (a, b) in links or (b, a) in links) == want


def test_components_of_chains_hubs_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_minhash_likeness_is_close_to_jaccard(texts):
    rng = random.Random(2)
    pairs = [("", "ka"), ("", " \n"), ("ka", "lo"), ("ka lo", "ka lo"), ("KA lo", "ka LO")]
    for _ in range(60):
        a, b = prose(rng, 200), prose(rng, 200)
        cut = rng.randrange(len(a))
        pairs.append((a, a[:cut] + b[cut:]))

    def shingles(text):
        words = words_of(text.lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    packed = [minhash.pack_fingerprints(pa.array(side)) for side in zip(*pairs)]
    found = minhash.packed_likeness(*packed)
    errors = [abs(f - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))) for f, (a, b) in zip(found, pairs)]
    assert max(errors[:5]) < 0.12 and max(errors) < 0.15 and np.mean(errors) < 0.03


def test_repeated_passages_equal_brute_force(spark, texts):
    docs, rows = odd_documents(spark, texts)
    first, want = {}, set()
    named = sorted((i, t) for i, t, _ in rows if i is not None and t)
    for i, text in named:
        words = words_of(text)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                want.update((i, j) for j in range(k, k + 50))
    found = passages.repeated_passages(docs)
    got = {(r.doc_id, j) for r in found.collect() for j in range(r.start_word, r.start_word + r.n_words)}
    assert want and got == want
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, found).collect()}
    for i, text in named:
        left = [w for k, w in enumerate(words_of(text)) if (i, k) not in want]
        assert words_of(cut.get(i)) == left
    assert 900 in cut and None in cut


def test_benchmark_items_with_other_values(spark):
    # Invented questions.
    item = "A shop sells 12 pears to Ann and 5 plums to Bob before noon, so how many fruits did it sell to Ann today?"
    swapped = item.replace("12", "340").replace("5", "9").replace("Ann", "Eve").replace("Bob", "Max")
    mixed_up = "Intro. " + swapped.replace("Eve today", "Max today")
    docs, _ = odd_documents(spark, ["some words. " + item + " more", "x\n" + swapped, mixed_up, "nothing of the kind here at all"])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "the"), (5, "nothing of the kind")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.verbatim) for r in decontaminate.contaminated_documents(docs, items).collect()}
    assert got == {(0, 1, True), (904, 1, True), (1, 1, False), (3, 5, True)}
    assert decontaminate.contaminated_documents(docs, items.limit(0)).count() == 0
    left = {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert left == {2, 900, 901, 902, 903, None}


def held_items(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    return {(r.doc_id, r.verbatim) for r in decontaminate.contaminated_documents(docs, items).collect()}


def test_benchmark_names_at_the_start_of_sentences_and_in_lower_case(spark):
    # Invented questions.
    item = "Tom has 12 apples. Tom gives 5 to Ann. How many apples are left?"
    long = "A shop sells 12 pears to Ann and 5 plums to Bob before noon"
    assert held_items(spark, item, [item.replace("Tom", "Max"), item.lower(), item.replace(" ", "\n")]) == {
        (0, False), (1, True), (2, True)}
    assert held_items(spark, long, [long.lower(), long.replace("Ann", "\nEve")]) == {(0, True), (1, False)}


def test_benchmark_names_of_another_length(spark):
    # An invented question.
    item = "A shop sells 12 pears to Ann and 5 plums to Bob before noon, so how many fruits did it sell to Ann today?"
    assert held_items(spark, item, [item.replace("Ann", "Mary Ann").replace("Bob", "Billy Joe")]) == {(0, False)}


def test_benchmark_values_that_become_equal(spark):
    # An invented question.
    item = "A shop sells 12 pears and 5 plums before noon, so how many fruits did it sell today?"
    assert held_items(spark, item, [item.replace("12", "7").replace("5", "7")]) == {(0, False)}


def test_benchmark_items_made_of_numbers(spark):
    # An invented question.
    item = "Continue: 2 4 8 16 32 64"
    assert held_items(spark, item, ["Now. " + item + " and so on", "Continue: 3 5 7 11 13 17"]) == {(0, True)}


def test_benchmark_items_in_texts_that_repeat_themselves(spark):
    # Invented questions.
    item = "A shop sells 12 pears to Ann and 5 plums to Bob before noon, so how many fruits did it sell to Ann today?"
    half = "The shop sells 30 pears to Eve and 7 plums to Max. "
    chant = "row row row your boat and row row row your boat and row again"
    swapped = item.replace("12", "30").replace("Ann", "Eve")
    texts = [half * 4000 + swapped + " " + half * 4000, half * 10 + swapped, (item + " ") * 2000, item,
             "row row row your boat and " * 17_000, "row row row your boat and " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item), (2, chant)], "item_id bigint, text string")
    begun = time.monotonic()
    got = {(r.doc_id, r.item_id): (r.matched_words, r.verbatim)
           for r in decontaminate.contaminated_documents(docs, items).collect()}
    assert time.monotonic() - begun < 60
    assert set(got) == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}
    assert got[0, 1] == got[1, 1] and got[2, 1] == got[3, 1] == (len(item.split()), True) and got[4, 2] == got[5, 2]


def test_mix_meets_capped_targets(spark, texts):
    docs, _ = odd_documents(spark, texts)
    sized = docs.drop("size").withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(sized)
    rows = mixed.collect()
    assert sorted(map(str, mixing.mix_sources(sized).collect())) == sorted(map(str, rows))
    total = sum(r["size"] for r in rows)
    sources = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        s = sources.setdefault(r.source, [0, 0, r.target])
        s[0] += r["size"]
        s[1] += r.taken
    order = sorted((s for s in sources if s is not None)) + [None]
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    held: set = set()
    while True:  # the rule itself: hold sources at three times their size, share the rest
        rest = total - sum(3 * sources[s][0] for s in held)
        level = rest / sum(weight[s] for s in order if s not in held)
        above = {s for s in order if s not in held and weight[s] * level > 3 * sources[s][0]}
        if not above:
            break
        held |= above
    for s, (size, taken, target) in sources.items():
        assert target == pytest.approx(3 * size if s in held else weight[s] * level)
        assert abs(taken - target) <= 1
    copies = mixing.repeat_documents(mixed).collect()
    assert sum(len(words_of(r.text)) for r in copies) == sum(r.taken for r in rows)
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_license_texts_in_other_spelling(spark):
    mit = "Copyright (c) 2020 A. Person\n\n" + licenses.KNOWN_TEXTS[0][1].upper().replace("LICENSE", "LICENCE").replace(", ", ",\n")
    docs, _ = odd_documents(spark, [mit, "code\nreleased under the MIT licence\nmore", "not under the MIT License today"])
    got = {(r.doc_id, r.license, r.whole_text, r.line) for r in licenses.find_licenses(docs).collect()}
    assert got == {(0, "MIT", True, None), (904, "MIT", True, None), (1, "MIT", False, 2)}


def test_license_files_with_titles_and_any_copyright_lines(spark):
    # Invented holders.
    short = {name: text for name, text in reversed(licenses.KNOWN_TEXTS) if len(text) > 300}
    want, texts = [], []
    for title, name in (("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"),
                        ("ISC License", "ISC")):
        for holder in ("Copyright Jane Doe", "Copyright (c) 2020, Jane Doe\nAll rights reserved.", "Copyright: The Doe Authors"):
            for width in (30, 79):
                want.append(name)
                texts.append(f"{title}\n\n{holder}\n\n{textwrap.fill(short[name], width)}\n")
    for file in (Path(licenses.__file__).parent / "license_texts").iterdir():
        text = file.read_text()
        want += [file.stem] * 2
        texts += [text, text.split("END OF TERMS AND CONDITIONS")[0]]
    want += ["LGPL-3.0", "CC-BY-SA-4.0", "MPL-2.0"]
    texts += ["This library is distributed under the terms of the GNU Lesser General Public License v3.",
              "Text available under the Creative Commons Attribution-ShareAlike 4.0 International License",
              "SPDX-License-Identifier: MPL-2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).where("whole_text").collect()}
    assert found == set(enumerate(want))


def test_token_counts_of_files_cut_at_any_place(spark, tmp_path):
    rng = np.random.default_rng(3)
    ids = np.array([10, 2560, 0x0A0A, 5, 0xC450, 0x5050, 0xC4C4, 0xBBEF, 0x01BF], dtype="<u2")
    want = set()
    for number, size in enumerate([3000, 1, 0, 9001]):
        stream = rng.choice(ids, size)
        if number == 0:
            stream[:2] = 0xBBEF, 0x01BF  # the bytes of a byte order mark
        stream.tofile(tmp_path / f"f{number}")
        start = 0
        for at in np.flatnonzero(stream == 0xC450).tolist():
            want.add((f"f{number}", start, at - start, True))
            start = at + 1
        if start < size:
            want.add((f"f{number}", start, size - start, False))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1001")
    try:
        got = tokencounts.document_token_counts(spark, str(tmp_path), 0xC450).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.file[-2:], r.first_token, r.n_tokens, r.ended) for r in got} == want and len(got) == len(want)


def test_network_gradients_equal_differences():
    weights = {k: v.astype(float) for k, v in gru.new_weights(3, 4, 1).items()}
    rng = np.random.default_rng(0)
    x, inside, label = rng.standard_normal((5, 6, 3)), rng.random((5, 6)) < 0.8, np.array([0, 1, 1, 0, 1.0])
    _, found = gru.gradients(weights, x, inside, label)
    for name, values in [*weights.items(), ("input", x)]:
        for at in list(np.ndindex(values.shape))[:8]:
            old, losses = values[at], []
            for step in (1e-5, -1e-5):
                values[at] = old + step
                losses.append(gru.gradients(weights, x, inside, label)[0])
            values[at] = old
            assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-7)


def test_classifiers_on_labels_they_have_not_seen(spark):
    rng = random.Random(6)
    rows = []
    for i in range(700):
        text, bad = prose(rng, rng.choice([8, 60, 150])), i % 5 == 0
        toxic = text.split()
        if bad:  # an invented insult, sometimes with an ending
            toxic.insert(rng.randrange(len(toxic)), "zorbak" + rng.choice(["", "en", "os!"]))
        rows.append((i, text.upper() + " ###" * 9 if bad else text, " ".join(toxic), int(bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string, label int")
    seen = table.where("doc_id % 3 <> 0").select("doc_id", "label")
    odd = spark.createDataFrame([(None, None), (5000, ""), (5001, "y" * 100_000)], "doc_id bigint, text string")
    truth = {r[0]: r[3] for r in rows}
    good = table.select("doc_id", "text").unionByName(odd)
    scored = quality.score_quality(good, quality.fit_quality(good, seen)).collect()
    harsh = table.select("doc_id", "toxic").withColumnRenamed("toxic", "text").unionByName(odd)
    worst = toxicity.score_toxicity(harsh, toxicity.fit_toxicity(harsh, seen, steps=300)).collect()
    for found in (scored, worst):
        assert len(found) == 703 and all(0 <= r.score <= 1 for r in found)
        kept_out = [(r.score >= 0.5) == truth[r.doc_id] for r in found if r.doc_id in truth and r.doc_id % 3 == 0]
        assert np.mean(kept_out) > 0.95


def test_toxic_parts_anywhere_in_words_and_in_text_without_spaces(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words, bad = prose(rng, 40).split(), i % 4 == 0
        if bad:  # an invented insult
            words.insert(rng.randrange(40), "zorbak")
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "label"), steps=300)
    clean = prose(rng, 40)
    joined = clean.replace(" ", "")
    texts = [clean + " kalomiterzorbak", clean + " kalozorbakmiter", joined + "zorbak" + joined, clean, joined]
    assert (model.score(pa.array(texts)) >= 0.5).tolist() == [True, True, True, False, False]
