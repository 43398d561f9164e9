"""Text rules against plain-Python definitions on random strings with spaces,
tabs, no-break spaces, commas and characters outside the basic plane."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from threadwork.functions.lists import explode_list
from threadwork.functions.text import is_blank, strip_spaces, too_long

ALPHABET = [" ", "\u00a0", ",", ",", "\t", " ", "a", "B", "\u00e9", "\U0001F600", "x"]


def _random_strings(seed: int, count: int) -> list[str | None]:
    rnd = random.Random(seed)
    out: list[str | None] = [None, "", " ", ",", "\t"]
    for _ in range(count):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))))
    return out


def test_explode_list_matches_python_split(spark):
    values = _random_strings(7, 300)
    df = spark.createDataFrame(list(enumerate(values)), "k long, v string")
    got = sorted(tuple(r) for r in explode_list(df, "v", position_col="pos")
                 .select("k", "token", "pos").collect())
    want = sorted((k, piece.strip(" "), i + 1)
                  for k, v in enumerate(values) if v is not None
                  for i, piece in enumerate(v.split(","))
                  if piece.strip(" "))
    assert got == want


def test_blank_strip_and_length_rules_match_python(spark):
    values = _random_strings(13, 300)
    df = spark.createDataFrame(list(enumerate(values)), "k long, v string")
    rows = df.select("k", strip_spaces("v").alias("s"), is_blank("v").alias("b"),
                     too_long("v", 5).alias("t"), F.length("v").alias("n")).collect()
    for r in rows:
        v = values[r.k]
        if v is None:
            assert (r.s, r.b, r.t) == (None, None, None)
            continue
        assert r.s == v.strip(" ")
        assert r.b == (v.strip(" ") == "")
        assert r.t == (len(v.rstrip(" ")) > 5)
        assert r.n == len(v)
