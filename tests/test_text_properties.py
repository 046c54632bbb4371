"""Text expressions agree with Python's own string semantics on random inputs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.functions.text import collapse_ws, lstrip_ws, rstrip_ws, strip_ws
from tessera.plans.assistant.responses import extract_sql

# Fragments that random answers are assembled from (made up for the test).
PIECES = ["```sql", "```SQL", "```Sql", "```", "sql", "\n", "\r\n", "\r", " ", "\t", "SELECT 1",
          "FROM t;", "prose", "\u00a0", "\u2003", "x"]
SPACES = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\u00a0", "\u1680",
          "\u2000", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000", "a",
          "b", "\u200b", "\ufeff"]


def _texts(alphabet, n=400, longest=12, seed=7):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(longest + 1)))
            for _ in range(n)]


def _without_fences(text):
    """Scan from the left: drop opening fences with the white space after them, and closing ones with that before."""
    kept, i = [], 0
    while i < len(text):
        if (i == 0 or text[i - 1] == "\n") and text[i:i + 6].lower() == "```sql":
            i += 6
            while i < len(text) and text[i].isspace():
                i += 1
            continue
        end = i
        while end < len(text) and text[end].isspace():
            end += 1
        if text.startswith("```", end) and text[end + 3:end + 4] in ("", "\n"):
            i = end + 3
            continue
        kept.append(text[i])
        i += 1
    return "".join(kept).strip()


def test_fence_removal_matches_a_plain_scanner(spark):
    texts = _texts(PIECES)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", extract_sql(F.col("t")).alias("s")).collect())
    for i, t in enumerate(texts):
        assert got[i] == _without_fences(t), repr(t)


def test_white_space_functions_match_python(spark):
    texts = _texts(SPACES)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", strip_ws("t").alias("s"), lstrip_ws("t").alias("l"),
                     rstrip_ws("t").alias("r"), collapse_ws("t").alias("c")).collect()
    for r in rows:
        t = texts[r.i]
        assert (r.s, r.l, r.r) == (t.strip(), t.lstrip(), t.rstrip()), repr(t)
        assert r.c == re.sub(r"\s+", " ", t), repr(t)
