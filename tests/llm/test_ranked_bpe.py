"""Token ids against the tiktoken library on the whole text, and the round trip back to bytes."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import ranked_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def coder():
    with open(PATH, "rb") as f:
        return ranked_bpe.encoding(f.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab '\n\t.,!'sretvmld1٣é中  \x1c😀_A") | st.characters(codec="utf-8"), min_size=20, max_size=300),
       st.integers(1, 40))
def test_parts_give_the_ids_of_the_whole_text(text, part):
    text = text * (1 + ranked_bpe._BLANKS // len(text))  # long enough to be cut at all
    assert ranked_bpe.encode(coder(), text, part) == coder().encode_ordinary(text)


def test_long_white_space_is_one_match():
    blank, other = " " * 300_000, "\n" * 20_001
    for text in (blank, f"a{blank}", f"{blank}b", f"a{blank}b{other}c", f"x{other} y{other}"):
        assert ranked_bpe.encode(coder(), text) == coder().encode_ordinary(text)
    huge = "a" + " " * 3_000_000 + "b"  # the library cannot search this text as a whole
    ids = ranked_bpe.encode(coder(), huge)
    assert coder().decode_bytes(ids) == huge.encode() and ids[-1] == coder().encode_ordinary(" b")[0]


def test_rows_keep_their_other_columns_and_decode_to_their_bytes(spark):
    texts = [None, "", " ", "It's 12 o'clock, we'll see\n\n  x", "<|endoftext|> a", "é😀中\t\r\n", "word " * 400_000, "a" * 300_000, "It's", "It's"]
    rows = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, part string, token_ids long")
    found = ranked_bpe.encode_and_decode(rows, PATH)
    assert found.columns == ["doc_id", "part", "token_ids", "decoded"]
    found = found.collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts))) and {r.part for r in found} == {"kept"}
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.token_ids == coder().encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert ranked_bpe.encode_and_decode(rows.limit(0), PATH).count() == 0
    damaged = spark.sql("select 1L doc_id, cast(x'61ff62' as string) text")  # made up for the test: not UTF-8
    assert bytes(ranked_bpe.encode_and_decode(damaged, PATH).first().decoded) == "a�b".encode()
