"""Each operator on small tables made up for the test, against brute force, a round trip or held-out accuracy."""

from __future__ import annotations

import collections
import os
import pathlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (bpe, cover_tree, jobs, language_id, lattice_hash, license_scan, packing, quality,
                         sharding, url_filter, url_labels)
from tests.conftest import data_dir

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "It's 12 o'clock, we'll see\n\n  x", "<|endoftext|> a<|endoftext|>", "aaaaaaaa" * 400, "é😀中\t\r\n", "'s're"]


def table(spark, texts):
    """Documents with an extra column; rows of an empty list have the same schema."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_tokens_equal_those_of_the_tokenizer(spark):
    reference = tokenizers.Tokenizer.from_file(PATH)
    rows = bpe.encode_and_decode(table(spark, ODD), PATH).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        want = reference.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.decoded == (ODD[r.doc_id] or "")
    assert bpe.encode_and_decode(table(spark, []), PATH).count() == 0


def test_packed_pieces_hold_every_id_once(spark):
    texts = [*ODD, *("word " * n for n in (1, 700, 3000)), ODD[3], ODD[3]]
    reference = tokenizers.Tokenizer.from_file(PATH)
    pieces = packing.pack(table(spark, texts), PATH, sequence_length=256).orderBy("sequence_id", "offset").collect()
    found, at = collections.defaultdict(list), 0
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(at, 256) and p.offset + p.length <= 256
        at += p.length
        found[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        ids = [x for start, part in sorted(found[i]) for x in part]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(table(spark, []), PATH).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_keys(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_positions_have_no_gaps(spark):
    texts = ["w" * (i % 50) for i in range(3000)] + [None, "same", "same"]
    rows = sharding.assign_shards(table(spark, texts), 5).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id] or "") + 8 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) <= 120 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(table(spark, []), 5).count() == 0


def test_rebalancing_moves_few_slots_and_versions_stay(spark, scratch_dir):
    sizes = {s: 100 for s in range(240)}
    first = sharding.new_map(sizes, 4, 240)
    second = sharding.rebalance(first, sizes, 5)
    assert sum(a != b for a, b in zip(first, second)) == 48 and all(b == 4 for a, b in zip(first, second) if a != b)
    path = os.path.join(scratch_dir, "map")
    assert [sharding.save_map(spark, m, path) for m in (first, second)] == [1, 2]
    assert sharding.load_map(spark, path) == second and sharding.load_map(spark, path, 1) == first


VECTORS = "vec_id long, embedding array<float>, label int"


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(60):
        centre = draw.standard_normal(24)
        for _ in range(4):
            rows.append((len(rows), (centre + draw.standard_normal(24) * 0.12).tolist(), i % 3))
    rows += [(1000, rows[5][1], rows[5][2]), (1001, None, 1), (1002, [0.0] * 24, 1), (1003, [float("nan")] * 24, 1),
             (1004, [None, *[1.0] * 23], 1), (1005, rows[5][1], None)]
    got = {r.vec_id: r for r in lattice_hash.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()}
    good = [r for r in rows if r[0] <= 1000]
    x = np.array([r[1] for r in good], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    link = (x @ x.T >= 0.93) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good]))
    np.fill_diagonal(link, False)
    wanted = dict(zip([r[0] for r in good], link.sum(axis=1)))
    assert sum(got[i].n_links for i in wanted) >= 0.98 * sum(wanted.values()) > 0
    assert all(got[i].n_links <= n for i, n in wanted.items()) and got[1000].component_id == got[5].component_id
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1001, 1006))
    assert lattice_hash.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_search_matches_brute_force_with_ties(spark):
    draw = np.random.default_rng(4)
    x = draw.integers(-3, 4, (700, 6)) / 64
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(700, None, 0), (720, [float("inf")] * 6, 0)]
    vectors = spark.createDataFrame(rows, VECTORS).select("vec_id", cover_tree.whole_numbers("embedding").alias("vector"))
    found = collections.defaultdict(dict)
    for r in cover_tree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(x * 64).astype(int)
    assert sorted(found) == list(range(0, 700, 20))
    for q, best in found.items():
        score = whole @ whole[q]
        want = sorted(((-s, i) for i, s in enumerate(score.tolist()) if i != q))[:20]
        assert [best[k] for k in range(1, 21)] == [(i, -s) for s, i in want]
    assert cover_tree.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_returns_all_rows_if_they_are_few(spark):
    """Fewer candidates than asked for, also where most vectors are copies and only a few are scored at first."""
    draw = np.random.default_rng(5)
    few = draw.integers(-9, 9, (15, 4))
    copies = np.vstack([np.zeros((400, 4), int), draw.integers(-90, 90, (12, 4))])
    for whole in (few, copies):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, vector array<long>")
        found = [tuple(r) for r in cover_tree.top_k(vectors, vectors.where("vec_id % 5 = 0"), 20).collect()]
        want = []
        for q in range(0, len(whole), 5):
            best = sorted((-s, i) for i, s in enumerate((whole @ whole[q]).tolist()) if i != q)[:20]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
        assert sorted(found) == want


def test_urls_follow_rules_then_the_model(spark):
    urls = [None, "", "no-scheme.net/x", "HTTP://A.Example.NET/en/1?q#f", "http://a.example.net/fr/", "http://net", "http://internet/",
            "x://b.org/fr/://c", "http://spam.example.org/buy"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    labelled = spark.createDataFrame([(f"{w}{i}.example.org", "/", w == "spam") for i in range(40) for w in ("spam", "news")],
                                     "host string, path string, blocked boolean")
    rows = {r.page_id: r for r in url_filter.judge(pages, jobs.URL_RULES, url_filter.train(labelled)).collect()}
    assert [rows[i].rule for i in range(9)] == [None, None, None, "example.net/en/", "net/", None, None, "org/fr/", None]
    assert (rows[3].host, rows[3].path, rows[3].verdict) == ("a.example.net", "/en/1", "allow")
    assert (rows[0].host, rows[2].path, rows[4].verdict, rows[8].verdict) == ("", "", "block", "block")
    assert url_filter.train(labelled.limit(0)) is None
    assert {r.verdict for r in url_filter.judge(pages, (), None).collect()} == {"allow"}


def test_addresses_are_judged_by_what_they_are_about(spark):
    known = url_labels.labelled_addresses(spark)
    held = F.pmod(F.xxhash64("host"), F.lit(4)) == 0
    pages = known.where(held).select("blocked", F.concat(F.lit("http://"), "host", "path").alias("url"))
    rows = url_filter.judge(pages, (), url_filter.train(known.where(~held))).collect()
    assert len(rows) > 150 and sum((r.verdict == "block") == r.blocked for r in rows) > 0.95 * len(rows)
    hosts = {"m.casino-win.example.com": "block", "free-bets.example.com": "block", "blog.quiet-library.example.com": "allow",
             "www.morwen.example.org": "allow"}
    pages = spark.createDataFrame([(h, f"https://{h}/{x}/77") for h in hosts for x in ("en", "de", "fr", "es")], "wanted string, url string")
    rows = url_filter.judge(pages, (), url_filter.train(known)).collect()
    assert all(r.verdict == hosts[r.wanted] for r in rows)


def test_a_stored_slot_map_is_edited_only_when_uneven(spark, scratch_dir):
    path, texts = os.path.join(scratch_dir, "maps"), ["w" * (i % 50) for i in range(2000)]
    place = lambda rows, shards: {r.doc_id: r.shard for r in sharding.assign_shards(table(spark, rows), shards, map_path=path).collect()}
    first = place(texts, 4)
    assert place(texts, 4) == first and sharding.stored_versions(spark, path) == [1]
    grown = place(texts, 5)
    moved = [i for i in first if first[i] != grown[i]]
    assert sharding.stored_versions(spark, path) == [1, 2] and all(grown[i] == 4 for i in moved)
    size = lambda ids: sum(len(texts[i]) + 8 for i in ids)
    assert size(moved) < 0.22 * size(first)  # a fifth is the new shard's share
    heavy = place([*texts, *("x" * 5000 + str(i) for i in range(40))], 5)
    assert sharding.stored_versions(spark, path) == [1, 2, 3] and len(heavy) == 2040


def test_exactly_as_many_rows_are_drawn_as_asked(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 / 3).alias("log_weight")).cache()
    keys = sorted((r[0] for r in rows.select(quality.draw_key()).collect()), reverse=True)
    assert [quality.draw_line(rows, k) for k in (1, 2, 9_999, 29_999)] == [keys[k - 1] for k in (1, 2, 9_999, 29_999)]
    assert quality.draw_line(rows, 0) == float("inf") and quality.draw_line(rows, 30_000) == -float("inf")


def test_stages_keep_every_column(spark):
    names = ["score", "lang_pred", "selected", "draw", "log_weight", "_copy", "copy", "document", "row", "hash"]
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    docs = docs.select(*(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names), *docs.columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_licences_are_found_however_they_are_written(spark):
    terms = "Copyright (c) 2020 Some One\n\n" + license_scan._MIT_TERMS.upper().replace(" ", "  ")
    texts = [None, "", terms, "text\nReleased under the MIT Licence!\nmore", "We like the MIT License a lot.",
             "x\nlicensed under GPL v3.0", "x " * 50_000, "Universities:\nMIT\nStanford", "Notes\nLicense: MIT"]
    rows = {(r.doc_id, r.license, r.scope) for r in license_scan.scan(table(spark, texts)).collect()}
    assert {(2, "MIT", "text"), (3, "MIT", "line"), (5, "GPL-3.0", "line")} <= rows and {r[0] for r in rows} == {2, 3, 5, 8}


def test_held_out_languages_are_named(spark):
    rows = jobs.identify_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    hits = rows.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert hits > 0.97
    odd = table(spark, [None, "", "123 !?", "x" * 100_000])
    none = language_id.identify(odd, None).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)} and language_id.train(docs.limit(0).withColumn("text", F.lit(""))) is None


def test_good_documents_are_drawn(spark):
    folder = data_dir("sf0.1")
    labels = jobs.quality_labels(spark, folder)
    rows = jobs.select_documents(spark, folder).join(labels, "doc_id")
    share = {r.good: r.s for r in rows.groupBy("good").agg(F.avg(F.col("selected").cast("int")).alias("s")).collect()}
    assert share[True] > 0.995 and share[False] < 0.05
    assert all(r.selected for r in quality.select_good(table(spark, [None, "", "a b"]), labels.limit(0)).collect())


def test_many_copies_do_not_crowd_out_other_languages(spark):
    # Made-up sentences; one of them makes up nearly all rows.
    texts = {"en": "the river was high and number {} of the boats went home",
             "de": "der Fluss war hoch und Boot Nummer {} fuhr nach Hause",
             "fr": "le fleuve montait et le bateau {} rentrait chez lui"}
    rows = [(text.format(chr(97 + i) * 3), lang) for lang, text in texts.items() for i in range(20)]
    docs = spark.createDataFrame(rows + [rows[0]] * 3000, "text string, lang string")
    model = language_id.train(docs, per_language=20)
    assert model.languages == ["de", "en", "fr"]
    assert model.predict(language_id.presence([t.format("x") for t in texts.values()]))[0] == ["en", "de", "fr"]


def test_texts_in_no_learned_language_are_dropped(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: text in languages that no document is labelled with, and letters without sense.
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan, ja heille on annettu järki ja omatunto."
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw, są oni obdarzeni rozumem i sumieniem."
    draw = np.random.default_rng(5)
    letters = " ".join("".join(map(chr, draw.integers(97, 123, 6))) for _ in range(60))
    odd = spark.createDataFrame([(-1, finnish, None), (-2, polish, None), (-3, letters, "en"), (-4, "123 !?", "en")], docs.schema)
    rare = spark.createDataFrame([(-5, finnish.upper(), "fi")], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), "")
    assert kept.where("doc_id < 0").count() == 0 and kept.count() >= 0.998 * docs.count()
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(rare), "")
    assert [r.lang for r in kept.where("doc_id < 0").collect()] == ["fi"]


def test_documents_stay_if_none_has_a_language(spark):
    docs = spark.createDataFrame([(0, "the river was high", None), (1, "12", None), (2, " ", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(0, None), (1, None)}


def test_full_terms_are_found_inside_documents(spark):
    files = pathlib.Path(license_scan.__file__).parent / "licenses"
    names = sorted(f.stem for f in files.iterdir())
    whole = [(files / f"{n}.txt").read_text() for n in names]
    end = license_scan._MIT_TERMS.index("The above"), license_scan._MIT_TERMS.index("THE SOFTWARE IS")
    mit = "\n\n".join([license_scan._MIT_TERMS[:end[0]], license_scan._MIT_TERMS[end[0]:end[1]], license_scan._MIT_TERMS[end[1]:]])
    whole = [t.replace("copyright holder nor", "Some Company nor") for t in whole]
    texts = [f"Some words before.\n\n{t}\n\nAnd after." for t in [*whole, mit]]
    rows = {(r.doc_id, r.license) for r in license_scan.scan(table(spark, texts)).where("scope = 'passage'").collect()}
    assert {*enumerate([*names, "MIT"])} <= rows
    part = license_scan.scan(table(spark, [mit[:-20], whole[0][:3000]]))
    assert part.where("scope = 'passage'").count() == 0


def test_vectors_that_meet_anywhere_are_counted_once():
    draw = np.random.default_rng(6)
    home = draw.integers(0, 9, (30, 3)) + np.array([0, 100, 200])
    near = (home + draw.integers(1, 9, (30, 3))) % 100 % 9 + np.array([0, 100, 200])
    near = np.where(near == home, home + 50, near)
    got = np.zeros(30, int)
    for key in np.unique([home, near]):
        at = np.flatnonzero(((home == key) | (near == key)).any(axis=1))
        if len(at) > 1:
            ones = np.ones(len(at), int)
            got[at] += lattice_hash._links(np.ones((len(at), 1)), home[at], near[at], ones, 0 * ones, key, 0.9)[0]
    cells = [set(h) | set(n) for h, n in zip(home.tolist(), near.tolist())]
    assert got.tolist() == [sum(bool(a & b) for b in cells) - 1 for a in cells]


def test_one_address_cannot_fill_the_training_sample(spark):
    labelled = spark.createDataFrame([(f"{w}{i}.example.org", "/", w == "spam") for i in range(20) for w in ("spam", "news")],
                                     "host string, path string, blocked boolean")
    first = labelled.orderBy(F.xxhash64("host", "path")).limit(1)
    many = labelled.unionByName(first.crossJoin(spark.range(500)).drop("id"))
    pages = spark.createDataFrame([("http://spam77.example.org/",), ("http://news77.example.org/",)], "url string")
    rows = url_filter.judge(pages, (), url_filter.train(many, max_rows=40)).collect()
    assert {r.host[:4]: r.verdict for r in rows} == {"spam": "block", "news": "allow"}
