"""Corpus operators on small tables that the tests build, against brute force, round trips and known cases.

All texts here, toxic ones included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import bpe, exact_dedup, html_text, licenses, mixing, quality, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    words = ["the", "of", "river", "stone", "light", "and", "garden", "window", "slow", "a", "evening", "paper"]
    return " ".join(pick.choice(words) + ("." if i % 7 == 6 else "") for i in range(n))


#: Copies, near copies, repeated lines, blank and missing texts, a long text, and a NULL source.
ROWS = [
    (1, prose(1, 60), "a"), (2, prose(1, 60), "a"), (3, prose(1, 60).replace(" ", "  "), "b"), (4, prose(2, 80), "a"),
    (5, None, "b"), (6, "", None), (7, " \t\n", None), (8, "One line\nOne line\nmore", "c"), (9, prose(3, 20_000), "c"),
    (10, "東京 é ß 😀 'll ### " * 9, "a"), (11, (prose(4, 9) + " ") * 8, "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_brute_force(docs, empty):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = {r.doc_id: r for r in quality.apply_rules(docs.withColumn("n_words", F.lit("clash"))).collect()}
    assert {i: tuple(r[c] for c in columns) for i, r in judged.items()} == {i: expected(t) for i, t, _ in ROWS}
    assert judged[4].kept and not judged[5].kept and judged[11].base_failed
    assert quality.apply_rules(empty).count() == 0


def test_a_walk_that_stays_outside_the_table_is_an_error(spark, monkeypatch):
    places = lambda: sorted(r[0] for r in spark.range(7).select(sharding.permuted(F.col("id"), 7)).collect())
    assert places() == list(range(7))
    monkeypatch.setattr(sharding, "MAX_STEPS", 1)
    monkeypatch.setattr(sharding, "isqrt", lambda n: 99)  # a grid of 100 places for 7 rows
    with pytest.raises(Exception, match="another seed"):
        places()


def test_main_text_leaves_out_page_furniture():
    page = (
        "<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three"
        '<div class="comments"><p>first!</p></div><p>Four &lt;five&gt;</p></article><footer>&copy; us</footer></body>'
    )
    costs = {"article": 50.0, "/article": 50.0, "body": 50.0}
    assert html_text.main_text(page, costs) == "A & B\n\nOne two three\n\nFour <five>"
    assert html_text.main_text(None, costs) == html_text.main_text("<p></p>", costs) == ""
    assert html_text.main_text("5 < 6 and <b>more", {}) == "5 < 6 and more"


def test_left_out_elements_without_end_tag_end_with_their_parent():
    text = lambda page: html_text.main_text(page, {})
    assert text('<div><p class="notice">Buy<p>One two</p><p>Three</p></div>') == "One two\n\nThree"
    assert text('<ul><li class="share">Send<li>One <ul><li>two</li></ul></li></ul><p>Three</p>') == "One\n\ntwo\n\nThree"
    assert text('<section><div class="ad"><div>Buy</div></section><div>One</div><div>Two</div>') == "One\n\nTwo"
    assert text('<div class="ad">One<b>two') == "Onetwo"


def test_headings_and_sections_of_an_article_stay_in_spite_of_their_names():
    page = (
        f'<article><p>{prose(1, 30)}</p><section id="related-work"><h2 id="search-results">Results</h2><p>{prose(2, 30)}</p>'
        '</section><section class="comments"><p>first!</p></section></article><section id="related-links">Links</section>'
    )
    assert html_text.main_text(page, {}) == f"{prose(1, 30)}\n\nResults\n\n{prose(2, 30)}"


def test_best_region_matches_brute_force():
    pick = random.Random(5)
    for _ in range(200):
        scores = [pick.randint(-4, 4) for _ in range(pick.randint(0, 9))]
        start, end = html_text.best_region(scores)
        best = max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)), default=0)
        assert sum(scores[start:end]) == best


def test_page_texts_learn_costs_from_labelled_pages(spark):
    rows = [(i, f"<body><div>menu</div><main><p>{prose(i, 40)}</p></main><div>end</div></body>") for i in range(30)]
    pages = spark.createDataFrame([*rows, (99, None)], "page_id long, html string")
    costs = html_text.fit_tag_costs(pages)
    assert costs["main"] > 10 > costs["p"]
    texts = dict(pages.select("page_id", html_text.extract_text(F.col("html"), costs)).collect())
    assert texts == {**{i: prose(i, 40) for i in range(30)}, 99: ""}


def test_parts_of_an_article_stay_in_spite_of_their_names():
    parts = [prose(i, 40) for i in range(4)]
    page = (
        f'<body><article><p>{parts[0]}</p><div class="search-results"><p>{parts[1]}</p></div><div class="notice-period">{parts[2]}</div>'
        f'<div class="ad-slot">Buy</div><div id="comment-list">first!</div><h2 class="ad-hoc">So</h2><p>{parts[3]}</p></article></body>'
    )
    assert html_text.main_text(page, {}) == "\n\n".join([*parts[:3], "So", parts[3]])


def test_scan_finds_the_text_of_pages_that_mark_and_name_nothing(spark):
    menu = "".join(f'<li><a href="/{i}">Menu entry {i}</a></li>' for i in range(8))
    marked = [f"<body><nav><ul>{menu}</ul></nav><article><h1>T</h1><p>{prose(i, 60)}</p></article><footer>us</footer></body>" for i in range(30)]
    costs = html_text.fit_tag_costs(spark.createDataFrame([(page,) for page in marked], "html string"))
    body = f'<h1>Title</h1><p>{prose(1, 60)} <a href="/x">a link</a> {prose(2, 30)}</p><p>{prose(3, 40)}</p>'
    page = f"<body><div><ul>{menu}</ul></div><div>{body}</div><div><ul>{menu}</ul></div></body>"
    assert html_text.main_text(page, costs) == f"Title\n\n{prose(1, 60)} a link {prose(2, 30)}\n\n{prose(3, 40)}"
    assert html_text.fit_tag_costs(spark.createDataFrame([], "html string"))["article"] > 0


def test_toxicity_finds_held_out_insults(spark):
    rows = [(i, prose(i, 30) + (" you dreadful nitwit" if i % 5 == 0 else " good day"), i % 5 == 0) for i in range(600)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, bad boolean")
    labels = table.where("doc_id % 2 = 0").select("doc_id", F.col("bad").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(table, labels)
    scored = table.select("*", toxicity.score_toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.bad) for r in scored)
    assert toxicity.fit_toxicity(table, labels.where("toxic = 0")).score("nitwit") < 0.01


def test_license_notices_are_told_from_similar_prose(docs):
    model = licenses.fit_licenses([prose(i, 12) for i in range(200)])
    assert model.classify("Copyright us. Licensed under the Apache License, Version 2.0.")[0] == "apache"
    assert model.classify("Licensed under CC BY-NC 4.0.")[0] == "cc-by-nc"
    for text in ("", "The license of the driver was released", prose(500, 30)):
        assert model.classify(text)[0] == licenses.UNKNOWN
    assert licenses.scan_licenses(docs, model).count() == 0


def test_wrapped_license_notices_are_found():
    model = licenses.fit_licenses([prose(i, 12) for i in range(200)])
    header = [
        "# This program is free software: you can redistribute it and/or modify",
        "# it under the terms of the GNU General Public License as published by",
        "# the Free Software Foundation, either version 3 of the License, or",
    ]
    found = list(licenses.find_notices("\n".join(["import os", "", *header, "", "Released under the MIT License"]), model))
    assert [(first, last, family) for first, last, family, *_ in found] == [(2, 3, "gpl"), (6, 6, "mit")]
    assert not list(licenses.find_notices("\n\n".join(header), model))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_duplicates_match_brute_force_also_when_digests_collide(docs, scratch, digest):
    path = f"{scratch}/exact-{id(digest)}.parquet"
    docs.write.parquet(path)
    same = defaultdict(list)
    for i, text, _ in ROWS:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in same.values() for i in ids}
    found = exact_dedup.exact_duplicates(docs.sparkSession, path, digest=digest, files_per_batch=1)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_duplicates_without_id_give_way_to_those_with_one(spark, scratch, digest):
    path = f"{scratch}/missing-{id(digest)}.parquet"
    rows = [(None, "same"), (7, "same"), (4, "same"), (None, "other"), *((i, f"text {i}") for i in range(20, 60))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    found = exact_dedup.exact_duplicates(spark, path, digest=digest).where("doc_id is null or doc_id < 20").collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 4, 3, False), (4, 4, 3, True), (7, 4, 3, False)
    ]


def test_exact_duplicates_go_on_from_earlier_state(docs, scratch):
    path, state = f"{scratch}/grows.parquet", f"{scratch}/grows-state"
    docs.where("doc_id = 2").write.parquet(path)
    exact_dedup.track_digests(docs.sparkSession, path, state)
    docs.where("doc_id = 1").write.mode("append").parquet(path)
    assert [(r.keep_id, r.group_size) for r in exact_dedup.track_digests(docs.sparkSession, path, state).collect()] == [(1, 2)]


def test_simhash_links_match_brute_force(spark, docs, empty):
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(0, 3))) for b in base for _ in range(9)})
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, node long")
    found = {tuple(sorted(r)) for r in simhash.fingerprint_links(table).collect()}
    close = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
    assert found == {(i, j) for j in range(len(prints)) for i in range(j) if close(prints[i], prints[j])}
    classes = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert len(classes) == len(ROWS) and classes[2] == classes[3] == 1 and classes[6] == classes[7] == 5
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    from millrace.llm.components import connected_components

    links = spark.createDataFrame([(i * 7 % 50, (i + 1) * 7 % 50) for i in range(40)] + [(90, 91), (95, 95)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i * 7 % 50: 0 for i in range(41)}, 90: 90, 91: 90}


def test_shards_are_even_gapless_and_reproducible(docs, empty):
    deal = lambda rows: sorted(sharding.assign_shards(rows, "doc_id", shards=4).select("doc_id", "shard", "slot").collect())
    dealt = deal(docs)
    assert dealt == deal(docs.repartition(7))
    slots = defaultdict(list)
    for _, shard, slot in dealt:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert deal(empty) == []


@pytest.mark.parametrize("total", [1, 2, 5, 97, 1000])
def test_permutation_visits_every_place_once(spark, total):
    places = spark.range(total).select(sharding.permuted(F.col("id"), total, seed=3).alias("p"))
    assert sorted(r.p for r in places.collect()) == list(range(total))


def test_source_targets_match_resharing_by_hand(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 0, None: 90}
    weights, capped = dict(zip(sizes, (5, 2, 1, 5, 2))), {}
    while True:
        share = (sum(sizes.values()) - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        over = {s: 3 * sizes[s] for s, w in weights.items() if s not in capped and share * w > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    expected = {s: capped.get(s, share * w) for s, w in weights.items()}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in found.collect()} == pytest.approx(expected)


def test_mix_comes_near_its_targets_and_orders_documents(spark, empty):
    rows = [(i, "ab"[i % 3 == 0], 1 + i % 40) for i in range(900)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sized).collect()
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.size * len(r.positions)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    ordered = mixing.training_order(sized, mixing.mix_sources(sized))
    assert ordered.columns == sized.columns and ordered.count() == sum(len(r.positions) for r in mixed)
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1))).count() == 0


def test_mix_numbers_all_copies_in_training_order(spark):
    rows = [(i % 280 or None, "abc"[i % 3], i % 7) for i in range(300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    copies = sorted((place, position) for r in mixed for place, position in zip(r.places, r.positions, strict=True))
    assert len(mixed) == 300 and [place for place, _ in copies] == list(range(len(copies)))
    assert [position for _, position in copies] == sorted(position for _, position in copies)


def test_tokens_match_ranked_merges_and_decode_to_the_text(docs, empty):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))

    def merged(piece):
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    import regex

    coded = bpe.tokenized(docs.withColumn("ids", F.lit("clash")), os.environ["TOKENIZER_DIR"]).collect()
    assert len(coded) == len(ROWS)
    for r in coded:
        assert bytes(r.decoded) == (r.text or "").encode()
        assert r.ids == [i for piece in regex.findall(bpe.PATTERN, r.text or "") for i in merged(piece.encode())]
    assert bpe.tokenized(empty, os.environ["TOKENIZER_DIR"]).count() == 0
    digests = bpe.token_digests(bpe.tokenized(docs.where("doc_id = 6"), os.environ["TOKENIZER_DIR"])).first()
    assert digests.n_tokens == 0 and digests.ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_long_white_space_is_encoded():
    import tiktoken

    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    coder, plain = bpe.ByteCoder(ranks), tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for run in (" " * 20_000, "\n" * 10_001, " \n\t\u3000" * 5_000):
        for text in (run, f"a{run}", f"{run}b", f"a {run}b {run}", f"a{run}\x1cb"):
            assert coder.encode(text) == plain.encode_ordinary(text)
    tokens = {i: piece for piece, i in ranks.items()}
    assert b"".join(tokens[i] for i in coder.encode("a" + " " * 2_000_000 + "b")) == b"a" + b" " * 2_000_000 + b"b"
