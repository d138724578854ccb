"""Language, page text, URL, benchmark, token, search and sharding operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from podwatch.llm.byte_bpe import encode_text
from podwatch.llm.decontaminate import MIN_WORDS, build_index, find_leaks, leaks_in
from podwatch.llm.html_text import extract_text, main_text
from podwatch.llm.language import SEGMENT, build_parser, identify_language, phrase_costs, reference_texts, suffix_automaton
from podwatch.llm.queries import url_verdicts
from podwatch.llm.sharding import count_matrix, shuffle_into_shards
from podwatch.llm.token_files import canonical_codes, code_lengths, store_corpus
from podwatch.llm.top_scores import exact_top_k
from podwatch.llm.url_filter import host_of, judge_urls, match_rule, path_of, train
from podwatch.llm.url_table import BAD_HOSTS, GOOD_HOSTS

ODD = ["", None, "  a\n\n b\t ", "x<|endoftext|>y", "don't I'LL 12345 ½ Σ.", "日本語 🙂🙂 e\u0301", "\x00\x1c\x85", "ab " * 30000]


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(1)
    text = [rng.randrange(3) for _ in range(60)]
    step = suffix_automaton(text)
    parts = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for _ in range(3000):
        word, state = tuple(rng.randrange(3) for _ in range(rng.randint(1, 7))), 0
        for s in word:
            state = step[state].get(s) if state is not None else None
        assert (state is not None) == (word in parts)


def plain_phrases(text, reference):
    """Longest phrases of the text that stand in the reference, cut at every segment's end."""
    def clean(t):
        return re.sub(r"[\W\d_]+", " ", t.lower())
    text, reference, n = clean(" " + text).rstrip(), clean(reference), 0
    for start in range(0, len(text), SEGMENT):
        part, at = text[start:start + SEGMENT], 0
        while at < len(part):
            end = at + 1
            while end < len(part) and part[at:end + 1] in reference:
                end += 1
            at, n = end, n + (1 if part[at] in reference else 2)
    return n, len(text)


def test_phrase_costs_equal_brute_force():
    rng = random.Random(11)
    many = [chr(0x4E00 + i) for i in range(3000)]  # more letters than any alphabet has
    alphabets = [many[:1500], many[1500:], list("abcde  .7"), list("abcxyz ,")]
    texts = {str(i): "".join(rng.choices(a, k=4000)) for i, a in enumerate(alphabets)}
    parser = build_parser(texts)
    samples = ["".join(rng.choices(alphabets[i % 4], k=rng.randint(1, 700))) for i in range(40)]
    samples += [texts["2"][100:900], "\u0436" * 300 + "abc", "a", "".join(rng.choices(many, k=50))]
    costs, letters = phrase_costs(samples, parser)
    for text, row, has_letter in zip(samples, costs, letters):
        assert has_letter == any(c.isalpha() for c in text)
        for got, reference, bits in zip(row, texts.values(), parser["bits"]):
            phrases, size = plain_phrases(text, reference)
            assert got == pytest.approx(phrases * bits / size)
    rare = ["".join(rng.choices(alphabets[i % 2], k=10)) for i in range(300)]
    assert (np.argmin(phrase_costs(rare, parser)[0], 1) == np.arange(300) % 2).mean() > 0.98


def test_references_are_whole_texts(spark):
    rows = [("fr", f"phrase {chr(97 + i)} " * (i + 1)) for i in range(20)] + [("en", "long " * 9000), ("en", "longer " * 9000)]
    found = reference_texts(spark.createDataFrame(rows, "lang string, text string"), chars=600)
    assert found["en"] == "long " * 9000
    parts = found["fr"].split("\n")
    assert set(parts) == {t for _, t in rows[:len(parts)]} and 540 < sum(map(len, parts)) <= 600


def test_language_of_held_out_documents(spark):
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{folder}/sf0.01/documents.parquet").filter("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_language(docs.filter(held_out), reference_texts(docs.filter(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_references_of_a_language_that_consists_mostly_of_copies(spark):
    texts = [f"{chr(97 + i) * 3} le chat et la souris" for i in range(20)]
    rows = spark.range(20000).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 20 + 1).cast("int")).alias("text"),
                                     F.lit("fr").alias("lang"))
    assert sorted(reference_texts(rows)["fr"].split("\n")) == texts


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(["", None, "123 !", "le chat et la souris"])],
                                 "doc_id int, text string, score string")
    got = {r["doc_id"]: r for r in identify_language(docs, {"fr": "le chien et la souris", "en": "the dog"}).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "fr"] and got[0]["score"] == 0
    assert {r["lang_pred"] for r in identify_language(docs, {}).collect()} == {"und"}
    assert reference_texts(docs.withColumn("lang", F.lit(None))) == {}


def test_main_text():
    page = ("<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><header>Site</header><nav><a href=/>Home"
            "</a></nav><div class='cookie-notice'>We use cookies</div><article><header><h1>Big&nbsp;&amp; small</h1></header>"
            "<p>First <b>bold</b>\n text.<br>More<p>Second &lt;i&gt;<form><input>Mail</form><ul><li>one<li>two</ul></article>"
            "<section id=comments><p>A reader's long comment that says nothing</p></section><footer>(c)</footer></body></html>")
    assert main_text(page) == "Big & small\n\nFirst bold text. More\n\nSecond <i>\n\none\n\ntwo"
    assert main_text("only < text &amp; more") == "only < text & more"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("<i>" * 30000 + "deep") == "deep" and main_text("<a \"" * 30000) == ""
    body = "".join(f"<p>Paragraph {i} with a fair number of words in it.</p>" for i in range(5))
    links = "".join(f"<p><a href=/{i}>Link number {i}</a></p>" for i in range(9))
    assert main_text(f"<body><div>{links}</div><div>{body}</div></body>").startswith("Paragraph 0")


def paragraphs(name, n):
    return "".join(f"<p>{name} {i} tells of the harbour, the boats and the weather.</p>" for i in range(n))


def test_text_in_several_articles():
    teaser = "<article><h3><a href=/x>Another story to read next</a></h3></article>"
    apart = f"<body><h1>Day</h1><article>{paragraphs('One', 6)}</article><div><article>{paragraphs('Two', 1)}</article></div>{teaser}</body>"
    text = main_text(apart)
    assert "One 0" in text and "One 5" in text and "Two 0" in text and "Another story" not in text
    nested = f"<body><article>{paragraphs('Outer', 2)}<article>{paragraphs('Inner', 6)}</article>{paragraphs('End', 1)}</article></body>"
    assert [b.split()[0] for b in main_text(nested).split("\n\n")] == ["Outer"] * 2 + ["Inner"] * 6 + ["End"]


@pytest.mark.parametrize("wrapper", ["form action=/ id=aspnetForm", "div class=has-sidebar", "div class='no-sidebar wide'",
                                     "div class=content-sidebar-wrap"])
def test_wrappers_of_the_whole_page_keep_its_text(wrapper):
    end = wrapper.split()[0]
    rest = "<form><input>Send us mail</form><div class=sidebar><p>Most read today</p></div><div class=comments><p>Nice!</p></div>"
    for text in (f"<article>{paragraphs('One', 4)}</article>", f"<div>{paragraphs('One', 4)}</div>"):
        found = main_text(f"<body><{wrapper}>{text}{rest}</{end}></body>")
        assert [b.split()[0] for b in found.split("\n\n")] == ["One"] * 4
    advert = f"<div class=ad>{paragraphs('Buy', 3)}</div><article><p>Short note.</p></article>"
    assert main_text(f"<body><{wrapper}>{advert}</{end}></body>") == "Short note."
    thread = f"<div class=comments>{paragraphs('Reader', 9)}</div>"
    assert "Reader" not in main_text(f"<body><{wrapper}><div>{paragraphs('One', 4)}</div>{thread}</{end}></body>")


def test_page_columns(spark):
    pages = spark.createDataFrame([(1, "<p>é</p>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert {tuple(r) for r in extract_text(pages, keep=["page_id"]).collect()} == {(1, "é", 1), (2, "", 0)}


def test_urls(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "com/fr/": "allow"}
    urls = [("http://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/"), ("x://org", "org", "", None),
            ("x://notorg/", "notorg", "/", None), ("x://b.org/p#f", "b.org", "/p", "org/"), (None, "", "", None), ("a/b", "", "", None)]
    table = spark.createDataFrame(urls, "url string, host string, path string, rule string")
    got = table.select(host_of(F.col("url")), path_of(F.col("url")), match_rule(F.col("host"), F.col("path"), rules)).collect()
    assert [tuple(r) for r in got] == [u[1:] for u in urls]
    weights = train([f"h{i % 50}.com /{('de', 'fr')[i % 2]}/{i}" for i in range(3000)], [i % 2 == 0 for i in range(3000)])
    fresh = spark.createDataFrame([(f"http://h.net/{p}/{i}", p) for i in range(50) for p in ("de", "fr")], "url string, p string")
    judged = judge_urls(fresh, rules, weights)
    assert judged.filter((F.col("verdict") == "block") != (F.col("p") == "de")).count() == 0
    assert judge_urls(table, {}, train([], [])).count() == len(urls)


def test_urls_without_a_rule_are_judged_by_what_they_name(spark, scratch):
    # Made-up hosts, none of which the classifier has learned from.
    good = """market-garden steel-works north-valley-news tea-and-cake school-library hill-walking old-maps quiet-rivers
        stadtmuseum wanderfreunde lokalzeitung marche-aux-fleurs journal-regional cocina-facil museo-naval rehenth""".split()
    bad = """grand-casino-club vegas-poker-room free-porn-clips sexy-cams-live cheap-viagra-pills top-sports-bets hot-xxx-movies
        casino-gratis adult-sex-shop online-pills-store""".split()
    assert not set(good + bad) & set(GOOD_HOSTS + BAD_HOSTS)
    urls = [(name in bad, f"https://{name}.{end}{i * 37}") for i, name in enumerate(good + bad)
            for end in ("com/en/", "com/es/", "net/de/", "net/fr/", "example.net/en/", "example.com/en/")]
    spark.createDataFrame([(i, u) for i, (_, u) in enumerate(urls)], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r["page_id"]: r for r in url_verdicts(spark, scratch).collect()}
    assert all(r["rule"] is None for r in got.values())
    wrong = [u for i, (label, u) in enumerate(urls) if (got[i]["verdict"] == "block") != label]
    assert len(wrong) <= len(urls) // 20, wrong


def test_leaks(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(20)] + [(20, "too short"), (21, None), (None, "")]
    words = items[3][1].split()
    docs = [(0, "x y " + " ".join(words[15:] + ["z"] + words[:15])), (1, " ".join(words[:12])), (2, items[4][1].upper() + " end"),
            (3, None), (4, ""), (5, "a " * 40000), (6, " ".join(w for i, w in enumerate(words) if i % 4))]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: [x["item"] for x in r["leaks"]] for r in got} == {0: [3], 1: [], 2: [4], 3: [], 4: [], 5: [], 6: []}


def plain_coverage(item, text):
    """Words of the item that greedy string tiling marks, by comparing every place with every other."""
    free_a, free_b = [True] * len(item), [True] * len(text)
    while True:
        best = (MIN_WORDS - 1, 0, 0)
        for p in range(len(item)):
            for d in range(len(text)):
                n = 0
                while p + n < len(item) and d + n < len(text) and item[p + n] == text[d + n] and free_a[p + n] and free_b[d + n]:
                    n += 1
                if n >= MIN_WORDS:
                    best = max(best, (n, p - d, -p))
        if best[0] < MIN_WORDS:
            return free_a.count(False)
        n, shift, p = best[0], best[1], -best[2]
        free_a[p:p + n] = free_b[p - shift:p - shift + n] = [False] * n


def test_tiling_equals_brute_force():
    rng = random.Random(12)
    for case in range(60):
        letters = "ab" if case % 2 else "abcdefgh"
        items = [[rng.choice(letters) for _ in range(rng.randint(3, 30))] for _ in range(4)]
        text = [rng.choice(letters + "z") for _ in range(rng.randint(0, 20))]
        for item in items:  # parts of the items in another order
            cut = rng.randrange(len(item))
            text += item[cut:] + ["z"] * rng.randint(0, 1) + item[:cut]
        found = leaks_in(" ".join(text), build_index([(i, " ".join(x)) for i, x in enumerate(items)]), 0.2)
        want = {i: plain_coverage(x, text) / len(x) for i, x in enumerate(items)}
        assert {r["item"]: r["coverage"] for r in found} == {i: c for i, c in want.items() if c >= 0.2}


def test_tiling_of_a_word_repeated_many_times_stays_small():
    index, text = build_index([(1, "a " * 500), (2, "b a " * 200)]), "a " * 40_000 + "b a " * 20_000
    tracemalloc.start()
    found = leaks_in(text, index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r["item"] for r in found] == [1, 2] and peak < 100e6


def test_byte_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer
    definition = tokenizer("byte_bpe_50k.json")
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("aeinrst hlo'.\n") for _ in range(80)) for _ in range(300)]
    got = encode_text(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), definition).collect()
    library = Tokenizer.from_str(definition)
    for r in got:
        assert r["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids and r["exact"]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    definition = tokenizer("word_bpe_49k.json")
    rows = [(i * 7 % 101, ODD[i % len(ODD)] if i % 3 else f"Word{i}, word!") for i in range(101)]
    got = store_corpus(spark.createDataFrame(rows, "doc_id long, text string"), definition, 2, f"{scratch}/a").collect()
    library, start = Tokenizer.from_str(definition), 0
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])] == list(range(101))
    for r in sorted(got, key=lambda r: r["start"]):
        ids = library.encode(dict(rows)[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert crc32(r["ids"]) == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert store_corpus(spark.createDataFrame([], "doc_id long, text string"), definition, 2, f"{scratch}/b").count() == 0


def test_code_lengths_are_limited_and_complete():
    for counts in ([5], [1, 1], [2 ** i for i in range(20)], list(range(1, 200))):
        lengths = code_lengths(np.array(counts), 9)
        assert lengths.max() <= 9 and (len(counts) == 1 or (2.0 ** -lengths).sum() == 1)
        codes = canonical_codes(lengths)[0]
        assert len({format(int(c), f"0{n}b") for c, n in zip(codes, lengths)}) == len(counts)


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(0, 0.2, 12).round(3).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(60)]  # many ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 12), (2003, []), (None, vectors[1][1])]
    got = exact_top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors} | {2003: np.zeros(12)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    rows = got.collect()
    assert {tuple(r)[:4] for r in rows} == want and len(rows) == len(want)
    assert all(5 <= r["n_resolved"] < len(whole) // 2 for r in rows)


def test_queries_that_share_an_id_are_ranked_apart(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0])] + [(i, [i / 16, -i / 16]) for i in range(1, 9)]
    got = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    up = [(n + 1, 8 - n, 4096 * (8 - n)) for n in range(5)]
    down = [(n + 1, n + 1, -4096 * (n + 1)) for n in range(5)]
    assert sorted(tuple(r)[1:4] for r in got) == sorted(up + up + down)


def test_shards(spark):
    rows = spark.range(1003).select((F.col("id") % 7).alias("v"), F.lit(None).alias("n"), F.lit(9).alias("slot")).repartition(5)
    got = shuffle_into_shards(rows, 4, seed=1).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)}
    assert {s: len(x) for s, x in slots.items()} == {0: 251, 1: 251, 2: 251, 3: 250}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert shuffle_into_shards(rows.limit(0), 4).count() == 0
    matrix = np.array(count_matrix([10, 0, 990], [250] * 4, 3))
    assert matrix.sum(0).tolist() == [250] * 4 and matrix.sum(1).tolist() == [10, 0, 990]
