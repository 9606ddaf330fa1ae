"""Corpus operators on texts, against brute-force versions on small made-up rows."""

import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from fleetrisk.llm import bpe, language, licences, ngrams, packing, simhash, substrings, wrappers
from fleetrisk.llm.common import components

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
MULTI = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def table(spark, texts, schema="doc_id long, text string, start string, ids int"):
    """Made-up documents, with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], schema).repartition(3)


def test_components_join_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (200, 201), (201, 200)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {100: 90, 201: 200}


def test_simhash_links_every_pair_within_three_bits(spark):
    words = [random.Random(1).choice("ab cd ef gh ij kl".split()) + str(i % 97) for i in range(300)]
    texts = [" ".join([*words[:i], "X", *words[i + 1:]]) for i in range(0, 60)] + [None, "", " \t", "One", "one", "TWO words", "é É"]
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}

    def reference(text):
        w = [x.decode() for x in (text or "").encode().lower().split()]
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    fp = [reference(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{x:016x}" for x in fp]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(fp)) if (fp[i] ^ fp[j]).bit_count() <= 3) for i in range(len(fp))]
    assert [rows[i].component_id for i in range(len(texts))] == label


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(2)
    for _ in range(100):
        text = np.array([rng.choice([1, 1, 2, 3, 255]) for _ in range(rng.randint(1, 150))] + [0], np.uint8)
        raw = text.tobytes()
        assert substrings.suffix_array(text, 200).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_repeated_strings_go_where_they_start_later(spark):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    passage, line = some(130), some(95)
    texts = ["", None, "a" * 300, "xy" * 150 + some(50), passage, some(40) + passage + some(30), passage[:110] + some(5) + passage[10:]]
    texts += [some(30) + line + some(30) + passage[5:120] * (i % 2) for i in range(20)] + [some(300)] * 3 + ["\0" * 250 + "é" * 90] * 2
    got = {r.doc_id: r for r in substrings.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes(), i
        assert sum(r.end - r.start for r in got[i].removed) == gone.sum()
    valid = substrings.remove_repeats(table(spark, ["é" * 80, "xé" + "é" * 80]), whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in valid)


def test_no_task_compares_all_surroundings_of_a_common_line(spark, monkeypatch):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    line, passage = some(60), some(70)
    texts = [some(90) + line + (passage if i % 3 else some(70)) + some(90) for i in range(60)]
    compare = substrings._compare

    def watched(length):
        def run(batches):
            batches = list(batches)
            anchors = [a for b in batches for a in b.column(0).to_pylist()]
            assert all(anchors.count(a) <= 10 for a in set(anchors))
            yield from compare(length)(iter(batches))

        return run

    monkeypatch.setattr(substrings, "_compare", watched)
    monkeypatch.setattr(substrings, "CROWDED", 10, raising=False)
    got = {r.doc_id: bytes(r.kept).decode() for r in substrings.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at:at + 100])
        assert got[i] == "".join(c for at, c in enumerate(text) if at not in gone), i


def test_encoding_equals_the_whole_text_and_decodes_back(spark):
    texts = [None, "", "  a  \n\n b's 12,5  ", "x" * 500, " " * 300, "Straße und Maß. " * 60, "<|endoftext|>\n\n\t end "]
    encoded = bpe.encode(table(spark, texts), MULTI, chunk=50, overlap=20)
    enc = bpe.load_encoding(MULTI)
    for r in bpe.decode(encoded, MULTI).collect():
        assert r.ids == enc.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_chunks_are_stitched_where_their_pre_tokens_agree(spark, monkeypatch):
    rng = random.Random(9)
    odd = ["'s", "'", "l", "'ll", " ", "  ", "\n", "x1", "7", "--", "é", "漢字", "\x1c", "\u3000", "a b"]
    texts = ["".join(rng.choices(odd, k=rng.randint(30, 200))) for _ in range(150)]
    texts += ["".join(rng.choices("abcXYZ0123+/", k=3000)), "x" * 90 + " " * 90 + "'s" * 60 + "y"]  # no white space; runs longer than a chunk
    enc = bpe.load_encoding(MULTI)
    got = {r.doc_id: r.ids for r in bpe.encode(table(spark, texts), MULTI, chunk=40, overlap=12).collect()}
    assert all(got[i] == enc.encode_ordinary(t) for i, t in enumerate(texts))
    parts = [texts[150][at:at + 52] for at in range(0, 3000, 40)]
    sides = [bpe.boundaries(t, 40, 12, i == 0) for i, t in enumerate(parts)]
    assert sum(bool({*tail} & {*head}) for (_, tail), (head, _) in zip(sides, sides[1:])) > 60


def test_millions_of_spaces_do_not_end_the_job(spark):
    texts = ["a" + " " * 2_000_000 + "b 's", "\n" * 1_200_000, "plain text"]
    ranks = {MULTI: bpe.load_encoding(MULTI), RANKS: bpe.load_encoding(RANKS)}
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(table(spark, texts), MULTI), MULTI).collect()}
    assert all(bytes(got[i].decoded).decode() == t for i, t in enumerate(texts))
    assert got[0].ids[-2:] == ranks[MULTI].encode_ordinary(" b 's")[-2:] and got[2].ids == ranks[MULTI].encode_ordinary(texts[2])
    packed = packing.pack(table(spark, texts), RANKS).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert len(packed) == 3 and all(r[1] == r[2] for r in packed)
    some = "a" + " " * 15_000 + "b" + "\t" * 12_000
    assert all(bpe.token_ids(some, f) == enc.encode_ordinary(some) for f, enc in ranks.items())


def test_packing_places_every_token_once(spark):
    texts = [None, "", *("word%d and more. " % i * (i * 7 % 90) for i in range(60))]
    rows = packing.pack(table(spark, texts), RANKS, length=256).collect()
    reference = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(bytes(r.ids), "<u4") for r in mine]).tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)])[:-1].tolist()
    for seq in {r.sequence_id for r in rows}:
        mine = sorted((r for r in rows if r.sequence_id == seq), key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in mine)]).tolist()
        assert [r.offset for r in mine] == ends[:-1] and ends[-1] <= 256 and ends[-1].bit_count() == 1


def test_hilbert_neighbours_touch():
    points = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    order = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_languages_are_told_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    machines = language.fit(docs.filter("doc_id % 3 <> 1").select("doc_id", "text", "lang"))
    rest = docs.filter("doc_id % 3 = 1")
    told = language.identify(rest, machines).join(rest.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in told]) > 0.97 and all(0 <= r.score <= 1 for r in told)
    odd = language.identify(table(spark, [None, "", "12 %% 3", "½ ² Ⅷ"]), machines).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = language.fit(docs.filter("false").select("doc_id", "text", "lang"))
    assert {r.lang_pred for r in language.identify(table(spark, ["word"]), nothing).collect()} == {"und"}


def test_every_label_is_learned(spark):
    # made-up languages: each has its own few words
    rng = random.Random(8)
    words = [["".join(rng.choices("abcdefghijklmnoprstuvwz", k=6)) for _ in range(5)] for _ in range(205)]
    rows = [(i, " ".join(rng.choices(words[i % 205], k=30)), f"x{i % 205}") for i in range(615)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = language.identify(docs, language.fit(docs.filter("doc_id < 410"))).collect()
    assert np.mean([r.lang_pred == f"x{r.doc_id % 205}" for r in told if r.doc_id >= 410]) > 0.97


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/z.py", "intro\r\nThis work is licensed under the GNU General Public License, version 3.\nmore"),
        ("other/q.py", "a driving licence costs money"), (None, "text"), ("top.py", ""),
    ]
    got = {r.path: (r.licence, r.declared_in) for r in licences.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/x.py"] == ("MIT", "a/LICENSE") and got["a/b/c/y.py"] == ("Apache-2.0", "a/b/COPYING")
    assert got["a/b/z.py"] == ("GPL-3.0", "a/b/z.py")
    assert got["other/q.py"] == got["top.py"] == got[None] == (None, None)


def test_whole_headers_and_licence_files_tell_the_licence(spark):
    texts = {}
    for licence, text in licences.known_texts():
        texts.setdefault(licence, text)
    full = [k for k in texts if len(texts[k]) > 400]
    files = [(f"{k}/LICENSE", f"Copyright (c) 2020 Some One\n\n{texts[k]}") for k in full]
    gnu = (
        " * Copyright (C) 2019 Some One\n *\n * This program is free software; you can redistribute it and/or modify\n"
        " * it under the terms of the GNU %s Public License as published by\n * the Free Software Foundation; either version %s of the License, or\n"
        " * (at your option) any later version.\n"
    )
    headers = {"GPL-2.0": ("General", 2), "GPL-3.0": ("General", 3), "AGPL-3.0": ("Affero General", 3), "LGPL-2.1": ("Lesser General", 2.1)}
    files += [(f"src/{k}.c", "/* tool.c\n" + gnu % v + " */\nint main() { return license(); }\n") for k, v in headers.items()]
    files += [(f"src/{k}.py", "#!/usr/bin/env python\n" + "".join(f"# {x}\n" for x in texts[k].splitlines()) + "\nimport os\n") for k in ("BSD-2-Clause", "ISC")]
    files.append(("src/MIT.txt", "word " * 60 + "ends. Released under the MIT License. " + "More " * 60))
    got = {r.path: r.licence for r in licences.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(full) >= 18 and got == {p: p.split("/")[0] if p.endswith("LICENSE") else p[4:].rsplit(".", 1)[0] for p, _ in files}


def test_main_text_leaves_out_the_page_around_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
        "<article><h1>Head &amp; line</h1><div class='advert box'>Buy</div><p>One <b>bo</b>ld\n <br>text<p>Two {0}</p>"
        "<section id=comments><p>First!</p></section></article><aside>Side</aside><footer>&copy;</footer></body></html>"
    )
    plain = "<body><div class=cookie-notice>Cookies</div><div class=box><p>Always here</p></div><div><h2>News {0}</h2><p>Body {0}</p></div></body>"
    rows = [(i, "http://a.org/%d" % i, page.format(i)) for i in range(3)] + [(i, "http://b.org/", plain.format(i)) for i in (3, 4)]
    rows += [(5, None, None), (6, "http://a.org/e", ""), (7, "http://c.org/", page.format("cut")[:250])]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == [f"Head & line One bold text Two {i}" for i in range(3)]
    assert got[3] == "News 3 Body 3" and got[5] == got[6] == "" and got[7].startswith("Head & line")


def test_pages_of_one_host_may_hold_their_text_in_different_elements(spark):
    pages = [
        "<body><article><p>First story</p></article><p>Around</p></body>", "<body><main><p>Second story</p></main><p>Around</p></body>",
        "<body><div class=content><p>Third story</p></div><p>Around</p></body>",
    ]
    plain = ["<body><p>Same</p><h2>One</h2></body>", "<body><p>Same</p><h2>Two</h2><table><tr><td>Only here</table></body>"]
    rows = [(i, url, p) for url in ("http://a.org/", None) for i, p in enumerate(pages, 10 * (url is None))]
    rows += [(i, "http://b.org/", p) for i, p in enumerate(plain, 20)]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    stories = ["First story", "Second story", "Third story"]
    assert [got[i] for i in (0, 1, 2)] == [got[i] for i in (10, 11, 12)] == stories
    assert got[20] == "One" and got[21] == "Two Only here"


def test_names_never_drop_the_element_that_holds_the_article(spark):
    pages = [
        '<body class="has-sidebar"><p>Story</p><div class="left-sidebar">Side</div></body>', '<body class="sidebar"><article>Story</article></body>',
        '<div class="content no-sidebar"><p>Story</p><div class="ad-box">Buy</div></div>', '<article class="post comments-open">Story</article>',
        '<div class="sidebar"><article>Story</article></div>', '<main class="widget">Story</main>',
        '<main><p>Story</p><div class="related-posts"><article>Other</article><article>Another</article></div></main>',
        '<main>Story</main><div class="related"><article>Other</article></div>', '<main>Story<article class="comment">First!</article></main>',
    ]
    rows = [(i, f"http://{i}.org/", p) for i, p in enumerate(pages)]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys(range(len(pages)), "Story")


def test_deep_pages_and_stray_quotes_keep_their_text(spark):
    deep = "<div>" * 5000
    pages = [
        deep + "<nav><ul><li>Menu</ul></nav><article><p>Story</p><div class=advert><p>Buy</p></div></article><footer>End</footer>",
        "".join(f"<div class={'ab'[i % 2]}>" for i in range(5000)) + "<p>Story</p><aside><section><p>Side</p></section></aside>",
        "<b><table><tr><td>" * 2000 + "Story", '<article><p title="a"b">Story</p></article>', "<article><p title='it=\"s>' class=\"x\">Story</article>",
        "<article><p>Story</p></article></div></p>" + "</div>" * 5000 + "<footer>End</footer>", "<article><p title=\"open>Story</p></article>",
    ]
    rows = [(i, f"http://{i if i else 'a'}.org/", p) for i, p in enumerate(pages)] + [(9, "http://a.org/", deep + "<article>Other</article>"), (9, "http://a.org/", deep + "<article>Other</article>")]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = sorted((r.page_id, r.text) for r in found.collect())
    assert got == [*((i, "Story") for i in range(len(pages))), (9, "Other"), (9, "Other")]


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).filter("false")
    for found in (simhash.near_duplicates(none), substrings.remove_repeats(none), bpe.encode(none, MULTI), packing.pack(none, RANKS), ngrams.score(none)):
        assert found.count() == 0
