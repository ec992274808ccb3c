"""Corpus operators against brute-force versions and exact round trips, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterstar.llm import (
    embedding_groups,
    fingerprint_trie,
    forced_boundary_bpe,
    license_join,
    page_differencing,
    prefix_hashes,
    repeated_text,
    toxicity_grammar,
    url_language_model,
    window_packing,
)

PASSAGES = ["".join(random.Random(i).choices("abcdé fgh", k=30 + 9 * i)) for i in range(10)]
COPIED = "these words stand in two documents and nowhere else in this made up corpus"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices([*PASSAGES, "x", "zq\n", "aaaaaaaaaa" * 9], k=rng.randint(0, 7))) for _ in range(90)]
    return [(3 * i, t) for i, t in enumerate(made)] + [(1_000, None), (1_001, ""), (1_002, " "), (1_003, COPIED), (1_004, COPIED)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names clash with those that operators use."""
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    return frame.withColumns({"id": F.lit(7), "fp": F.lit("x"), "batch": F.lit(1), "score": F.lit(0.5)}).checkpoint()


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_repeated_text_equals_comparing_every_string(monkeypatch, docs, texts):
    monkeypatch.setattr(repeated_text, "BATCH_BYTES", 4_000)
    first = {}
    for i, text in sorted(texts):
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p : p + 50], i)
    found = {r.id: r for r in repeated_text.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        raw = (text or "").encode()
        gone = {b for p in range(len(raw) - 49) if first[raw[p : p + 50]] < i for b in range(p, p + 50)}
        assert bytes(found[i].kept) == bytes(c for b, c in enumerate(raw) if b not in gone)
        assert sum(s.stop - s.start for s in found[i].spans) == len(gone)
    assert repeated_text.without_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("subtree", [100_000, 3])
def test_fingerprint_groups_equal_comparing_all_pairs(spark, docs, texts, monkeypatch, request, subtree):
    monkeypatch.setattr(fingerprint_trie, "LEAF_PAIRS", 2)
    # small subtrees are cut into parts, and a partition is joined in many steps
    monkeypatch.setattr(fingerprint_trie, "SUBTREE", subtree)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if subtree == 3 else "10000")
    rng = random.Random(2)
    prints = {}
    for i in range(0, 400, 4):
        base = rng.getrandbits(64)
        for k in range(4):
            prints[i + k] = base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    found = fingerprint_trie.near_duplicate_groups(spark.createDataFrame([*signed, (None, 5)], "id long, fp long")).collect()
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.id: r.component_id for r in found if r.id is not None} == components(prints, near)
    assert [r.component_id for r in found if r.id is None] == [None]
    kept = {r.doc_id for r in fingerprint_trie.one_per_group(docs).collect()}
    assert {1_003} <= kept and 1_004 not in kept


def test_simhash_counts_every_shingle():
    import xxhash

    words = "To be or not to be or not to be".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_trie.simhash("To be or not\tto be  or not to be") == expected
    assert fingerprint_trie.simhash(None) == fingerprint_trie.simhash(" \n") == 0


def test_embedding_links_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "CELL", 40)
    monkeypatch.setattr(embedding_groups, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, vectors[0], None), (904, [None] * 8, 0), (905, [], 0)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = [(a, b) for a in range(240) for b in range(240) if a != b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    links, groups = defaultdict(int), components([r[0] for r in rows + odd], near)
    for a, _ in near:
        links[a] += 1
    found = embedding_groups.link_vectors(frame).collect()
    assert near and len(found) == 246
    assert {r.id: (r.n_links, r.component_id) for r in found} == {i: (links[i], c) for i, c in groups.items()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, rng = Tokenizer.from_file(path), random.Random(1)
    whole.no_truncation()
    pieces = ["a", "b", " ", "  ", "\n", "'s", "é", "ß", "12", "<|endoftext|>", "...", "\u3000", "\xa0", "Σ", "e\u0301", "\x1c", "The", "日本", "à ", "👍", "x" * 300]
    made = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(1_500)]
    encoder = forced_boundary_bpe.ForcedBoundaryEncoder(forced_boundary_bpe.read_vocabulary(path))
    for text, ids in zip(made, encoder.encode_batch(made)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once_without_padding(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = forced_boundary_bpe.ForcedBoundaryEncoder(forced_boundary_bpe.read_vocabulary(path))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in window_packing.pack_documents(docs, path, size=64).collect():
        by_doc[r.id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in texts:
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == encoder.encode_batch([text])[0] + bytes(4)
        assert all(r.length * 4 == len(r.ids) and r.doc_tokens == sum(p.length for p in pieces) for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) in (1, 2, 4, 8, 16, 32, 64)


def test_open_windows_stay_within_their_memory():
    # 600 ids never fit a window twice, so without the limit every document would leave a window open
    packer = window_packing.WindowPacker(1024, 0, open_bytes=100_000)
    for i in range(2_000):
        packer.add(i, np.arange(600, dtype="<u4") + i)
        assert packer.held <= 100_000 and sum(map(len, packer.open.values())) <= 40
    packer.finish()
    assert not packer.held and not any(packer.open.values())
    found, lengths = defaultdict(dict), defaultdict(int)
    for doc_id, start, ids, total, sequence, offset in packer.out:
        found[doc_id][start] = ids
        assert total == 600 and offset == lengths[sequence]
        lengths[sequence] += len(ids)
    for i in range(2_000):
        assert np.array_equal(np.concatenate([found[i][k] for k in sorted(found[i])]), np.arange(600) + i)
    assert sum(n < 1024 for n in lengths.values()) <= 10


def test_edits_take_the_next_document_over_range_borders(docs, texts):
    found = {r.id: r for r in prefix_hashes.compare_with_next(docs, parts=7).collect()}
    ordered = [(i, t or "") for i, t in sorted(texts)]
    assert len(found) == len(texts)
    for k, (i, text) in enumerate(ordered):
        half = len(text) // 2
        assert found[i].edited == text[: len(text) - half] + ordered[(k + 1) % len(ordered)][1][:half]
        assert found[i].same_prefix == len(os.path.commonprefix([text, found[i].edited]))
    assert found[1_003].fingerprint == found[1_004].fingerprint and found[1_003].near_next == 1.0


def test_spans_and_common_extensions():
    a, b = prefix_hashes.PrefixHashes("say hello world"), prefix_hashes.PrefixHashes("hello word")
    assert a.span(4, 5) == b.span(0, 5) != b.span(1, 5)
    assert a.common_extension(4, b, 0) == len("hello wor")


def test_license_phrases_and_notices(spark):
    notice = license_join.TEMPLATES["mit-permission"]
    made = [(1, f"Intro\n{notice.upper()}, subject to\nend"), (2, "the MIT\nLicense; the mit license"), (3, "CC BYE"), (4, None)]
    wrapped = "\n".join(re.findall(r"(?:\S+ ?){1,5}", notice))
    made += [(5, f"x\n\n{wrapped}\n\ny"), (6, "permission to copy this software free of charge")]
    found = {r.id: r for r in license_join.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert [[m.label for m in found[i].matches] for i in (1, 3, 4, 5, 6)] == [["mit-permission"], [], [], ["mit-permission"], []]
    assert [(p.label, p.word) for p in found[2].places] == [("mit", 1), ("mit", 4)]
    assert found[4].n_words == 0


def test_template_join_finds_what_comparing_all_sets_finds():
    rng = random.Random(9)
    vocabulary = [f"w{i}".encode() for i in range(14)]
    templates = {str(i): " ".join(w.decode() for w in rng.sample(vocabulary, rng.randint(3, 9))) for i in range(12)}
    index = license_join.TemplateIndex(templates, {w: rng.randint(0, 5) for w in vocabulary}, 0.7)
    for _ in range(500):
        block = set(rng.sample([*vocabulary, b"other", b"words"], rng.randint(0, 12)))
        shares = {label: len(block & set(license_join.words(t))) / len(set(license_join.words(t))) for label, t in templates.items()}
        assert index.match(block) == {label: s for label, s in shares.items() if s >= 0.7 - 1e-9}


def test_longest_common_lines(monkeypatch):
    def longest(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        return table[-1, -1]

    rng = random.Random(3)
    for cells in (1 << 28, 6):
        monkeypatch.setattr(page_differencing, "TRACED_CELLS", cells)
        for _ in range(150):
            a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
            found, rest = page_differencing.common_lines(a, b), iter(b)
            assert len(found) == longest(a, b) and found == sorted(set(found)) and all(a[i] in rest for i in found)


def test_page_text_without_furniture_and_shared_lines(spark):
    page = '<title>T</title><nav><a>Home</a></nav><div class="cookie-notice">OK?</div><article><h1>A &amp; {0}</h1><p>One\n two<br>{0}<p>Same</article><div id="comments"><p>No!</div>'
    plain = "<body><div>Menu</div><p>Text {0}</p><div>Imprint</div>"
    made = [(i, f"http://a.org/{i}", page.format(i)) for i in range(3)] + [(i, f"http://b.org/{i}", plain.format(i)) for i in range(3, 6)]
    made += [(6, None, None), (7, "x", ""), (8, "http://b.org/5", plain.format(5))]
    found = {r.id: r.text for r in page_differencing.extract_main_text(spark.createDataFrame(made, "page_id long, url string, html string"), ranges=1).collect()}
    assert found == {0: "A & 0\nOne two 0\nSame", 1: "A & 1\nOne two 1\nSame", 2: "A & 2\nOne two 2\nSame",
                     3: "Text 3", 4: "Text 4", 5: "Text 5", 6: "", 7: "", 8: "Text 5"}


def test_page_texts_do_not_depend_on_the_ranges(spark):
    """Made-up pages without an ``article``, with copies in a row, repeated rows, and rows without id or address."""
    page = "<div>Menu</div><p>Text {0}</p><div>Imprint</div>"
    made = [(i, f"http://{'ab'[i % 2]}.org/{i:02d}", page.format(i if i < 20 or i > 32 else "copied")) for i in range(40)]
    made += [made[3], made[3], (None, made[5][1], page.format("x")), (50, None, page.format("y")), (51, None, page.format("z"))]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    expected = sorted(html.split("p>")[1][:-2] for _, _, html in made)
    for ranges in (1, 3, 8, 45):
        found = page_differencing.extract_main_text(pages, ranges=ranges).collect()
        assert sorted(r.text for r in found) == expected, ranges
        assert {(r.id, r.url) for r in found} == {row[:2] for row in made}


def test_story_beside_a_teaser_is_kept():
    page = "<div>Menu</div><article>Teaser {0}</article><div>Story {0}</div><footer>Imprint</footer>"
    (regions, lines), (_, other) = (zip(*page_differencing.page_lines(page.format(i))) for i in (1, 2))
    assert page_differencing.main_text(regions, lines, [other]) == "Teaser 1\nStory 1"
    assert page_differencing.main_text(regions, lines, []) == "Teaser 1"


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="post-with-comments"', 'form action="/"', 'div class="sidebar"'])
def test_articles_inside_wrappers_are_kept(wrapper):
    inner = '<nav>Menu</nav><article>Story<div class="comment-list"><article>Reply</article></div></article><article class="advert">Buy</article>'
    regions, lines = zip(*page_differencing.page_lines(f"<{wrapper}>{inner}</{wrapper.split()[0]}>"))
    assert page_differencing.main_text(regions, lines, []) == "Story"


def test_whole_class_names_make_furniture():
    region = lambda name: page_differencing.page_lines(f'<div class="{name}">Text</div>')[0][0]
    assert all(region(n) == page_differencing.OTHER for n in ("has-sidebar", "post-with-comments", "no-ads", "story"))
    assert all(region(n) != page_differencing.OTHER for n in ("site-footer", "comment-list", "Cookie-Notice", "big nav"))


def test_url_rules_and_models(spark):
    made = [(i, f"https://{'casino' if i % 2 else 'garden'}{i}.{'net' if i % 2 else 'org'}/{'' if i % 2 else 'fr/'}{i}") for i in range(400)]
    made += [(1_000, "http://CASINO7.com/9?x"), (1_001, "http://garden8.com/fr/2"), (1_002, None), (1_003, "no scheme"), (1_004, "a://net#/b")]
    found = {r.id: r for r in url_language_model.judge_urls(spark.createDataFrame(made, "page_id long, url string")).collect()}
    assert (found[1].rule, found[1].verdict, found[2].rule, found[2].verdict) == ("net/", "block", "org/fr/", "allow")
    assert (found[1_000].host, found[1_000].path, found[1_000].verdict) == ("casino7.com", "/9", "block")
    assert found[1_001].rule is None and found[1_001].verdict == "allow"
    assert all((found[i].host, found[i].path, found[i].rule) == ("", "", None) for i in (1_002, 1_003))
    assert (found[1_004].host, found[1_004].path, found[1_004].rule) == ("net", "", None)


def test_url_ratios_equal_counting_by_hand(spark):
    order, rng = url_language_model.ORDER, random.Random(4)
    made = [f"http://{rng.choice(['abé', 'ba7', 'b8'])}.{rng.choice(['net', 'org', 'com'])}/fr/{rng.choice('ab日')}{rng.randrange(30)}" for _ in range(300)]
    urls = spark.createDataFrame(list(enumerate(made)), "page_id long, url string").repartition(3)
    found = url_language_model.judge_urls(urls.withColumns({"row": F.lit(1), "gram": F.lit("x")})).collect()
    stored = url_language_model.with_fold(spark.createDataFrame(found)).collect()
    text = lambda r: "\x02" * order + r.host + r.path + "\x03"
    counts = {"allow": defaultdict(int), "block": defaultdict(int)}
    for r in stored:
        if r.rule and not r.calibrates:
            t = text(r)
            for i in range(order, len(t)):
                for n in range(order + 1):
                    counts[r.verdict][t[i - n : i + 1]] += 1

    def probability(seen, gram):
        if not gram:
            return 1 / url_language_model.SYMBOLS
        after = [n for g, n in seen.items() if len(g) == len(gram) and g[:-1] == gram[:-1]]
        shorter = probability(seen, gram[1:])
        return (seen.get(gram, 0) + len(after) * shorter) / (sum(after) + len(after)) if after else shorter

    assert len(found) == 300
    for r in found[:25]:
        t = text(r)
        grams = [t[i - order : i + 1] for i in range(order, len(t))]
        by_hand = sum(np.log(probability(counts["allow"], g) / probability(counts["block"], g)) for g in grams) / len(grams)
        assert r.ratio == pytest.approx(by_hand, abs=1e-6)


def test_digits_and_letters_of_any_script_tell_urls_apart(spark):
    made = [(i, f"http://x.{'org/fr' if i % 2 else 'net'}/{'77' if i % 2 else '33'}{'日本' if i % 2 else '中国'}/{i % 50}") for i in range(400)]
    made += [(1_000, "http://x.com/77/1"), (1_001, "http://x.com/33/1"), (1_002, "http://x.com/日本/"), (1_003, "http://x.com/中国/")]
    found = {r.id: r.ratio for r in url_language_model.judge_urls(spark.createDataFrame(made, "page_id long, url string")).collect()}
    assert found[1_000] > found[1_001] and found[1_002] > found[1_003]


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeioustrn", k=rng.randint(2, 7))) for _ in range(300)]

    def text(toxic):
        words = rng.choices(plain, k=40)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["blorgy", "blorgish", "blorgest", "zwick"])
        return " ".join(words)

    learn = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, toxic int").checkpoint()
    model = toxicity_grammar.fit(learn)
    held_out = [(text(i % 2), i % 2) for i in range(200)]
    right = sum((model.score(t) >= toxicity_grammar.THRESHOLD) == bool(toxic) for t, toxic in held_out)
    assert right >= 195 and model.score(None) == model.score("") < toxicity_grammar.THRESHOLD


def test_grammar_marks_clauses():
    lexicon = toxicity_grammar.Lexicon(["idiot$"])
    patterns = lambda text: dict(lexicon.patterns(text))
    assert patterns("You are an idiot. What an idiot") == {"aimed insult": 1, "insult": 1}
    assert patterns("nobody is not an idiot") == {"negated insult": 1}
    assert patterns("she wrote idiot") == {"reported aimed insult": 1}
    assert patterns("they will kill; kill time") == {"aimed threat": 1}


def test_insults_of_three_letters_count():
    # "zwk" is a made-up insult
    model = toxicity_grammar.ToxicityModel(["zwk$"], toxicity_grammar.PATTERNS, 0.02)
    assert model.lexicon.patterns("such a zwk") == {"insult": 1}
    assert model.score("such a zwk") >= toxicity_grammar.THRESHOLD > model.score("such a zwkel")


def test_clean_texts_that_negate_report_or_rarely_use_an_insult_do_not_clear_it(spark):
    # made-up texts with the made-up insults "zwick", "blorg" and "quamp"; "table" is an ordinary word
    places = ["such", "what", "dumb", "real", "big"]
    toxic = [f"{places[i % 5]} {('zwick', 'blorg', 'quamp')[i % 3]} at the {places[i % 5]} table" for i in range(60)]
    clean = [f"plain words at the {places[i % 5]} table" for i in range(600)]
    clean += ["nobody is not a zwick", "the paper wrote about some blorg", "the quamp stands here"]
    rows = [(t, 1) for t in toxic] + [(t, 0) for t in clean]
    model = toxicity_grammar.fit(spark.createDataFrame(rows, "text string, toxic int").checkpoint())
    assert {model.lexicon.symbol(w) for w in ("zwick", "blorg", "quamp")} == {"insult"}
    assert model.lexicon.symbol("table") == "other"
    assert model.weights["negated insult"] < toxicity_grammar.THRESHOLD


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    empty = [
        repeated_text.remove_repeats(docs), fingerprint_trie.one_per_group(docs), prefix_hashes.compare_with_next(docs),
        license_join.scan_licenses(docs), window_packing.pack_documents(docs, path), forced_boundary_bpe.encode_documents(docs, path),
        page_differencing.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        url_language_model.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        embedding_groups.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [frame.count() for frame in empty] == [0] * len(empty)
    model = toxicity_grammar.fit(toxicity_grammar.labelled_sample(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert toxicity_grammar.score_texts(docs, model).count() == 0 and toxicity_grammar.drop_toxic(docs, model).count() == 0
