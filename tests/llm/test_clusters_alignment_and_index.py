"""K-means, tokenizer alignment and exact duplicates against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterstar.llm import orchard_clustering, text_index, token_alignment

ODD_TEXTS = [None, "", " ", "  ", "a ", " a", "\t\n", "a  b\n c", "x" * 3_000, "<s>▁</s>", "<|endoftext|> a", "é 　x\xa0y", "👍🏽", "\x1c \x1c", "日本 語", "a▁b"]


def brute_force_clusters(rows, clusters, rounds):
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows if v and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    seeds = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:clusters]
    centroids = [v for _, v in seeds]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return Counter((i, *reversed(nearest(v))) for i, v in kept), centroids


def test_clusters_equal_measuring_every_distance(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.25, 1.5]) + rng.choice([0, 0.01]) for _ in range(3)]) for i in range(300)]
    rows += rows[:5] + [(900, None), (901, [1.0]), (902, [1.0, None, 2.0]), (903, [float("nan")] * 3), (904, [float("inf"), 0.0, 0.0]), (905, []), (None, [0.5] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"id": F.lit("x"), "vec": F.lit(1)}).repartition(5)
    found, centroids = orchard_clustering.cluster_vectors(frame, clusters=12, components=3)
    expected, means = brute_force_clusters(rows, 12, 5)
    assert centroids.tolist() == means
    assert Counter((r.id, r.cluster, r.distance) for r in found.collect()) == expected
    summed = orchard_clustering.with_inertia(found, centroids).collect()
    assert {r.inertia for r in summed} == {sum(n * k[2] for k, n in expected.items())}
    for r in summed:
        assert r.cluster_inertia == sum(n * k[2] for k, n in expected.items() if k[1] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()


def test_huge_components_and_few_vectors(spark):
    rows = [(1, [1e300, -1e300]), (2, [0.0, 0.0])]
    found, centroids = orchard_clustering.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=2)
    assert len(centroids) == 2 and sorted((r.id, r.distance) for r in found.collect()) == [(1, 0), (2, 0)]
    empty, centroids = orchard_clustering.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert orchard_clustering.with_inertia(empty, centroids).count() == 0


def test_search_stops_only_beyond_twice_the_distance():
    # the vector lies midway between both centroids: the smaller number must win from either start
    search = orchard_clustering.OrchardSearch(np.array([[0, 9], [0, -9], [90, 90]]))
    assert [x.tolist() for x in search.nearest(np.array([[0, 0], [0, -1], [89, 90]]))] == [[0, 1, 2], [81, 64, 1]]


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_texts():
    rng = random.Random(3)
    parts = ["the ", "unbelievable", " ", "  ", "\n", "é", "Straße", "12345", "...", "日本", "x", " tokenizers", "　", "'s", "\x1c"]
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(250)]


def whole_tokens(vocabularies, texts):
    """Token ids and spellings of whole texts by the libraries themselves; none where they do not spell the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    from shelterstar.llm.forced_boundary_bpe import byte_alphabet

    first, second = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    first.encode_special_tokens = True
    alphabet = byte_alphabet()
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        names = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes.fromhex(n[3:5]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode()) for i, n in names]
        same = text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
        yield (a, b) if same else ([], [])


def test_alignment_equals_comparing_all_tokens(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 300)
    texts, expected, held = made_texts(), {}, Counter()
    for number, sides in enumerate(whole_tokens(vocabularies, texts)):
        spans = []
        for side in sides:
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, e - len(t), e) for (i, t), e in zip(side, ends)])
        links = [(a[0], b[0]) for a in spans[0] for b in spans[1] if a[1] < b[2] and b[1] < a[2]]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        expected[number] = (len(spans[0]), len(spans[1]), ";".join(groups), links)
        held.update(set(links))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"batch": F.lit("x"), "pairs": F.lit(1)}).repartition(3)
    found = {r.id: r for r in token_alignment.align_documents(frame, *vocabularies).collect()}
    assert len(found) == len(texts) and sum(bool(e[0]) for e in expected.values()) > 200
    for number, (n_a, n_b, groups, links) in expected.items():
        r = found[number]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[number]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links))


def test_galloping_finds_what_a_full_search_finds():
    rng = np.random.default_rng(1)
    for _ in range(200):
        long = np.unique(rng.integers(1, 400, rng.integers(1, 90)))
        short = np.unique(np.r_[rng.integers(1, long[-1] + 1, rng.integers(0, 20)), long[-1]])
        assert token_alignment.gallop(short, long).tolist() == np.searchsorted(long, short).tolist()


def grouped(rows):
    texts, groups = {}, defaultdict(list)
    for i, text in rows:
        texts[i] = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[texts[i]].append(i)
    return {i: (min(groups[t]), len(groups[t])) for i, t in texts.items()}


@pytest.mark.parametrize("collide", [False, True])
def test_equal_texts_equal_comparing_all_texts(spark, monkeypatch, collide):
    """Small buckets, so that the directory grows and busy slots get pages; with ``collide`` texts share five keys."""
    monkeypatch.setattr(text_index, "BUCKET_BYTES", 200)
    monkeypatch.setattr(text_index, "ROWS", 8)
    rng = random.Random(4)
    texts = ODD_TEXTS + rng.choices(["a b", "a  b", "a\tb\n", "a\xa0b", "c" * 90, " c", "c "], k=200) + [f"text {rng.randint(0, 80)}" for _ in range(200)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "key": F.lit(1), "entry": F.lit(2)}).repartition(6)
    key = F.pmod(F.xxhash64("text"), F.lit(5)) if collide else None
    found = text_index.equal_texts(frame, key=key, carry={"text": F.col("text")}).collect()
    assert {r.id: (r.keep_id, r.group_size) for r in found} == grouped(rows) and len(found) == len(rows)
    assert {r.id: r.text for r in found}[rows[7][0]] == "a b c"


def test_rows_without_ids_and_empty_tables(spark, vocabularies):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b")]
    found = text_index.equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in found) == {(None, 5, 3): 1, (5, 5, 3): 2, (None, None, 2): 2}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert text_index.equal_texts(empty).count() == 0 and token_alignment.align_documents(empty, *vocabularies).count() == 0


def test_directory_doubles_for_full_buckets_only():
    n_bytes = np.array([1, 1, 1, 1, 9, 0, 50, 0])
    directory = text_index.Directory(n_bytes, n_bytes, capacity=10)
    assert directory.depth == 3 and directory.bucket.tolist() == [0, 0, 0, 0, 1, 1, 2, 3]
    assert directory.pages.tolist() == [1, 1, 1, 1, 1, 1, 8, 1]
    assert text_index.Directory(np.ones(8), np.ones(8), capacity=10).depth == 0
