"""Lexical search, importance resampling and fingerprint links against plain restatements of their rules.

All texts are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scorewatch.llm import ball_search, fingerprint_links, importance, substring_hashes, terms

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pe") for b in ("ra", "se", "ti", "ön", "x7")]
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


TEXTS = [None, "", " \n\t ", "word", "Two WORDS", "Ünï ©ödé 漢字 😀 é", "a" * 3000, "ab " * 2000, "x-y_z\x00q\x7fr@s", "?!",
         *[prose(i, 30 + 7 * i) for i in range(25)], prose(3, 51), prose(3, 51), prose(3, 51).upper(), prose(99, 60_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, one very long text, a repeated row, and columns that clash with those of results."""
    rows = [(3 * i, t, 1, "k", 0) for i, t in enumerate(TEXTS)] + [(3 * 12, TEXTS[12], 1, "k", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, rank string, n int").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, prose(3, 20)), (1, prose(3, 20)), (2, "WORD word zz"), (2, "two"), (3, None), (4, "absent"), (5, prose(8, 40)), (None, "ab x")]
    return spark.createDataFrame([(*r, "k") for r in rows], "item_id long, text string, term string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_substring_hashes_equal_the_libraries():
    dice = random.Random(5)
    data = dice.randbytes(3000) + bytes(substring_hashes.PADDING)
    sizes = np.array([*range(70), *(dice.randrange(300) for _ in range(500))])
    starts = np.array([dice.randrange(3001 - n) for n in sizes])
    parts = [data[a:a + n] for a, n in zip(starts, sizes)]
    assert substring_hashes.hashes(data, starts, sizes, 42).tolist() == [xxhash.xxh64_intdigest(p, 42) for p in parts]
    assert substring_hashes.checksums(data, starts, sizes).tolist() == [zlib.crc32(p) for p in parts]


def ranked(documents, items):
    """The ranking rule with plain dictionaries."""
    counts = [(doc, Counter(re.findall(TERM, lower(text)))) for doc, text in documents]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, query in items.items():
        scores = []
        for doc, c in counts:
            length = 25 + 75 * c.total() * n_docs // n_terms
            scores.append((-sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, r in query.items()), doc))
        out += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:10])]
    return out


@pytest.mark.parametrize("block, tree", [(20_000, 2_000_000), (10, 40)])
def test_lexical_search_equals_scoring_everything(docs, items, monkeypatch, block, tree):
    monkeypatch.setattr(ball_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ball_search, "TREE_POSTINGS", tree)
    queries = {}
    for item, text in {(r.item_id, r.text) for r in items.collect()}:
        queries.setdefault(item, Counter()).update(re.findall(TERM, lower(text)))
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], queries)
    got = [tuple(r) for r in ball_search.best_documents(docs, items).collect()]
    order = dict(key=lambda r: (r[0] is None, r))
    assert sorted(got, **order) == sorted(want, **order) and len(got) == 24


def test_search_leaves_out_subtrees_that_cannot_reach_the_best():
    dice = np.random.default_rng(1)
    dense = np.zeros((400, 40), np.int64)
    dense[:200, :20], dense[200:, 20:] = dice.integers(1, 9, (200, 20)), 1000 + dice.integers(1, 9, (200, 20))
    rows, columns = np.nonzero(dense)
    vectors = ball_search.Postings(np.searchsorted(rows, np.arange(401)), columns, dense[rows, columns])
    tree = ball_search.BallTree(vectors._replace(values=vectors.values.astype(float)), 40)
    leaves = [None if leaf is None else vectors.take(leaf) for leaf in tree.leaves]
    best = ball_search.Best(10)
    scored = ball_search.search(tree, leaves, np.arange(400), ball_search.Query(0, np.array([3, 25]), np.array([1, 2])), best)
    exact = dense[:, 3] + 2 * dense[:, 25]
    assert scored <= 200 and list(zip(-best.scores, best.ids)) == sorted(zip(-exact, range(400)))[:10]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("batch_words, chunk_bytes", [(1 << 15, 1 << 20), (50, 60), (1, 1)])
def test_ngram_tables_hold_every_feature_once(monkeypatch, batch_words, chunk_bytes):
    monkeypatch.setattr(importance, "BATCH_WORDS", batch_words)
    monkeypatch.setattr(terms, "CHUNK_BYTES", chunk_bytes)
    texts = [t or "" for t in TEXTS[:25]]
    got = Counter()
    for table in importance.tables(np.frombuffer(t.encode(), np.uint8) for t in texts):
        assert table.counts.sum() == len(table.slots) == len(table.owners)
        got.update(zip(table.owners.tolist(), table.buckets[table.slots].tolist()))
    assert got == Counter((i, zlib.crc32(f.encode()) % 10000) for i, t in enumerate(texts) for f in features(t)[1])


def test_importance_resampling_equals_its_rule(docs, items):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus = Counter(bucket(f) for _, _, fs in rows for f in fs)
    target = Counter(bucket(f) for r in items.collect() for f in features(r.text)[1])
    s, t = corpus.total() + 10000, target.total() + 10000
    want = []
    for doc, words, fs in rows:
        gains = [math.floor(1000 * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t))) for b in map(bucket, fs)]
        weight = sum(gains) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        want.append((doc, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    able = sorted((-w[3], w[0], i) for i, w in enumerate(want) if w[4])
    rank = {i: k + 1 for k, (_, _, i) in enumerate(able[:len(able) // 4])}
    want = [(*w[:4], rank.get(i)) for i, w in enumerate(want)]
    got = [tuple(r) for r in importance.resample(docs, items).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(rank) == 7


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    n = min(3, len(words))
    found = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def groups(prints):
    """The smallest id that links lead to, for pairs of id and fingerprint."""
    root = {i: i for i, _ in prints}
    for (i, a), (j, b) in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 2:
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_fingerprints_and_their_groups_equal_all_pairs(docs):
    prints = {r.doc_id: simhash(r.text) for r in docs.collect()}
    root = groups(sorted(prints.items()))
    got = fingerprint_links.fingerprint_groups(docs).collect()
    assert sorted(tuple(r) for r in got) == sorted((d, f"{prints[d]:016x}", root[d]) for d in [*prints, 36])
    assert root[3] == 0 and root[3 * 36] == 3 * 13


def test_links_of_one_bucket_equal_all_pairs():
    dice = random.Random(2)
    made = [dice.getrandbits(64) for _ in range(40)]
    for _ in range(400):  # chains in which each fingerprint has up to three bits of another one changed
        made.append(dice.choice(made) ^ sum(1 << b for b in dice.sample(range(64), dice.randrange(1, 4))))
    made = sorted(set(made))
    up = fingerprint_links.joined(np.array(made, np.uint64), np.full(len(made), len(made)))
    found = []
    for i in range(len(made)):
        while up[i] != i:
            i = up[i]
        found.append(i)
    want = groups(list(enumerate(made)))
    assert found == [want[i] for i in range(len(made))] and len(set(found)) > 40


def test_rows_without_ids(spark):
    rows = [(None, prose(3, 51)), (None, prose(3, 51)), (7, prose(3, 51)), (None, prose(4, 44))]
    some = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(1, prose(3, 9))], "item_id long, text string")
    assert sorted(r.component_id or 0 for r in fingerprint_links.fingerprint_groups(some).collect()) == [0, 7, 7, 7]
    assert [r.doc_id for r in ball_search.best_documents(some, target).orderBy("rank").collect()][:3] == [7, None, None]
    assert importance.resample(some, target).where("rank is not null").count() == 1


def test_empty_tables(docs, items):
    no_docs, no_items = docs.where("doc_id < 0"), items.where(F.lit(False))
    assert fingerprint_links.fingerprint_groups(no_docs).count() == 0
    assert ball_search.best_documents(no_docs, items).count() == ball_search.best_documents(docs, no_items).count() == 0
    assert importance.resample(no_docs, items).count() == 0 and importance.resample(docs, no_items).count() == len(TEXTS) + 1
