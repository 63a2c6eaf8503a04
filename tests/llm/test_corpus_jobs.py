"""Corpus jobs against plain restatements of their rules, on small texts made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorewatch.llm import (components, edit_fingerprints, exact_sets, language, near_duplicates, packing, personal_data, piece_lattice,
                            quality_bands, repeated_bytes, repeated_paragraphs, token_counts)

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "se", "ti") for c in ("n", "s", "x", "lo")]


def prose(start: int, n: int = 40, step: int = 7) -> str:
    return " ".join(WORDS[(start + i * step + i * i) % len(WORDS)] for i in range(n))


LONG = prose(3, 60)
ODD = [None, "", " \n\t ", "word", "Ünï ©ödé 漢字 😀 é", "a" * 3000, "ab " * 2000, LONG, LONG, LONG + " one more end",
       prose(11) + "\n" + LONG + "\n" + prose(29), LONG.upper(), "x\n\nx\nx", "Über die Brücke, mit <|endoftext|> it's 12345!!"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and columns whose names clash with those of results."""
    rows = [(i * 3, t, "en" if i % 2 else None, 1, "k", 0) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, key string, block int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def result(df):
    return {r.doc_id: r for r in df.collect()}


def test_personal_data_follows_its_patterns(spark, docs):
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    text = ("x a.b@c.d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 +1 (212) 555-0100 4111 1111 1111 1111, 17 4111111111111111 18; 4111111111111112 "
            "IBAN GB82 WEST 1234 5698 7654 32, token = \"abcdefghij0123456789\" " + "9" * 5000 + ".1.1.1")
    found = personal_data.spans(text)
    assert [text[a:b] for k, a, b in found if k == "email"] == ["a.b@c.d"]
    assert [text[a:b] for k, a, b in found if k == "ip"] == ["1.2.3.4", "5.6.7.8"]
    assert [k for k, _, _ in found if k not in personal_data.KINDS] == ["joined_card", "joined_card", "iban", "secret"]
    assert "555-0100 <JOINED_CARD>, 17 <JOINED_CARD> 18; 4111111111111112" in personal_data.redact(text)
    assert len(result(personal_data.find_personal_data(docs))) == len(ODD)


def test_strings_are_dealt_in_portions_of_a_bounded_size(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "ENTRIES_AT_ONCE", 100)
    noise = random.Random(3)
    texts = ["".join(noise.choices("abcdefgh ", k=300)) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": texts})
    sizes, docs = [], set()
    for ids, entries in repeated_bytes.portions(iter([batch]), repeated_bytes.byte_codes, repeated_bytes.anchors):
        sizes.append(len(entries[0]))
        docs |= set(ids.tolist())
    assert len(sizes) > 10 and max(sizes) < 200 and docs == set(range(200))


def test_repeated_bytes_equal_a_direct_search(docs):
    got, seen = result(repeated_bytes.remove_repeated_bytes(docs)), set()
    for doc, text in sorted(texts(docs).items()):
        data = text.encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen.update(strings)
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        assert tuple(got[doc])[1:] == (len(data), len(gone), runs, hashlib.sha256(kept).hexdigest())


def test_packed_pieces_restore_every_document(docs):
    path = token_counts.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs).collect()
    places = {}
    for doc, text in texts(docs).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        for p in own:
            assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[p.start:p.start + p.length]))
            places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= packing.SEQUENCE


def test_token_counts_equal_the_tokenizer(docs, monkeypatch):
    tokenizer = Tokenizer.from_file(token_counts.tokenizer_path())
    got = result(token_counts.count_tokens(docs))
    for doc, text in texts(docs).items():
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (got[doc].n_bytes, got[doc].n_tokens) == (len(text.encode()), want)

    pick = random.Random(5)
    signs = ["ainthe", "'strevmdl!a ", "ainst  \n'.,1éÀß×漢<|\x01\x1c\t\u0301 Σİ", "aAbB'12. "]
    made = ["".join(pick.choices(pick.choice(signs), k=pick.choice([0, 1, 3, 8, 60]))) for _ in range(3000)]
    made += ["a" * 20_000, "xy" * 5000, "<|endoftext|>x <|ENDOFTEXT|>"]
    want = [len(e.ids) for e in tokenizer.encode_batch(made, add_special_tokens=False)]
    counter = token_counts.Counter(token_counts.tokenizer_path(), most=100)
    for chunk in (1, 7, 512):  # also chunks without white space, and a transducer that starts afresh
        monkeypatch.setattr(token_counts, "CHUNK", chunk)
        assert counter.counts(made)[1].tolist() == want


def test_the_transducer_refuses_tokenizers_that_split_in_other_ways():
    with pytest.raises(ValueError, match="does not split"):
        token_counts.Counter(token_counts.tokenizer_path("byte_bpe_50k.json"))


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=token_counts.tokenizer_path(piece_lattice.PIECES))
    for doc, row in result(piece_lattice.encode_pieces(docs)).items():
        text = texts(docs)[doc]
        assert row.piece_ids == model.encode(text) and row.restored


def similar(one, other):
    return one and other and 100 * len(one & other) >= 75 * len(one | other)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {d: shingles(t) for d, t in texts(docs).items()}
    group = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if similar(sets[a], sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    for doc, row in result(near_duplicates.near_duplicate_groups(docs)).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[doc]), group[doc], group[doc] == doc)


@pytest.mark.parametrize("last_block", [150, 100_000])
def test_large_clusters_and_buckets_are_cut_without_losing_a_link(spark, monkeypatch, last_block):
    monkeypatch.setattr(exact_sets, "FIRST_BLOCK", 100)
    monkeypatch.setattr(exact_sets, "LAST_BLOCK", last_block)
    monkeypatch.setattr(exact_sets, "PIVOTS", 2)
    monkeypatch.setattr(near_duplicates, "COMPARED_BUCKET", 3)
    # Chains of texts in which each has a few words of its own, so that only neighbours are linked.
    made = [[f"{chain}{i}" for i in range(at, at + 40)] for chain, n in (("a", 30), ("b", 12), ("c", 1)) for at in range(0, 3 * n, 3)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in made]
    root = list(range(len(made)))
    for i, j in itertools.combinations(range(len(made)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert len(set(root)) == 3

    one_cluster = [(0, i, len(s), " ".join(w)) for i, (s, w) in enumerate(zip(sets, made))]
    members = spark.createDataFrame(one_cluster, "cluster long, id long, size long, text string")
    found = {r.node: r.root for r in exact_sets.exact_components(members, 75).collect()}
    assert [found.get(i, i) for i in range(len(made))] == root

    groups = result(near_duplicates.near_duplicate_groups(members.withColumnRenamed("id", "doc_id")))
    assert [groups[i].component_id for i in range(len(made))] == root


def test_repeated_paragraphs_go_and_first_ones_stay(spark, docs):
    got = result(repeated_paragraphs.without_repeated_paragraphs(docs))
    assert got[21].text == LONG and got[24].text == "" and got[24].sources == [21]
    assert got[30].text == prose(11) + "\n" + prose(29)
    assert got[0].text is None and got[0].key == "k"


def test_repeated_passages_go_wherever_lines_break(spark):
    many = [f"word{i * i % 997}x{i}" for i in range(400)]
    passage, own = many[:60], [many[100 + 30 * k:130 + 30 * k] for k in range(8)]
    short = "\n".join(" ".join(passage[i:i + 10]) for i in range(0, 60, 10))
    made = [" ".join(own[0] + own[1] + passage + own[2]), " ".join(own[3] + own[4] + passage + own[5]),
            " ".join(own[6][:9]) + "\n" + short + "\n" + " ".join(own[7][:9]), " ".join(passage[:49] + own[6]), None]
    rows = [(i, t) for i, t in enumerate(made)] + [(None, made[0])]
    got = result(repeated_paragraphs.without_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].text for i in (0, 3, 4, None)] == [made[0], made[3], None, made[0]]
    assert got[1].text == " ".join(own[3] + own[4] + own[5]) and got[1].n_passages == 1
    assert got[2].text == " ".join(own[6][:9]) + "\n" + " ".join(own[7][:9])


def test_quality_statistics(docs):
    got = result(quality_bands.judge_quality(docs))
    for doc, text in texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert tuple(got[doc])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(repeated))
    assert got[21].kept and not got[18].kept and not got[0].kept


def test_language_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    told = language.languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert told.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_language_of_odd_texts(docs):
    got = result(language.with_language(docs))
    assert got[0].lang_pred == got[3].lang_pred == "und" and got[21].lang_pred == "en" and got[21].score == 1


def test_fingerprints_of_edited_texts(docs):
    got, rows = result(edit_fingerprints.fingerprint_documents(docs)), sorted(texts(docs).items())
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert got[doc].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and got[doc].n_chars == len(text)
    assert got[21].fingerprint == got[24].fingerprint and got[21].near_next == 1 and got[27].near_next < 0.5


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("job", [
    personal_data.find_personal_data, repeated_bytes.remove_repeated_bytes, packing.pack_documents, token_counts.count_tokens,
    piece_lattice.encode_pieces, near_duplicates.near_duplicate_groups, repeated_paragraphs.without_repeated_paragraphs,
    quality_bands.judge_quality, language.with_language, edit_fingerprints.fingerprint_documents])
def test_an_empty_table_gives_no_rows(nothing, job):
    assert job(nothing).count() == 0
