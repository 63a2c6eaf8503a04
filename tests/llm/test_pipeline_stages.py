"""The pipeline's stages on odd rows. All texts, names and secrets are made up for the tests."""

import base64
import glob
import os
import random
import string

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from scorewatch.llm import personal_data, quality_bands, repeated_paragraphs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the of and to in that is was he for it with as his on be at by had not are but from or have an they which one you were".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()


def prose(words, seed, n=120):
    return " ".join(random.Random(seed).choices(words, k=n))


def noise(seed, n=120):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(string.ascii_lowercase, k=dice.randrange(2, 9))) for _ in range(n))


ROWS = [(i, prose(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(250)]
ODD = [(None, prose(ENGLISH, 900), None), (None, prose(ENGLISH, 901), None), (None, prose(ENGLISH, 901), None), (7, prose(ENGLISH, 902), "en"),
       (7, prose(ENGLISH, 903), "en"), (7, prose(ENGLISH, 903), "en"), (-1, prose(GERMAN, 0), "de"), (500, None, None), (501, "", "en"),
       (502, "12 34 ...", "en"), (503, "погода была хорошая и все вышли на улицу " * 10, None), (504, "short", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in ROWS + ODD], SCHEMA).repartition(3).checkpoint()


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_language_stage(spark, docs):
    everything = ids(docs)
    gone = [500, 501, 502]
    assert ids(pipeline.known_language(spark, docs, "")) == [i for i in everything if i not in [*gone, 503]]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(pipeline.known_language(spark, unlabelled, "")) == [i for i in everything if i not in gone]


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, docs):
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({t for _, t, _ in ROWS + ODD})
    assert ids(kept.where(F.col("text") == prose(GERMAN, 0))) == [-1]
    assert ids(kept).count(None) == 2 and ids(kept).count(7) == 3


def test_all_stages(spark, docs, tmp_path):
    os.mkdir(tmp_path / "some")
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path / "some"))
    assert {i for i in range(1, 250)} - {7} <= {r.doc_id for r in packed.collect()}
    docs.where("doc_id > 999").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_long_secrets_and_accounts_before_capitals():
    secret = "Ab3_" * 300
    assert personal_data.redact(f"token = '{secret}' ok") == "token = '<SECRET>' ok"
    for after in (" BIC: X", " BIC", ", then", " ABCD EFGH 12"):
        assert personal_data.redact("IBAN AT61 1904 3002 3457 3201" + after) == "IBAN <IBAN>" + after
    assert personal_data.redact("IBAN AT62 1904 3002 3457 BIC") == "IBAN AT62 1904 3002 3457 BIC"


@pytest.mark.parametrize("size", [4_200, 9_000, 40_000])
def test_noise_fails_the_lower_compression_limits(size):
    compressor = zstandard.ZstdCompressor(level=3)
    encoded = base64.encodebytes(random.Random(size).randbytes(size * 3 // 4))
    for text in (encoded, noise(size, size // 5).encode()):
        assert not quality_bands.compression_verdict(np.frombuffer(text, np.uint8), compressor)[1]


def test_a_text_of_very_many_repeated_lines(spark):
    line = prose(ENGLISH, 5, 25)
    rows = [(1, line), (2, "\n".join([line] * 100_000) + "\nlast")]
    got = {r.doc_id: r for r in repeated_paragraphs.without_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == line and got[2].text == "last" and got[2].n_removed == 100_000


def test_tables_between_the_steps_are_removed(spark, docs):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(glob.glob(f"{folder}/scorewatch/corpus/*/*"))
    kept = pipeline.new_paragraphs(spark, pipeline.one_of_each_group(spark, docs, ""), "")
    left = set(glob.glob(f"{folder}/scorewatch/corpus/*/*")) - before
    assert sorted(map(os.path.basename, left)) == ["groups", "lines_cut", "rows", "stretches", "strings"]
    assert kept.count() > 200
