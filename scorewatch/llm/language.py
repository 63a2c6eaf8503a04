"""Language identification by cross-parsing entropy.

A suffix automaton of some labelled text per language holds all its substrings. A text is
parsed into the longest pieces that the automaton knows; the language that needs the fewest
phrases, weighed by the bits that point into its labelled text, wins (Ziv and Merhav, 1993).
Words are parsed one by one with their bounding spaces, so repeated words are parsed once.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorewatch.llm.corpus import resident

UNKNOWN = "und"
#: The labelled sample: about this many documents per language, a stretch of this many characters from
#: anywhere in each, and this many characters in all.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARS = 1_000
LANGUAGE_CHARS = 40_000
KEPT_WORDS = 300_000
#: A text of at least this many letters is foreign to all learned languages if it needs this many times the
#: phrases a letter that other labelled text of the winning language does.
TELLING_LETTERS = 200
FOREIGN = 1.8
LETTERS = re.compile(r"[^\W\d_]+")


def automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the suffix automaton of ``text``; state 0 is the start."""
    steps: list[dict[str, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for sign in text:
        new = len(steps)
        steps.append({}), links.append(0), lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and sign not in steps[at]:
            steps[at][sign] = new
            at = links[at]
        if at >= 0:
            to = steps[at][sign]
            if lengths[to] == lengths[at] + 1:
                links[new] = to
            else:
                copy = len(steps)
                steps.append(dict(steps[to])), links.append(links[to]), lengths.append(lengths[at] + 1)
                while at >= 0 and steps[at].get(sign) == to:
                    steps[at][sign] = copy
                    at = links[at]
                links[to] = links[new] = copy
        last = new
    return steps


def phrases(word: str, steps: list[dict[str, int]]) -> int:
    """How many longest matches a word takes; an unknown sign is a phrase of its own."""
    count, at, n = 0, 0, len(word)
    while at < n:
        state, begun = steps[0], at
        while at < n and (to := state.get(word[at])) is not None:
            state = steps[to]
            at += 1
        at += at == begun
        count += 1
    return count


class PhraseCounts(dict):
    """Phrases of each word in every language, packed into one integer of 40 bits a language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        super().__init__()
        self.languages = [name for name, _ in samples]
        self.bits = [math.log2(len(text) + 1) for _, text in samples]
        self.steps = [automaton(text) for _, text in samples]

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        made = 0
        if any(map(str.isalpha, word)):
            plain = f" {word.lower()} "
            made = sum(phrases(plain, steps) << 40 * i for i, steps in enumerate(self.steps))
        if len(word) <= 64:
            self[word] = made
        return made

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and by what share its code is shorter than the next best."""
        total = sum(map(self.__getitem__, text.split())) if text and self.steps else 0
        if not total:
            return UNKNOWN, 0.0
        costs = sorted(((total >> 40 * i & (1 << 40) - 1) * b, name) for i, (b, name) in enumerate(zip(self.bits, self.languages)))
        return costs[0][1], 1 - costs[0][0] / costs[1][0] if len(costs) > 1 else 1.0


    def rate(self, words: list[str], language: str) -> float:
        """Phrases per letter that some words need in a language."""
        phrases = sum(map(self.__getitem__, words)) >> 40 * self.languages.index(language) & (1 << 40) - 1
        return phrases / max(1, sum(map(len, words)))

    def usual_rates(self, samples: dict[str, str]) -> dict[str, float]:
        """Phrases per letter in each language of labelled text that the automata have not seen."""
        return {name: self.rate(LETTERS.findall(samples[name]), name) for name in self.languages if name in samples}

    def fits(self, text: str | None, usual: dict[str, float]) -> bool:
        """Whether a text is written in one of the languages, as far as its length can tell.

        Much punctuation costs phrases too and can mislead the prediction, so a text that seems foreign gets a
        second look at its letters alone, in every language."""
        language, _ = self.predict(text)
        if language == UNKNOWN:
            return False
        if self.rate(text.split(), language) <= FOREIGN * usual.get(language, math.inf):
            return True
        words = LETTERS.findall(text)
        return sum(map(len, words)) < TELLING_LETTERS or any(
            self.rate(words, name) <= FOREIGN * usual.get(name, math.inf) for name in self.languages)


def phrase_counts(samples: tuple[tuple[str, str], ...]) -> PhraseCounts:
    return resident(samples, lambda: PhraseCounts(samples))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from the labelled ones, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_samples(docs: DataFrame, skipped: int = 0) -> tuple[tuple[str, str], ...]:
    """A bounded sample of labelled text per language, spread over all documents by hash.

    Only documents that are not held out and have a language and a letter are used. Samples that skip
    different multiples of ``SAMPLE_DOCUMENTS`` share no document, if there are enough."""
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count()
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    somewhere = F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(1)), room).cast("int") + 1, F.lit(SAMPLE_CHARS))
    chosen = (labelled.join(F.broadcast(counts), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.col("count")).between(skipped, skipped + SAMPLE_DOCUMENTS - 1))
              .select("lang", F.xxhash64("doc_id").alias("place"), somewhere.alias("text")))
    texts: dict[str, str] = {}
    for row in sorted(chosen.collect()):
        if len(texts.get(row.lang, "")) < LANGUAGE_CHARS:
            texts[row.lang] = texts.get(row.lang, " ") + " ".join(row.text.lower().split()) + " "
    return tuple(sorted(texts.items()))


def with_language(docs: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, learning from their own labels.

    A null text, one without a letter, and every text if nothing is labelled are ``und`` with
    score 0. Ties go to the language first in the alphabet."""
    samples = labelled_samples(docs)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd
        counts = phrase_counts(samples)
        return pd.DataFrame([counts.predict(t) for t in texts], columns=["lang_pred", "score"])

    told = docs.withColumn("_told", predict(F.col("text")))
    return told.withColumns({"lang_pred": F.col("_told.lang_pred"), "score": F.col("_told.score")}).drop("_told")


def in_learned_language(docs: DataFrame) -> DataFrame:
    """The documents whose text fits one of the languages that they are labelled with.

    Texts without a letter go. So do texts of at least 200 letters that take 1.8 times as many phrases a letter
    as other labelled text of the language that suits them best: they are written in none of these languages, or are
    no language at all. If nothing is labelled, all texts with a letter stay."""
    samples = labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    usual = PhraseCounts(samples).usual_rates(dict(labelled_samples(docs, SAMPLE_DOCUMENTS)))

    @F.pandas_udf("boolean")
    def fits(texts):
        counts = phrase_counts(samples)
        return texts.map(lambda text: counts.fits(text, usual))

    return docs.where(fits("text"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
