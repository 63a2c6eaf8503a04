"""Personal data in texts: patterns propose spans, checksums confirm them, context decides.

Four kinds are reported whenever their pattern and check hold: e-mail addresses, IPv4
addresses, payment card numbers (Luhn) and international phone numbers. Others need a
score: a confirmed checksum or a telling form gives a base value, and words near the span
raise it. These are bank accounts (IBAN, mod-97), social security numbers and secrets
such as tokens and passwords. Card numbers that stand next to other digits are told apart
from them as a kind of their own. Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.corpus import documents, texts_of

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
#: A card number that other digits stand next to, as one run or in groups of four.
WHOLE_CARD = re.compile(r"(?<![0-9])(?=((?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])))")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: kind, pattern (group 1 is the span), words that speak for it, score without such a word
SCORED = (
    ("iban", re.compile(r"(?<![A-Za-z0-9])([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"),
     re.compile(r"iban|account|konto|compte|cuenta|bank", re.I), 0.9),
    ("ssn", re.compile(r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"),
     re.compile(r"ssn|social|security|tax", re.I), 0.4),
    ("secret", re.compile(r"""[=:]\s?["']?([A-Za-z0-9+/_-]{16,}+)"""),
     re.compile(r"token|secret|passw|api.?key|credential|auth", re.I), 0.2),
)
SHORTEST_ACCOUNT = 15
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.4
LOWEST_SCORE = 0.5


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account(text: str) -> str:
    """The longest start of a proposed account number, in whole groups, whose check digits are right; else empty.

    The pattern takes in a short word in capitals that follows the number, such as the one for a bank code."""
    while text and not mod97(text):
        text = text.rpartition(" ")[0]
    return text if len(text.replace(" ", "")) >= SHORTEST_ACCOUNT else ""


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long words cost one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def spans(text: str) -> list[tuple[str, int, int]]:
    """All personal data of a text: the four plain kinds in order, then the others."""
    found = [("email", *s) for s in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    joined = []
    for m in CARD.finditer(text):
        if m.end() - m.start() < 16:
            continue
        if 16 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
        else:
            joined += [("joined_card", *n.span(1)) for n in WHOLE_CARD.finditer(text, *m.span())
                       if luhn(NOT_DIGIT.sub("", n[1]))]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    found += joined
    for kind, pattern, words, score in SCORED:
        for m in pattern.finditer(text):
            near = text[max(0, m.start() - CONTEXT_CHARS):m.end() + CONTEXT_CHARS]
            size = len(account(m[1]) if kind == "iban" else m[1])
            if size and score + CONTEXT_WEIGHT * bool(words.search(near)) >= LOWEST_SCORE:
                found.append((kind, m.start(1), m.start(1) + size))
    return found


def redact(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, end = [], 0
    for kind, a, b in sorted(spans(text), key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"<{kind.upper()}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document.

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (digest of the spans of these kinds) and ``spans``, all spans as
    comma-joined ``kind:start:end``. A null or empty text has no spans; other columns are
    ignored; repeated rows are reported each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(t) for t in batch["text"].to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in f) for f in found], pa.int64()) for kind in KINDS]
            told = [[f"{k}:{a}:{b}" for k, a, b in f] for f in found]
            base = [",".join(s for s in t if s.split(":")[0] in KINDS) for t in told]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array([",".join(t) for t in told], pa.string())],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return texts_of(docs).mapInArrow(rows, f"doc_id long, {counts}, base_sha256 string, spans string")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; all other columns stay."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redact, na_action="ignore")
    return docs.withColumn("text", clean("text"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document of the corpus."""
    return find_personal_data(documents(spark, folder))
