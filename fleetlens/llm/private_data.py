"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Four kinds are always reported where pattern and check agree: email, ip, card
(Luhn) and phone.  Two more need further evidence: iban must pass the mod-97
check, and a plain account number counts only next to a word that announces
one.  All patterns take time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import corpus_table

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "account"]
REPORTED = 0.5
CONTEXT_CHARS = 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")

#: Letters and digits of an IBAN by country code, also of countries that use IBANs without being in the registry.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Words that announce each kind, in English, German, French and Spanish.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|kontakt|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse|servidor|serveur)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|telefon|telefono|portable)\b", re.I),
    "iban": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.I),
    "account": re.compile(r"\b(?:account|konto|kontonummer|compte|cuenta)\b", re.I),
}

#: Score by kind before context words count.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "account": 0.2}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether the number, its first four signs moved to the end and letters read as 10 to 35, leaves 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the length that their country prescribes; the pattern may also take in what follows or precedes a number."""
    m = IBAN.search(text)
    while m:
        signs = [i for i in range(*m.span()) if text[i] != " "]
        length = IBAN_LENGTHS.get(m[0][:2], 0)
        end = signs[length - 1] + 1 if 0 < length <= len(signs) else 0
        if end and (end == m.end() or text[end] == " ") and mod_97(text[m.start():end].replace(" ", "")):
            yield m.start(), end
        else:
            end = m.start() + 1
        m = IBAN.search(text, end)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and checksum or number range agree."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
        elif 8 <= len(digits) <= 12 and digits == m[0]:
            yield "account", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end


def private_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start and kind, in code points; none for an empty text or NULL.

    A context word within 40 characters raises the score by 0.4 (at most to 1).
    Kinds that always count keep their span whatever the score.
    """
    found = []
    for kind, start, end in _proposed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, PRIOR[kind] + 0.4 * bool(CONTEXT[kind].search(near)))
        if kind in BASE_KINDS or score >= REPORTED:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def private_data(text: Column | str) -> Column:
    """Array of (kind, start, end, score) for each whole text."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in private_spans(t)] for t in texts], dtype=object)

    return spans(text)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of personal data and all its spans, for every document."""
    found = corpus_table(spark, root, "documents", "doc_id", "text").select("doc_id", private_data("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *[_count("found", kind) for kind in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
