"""Personal data in texts: strict patterns, and look-alikes judged by voting labelers.

Mail addresses, IP addresses, card and phone numbers that match a strict
pattern are always reported. Looser candidates (a number with a mistyped digit,
a phone number without its country code, a disguised ``@``) are judged by
labelers: pattern, gazetteer, context words and isolation. None of them is
right always, so expectation-maximisation estimates how reliable each is from
how they agree over the whole corpus, and a logistic span classifier trained on
the resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm import corpus

KINDS = ("email", "ip", "card", "phone")
#: Probability from which the classifier reports a candidate.
SURE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_HIDDEN_MAIL = re.compile(r"[A-Za-z0-9_.+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+")
_LOCAL_PHONE = re.compile(r"(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")

# Gazetteer: common top-level domains, leading digits of card issuers, private networks.
_DOMAINS = {"com", "net", "org", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "cn", "jp", "ru", "br"}
_ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
_NO_HOST = ("0.", "127.", "255.")
# Words that announce each kind, looked for just before a candidate.
_CUES = {"email": re.compile(r"mail|contact|write|courriel|correo", re.I), "ip": re.compile(r"\bip\b|host|server|address|serveur", re.I),
         "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I), "phone": re.compile(r"phone|tel|call|fax|mobile|handy", re.I)}
_CUE_REACH = 40
_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType()), T.StructField("strict", T.BooleanType()),
                                   T.StructField("votes", T.IntegerType())]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    back = [int(c) for c in reversed(digits)]
    return sum(back[::2] + [d * 2 - 9 * (d > 4) for d in back[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        done = max(done, at + 1)
        at = text.find("@", done)


def candidates(text: str | None) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, strict)`` of every match and look-alike, in code points."""
    if not text:
        return []
    found = [("email", a, b, True) for a, b in _mail_addresses(text)] if "@" in text else []
    if "at" in text or "AT" in text:
        found += [("email", m.start(), m.end(), False) for m in _HIDDEN_MAIL.finditer(text)] if "(" in text or "[" in text else []
    if _DIGIT.search(text):
        found += [("ip", m.start(), m.end(), True) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            number = _digits(m[0])
            if 13 <= len(number) <= 19:
                found.append(("card", m.start(), m.end(), len(number) >= 16 and luhn(number)))
        taken = [(m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else []
        found += [("phone", a, b, True) for a, b in taken]
        found += [("phone", m.start(), m.end(), False) for m in _LOCAL_PHONE.finditer(text)
                  if not any(a < m.end() and m.start() < b for a, b in taken)]
    return found


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> list[int]:
    """1 for, -1 against, 0 no opinion: pattern, gazetteer, context, isolation."""
    span = text[start:end]
    if kind == "email":
        listed = span.rpartition(".")[2].lower() in _DOMAINS
    elif kind == "ip":
        listed = not span.startswith(_NO_HOST)
    elif kind == "card":
        listed = span.startswith(_ISSUERS)
    else:
        listed = len(_digits(span)) >= 10
    cue = _CUES[kind].search(text, max(0, start - _CUE_REACH), start)
    alone = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
    return [1 if strict else -1, 1 if listed else -1, 1 if cue else 0, 1 if alone else -1]


@F.arrow_udf(_SPANS)
def _labelled(texts: pa.Array) -> pa.Array:
    def spans(text: str | None) -> list[dict]:
        rows = []
        for kind, start, end, strict in candidates(text):
            code = 0
            for vote in _votes(text, kind, start, end, strict):
                code = code * 3 + vote + 1
            rows.append({"kind": KINDS.index(kind), "start": start, "end": end, "strict": strict, "votes": code})
        return sorted(rows, key=lambda r: (r["kind"], r["start"], r["end"]))

    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32())]))
    return pa.array([spans(t.as_py()) for t in texts], kind)


def reliabilities(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a true span.

    Expectation-maximisation for labelers that err independently: the
    probabilities give each labeler's rates of votes on true and false spans,
    which give the probabilities again.
    """
    true = 1 / (1 + np.exp(-votes.sum(1)))
    for _ in range(rounds):
        fit = np.zeros((2, len(votes)))
        for side, weight in enumerate((count * (1 - true), count * true)):
            fit[side] = np.log(weight.sum() + 1)
            for column in votes.T:
                rates = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                fit[side] += np.log(rates / rates.sum())[column + 1]
        true = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -50, 50)))
    return true


def span_classifier(votes: np.ndarray, count: np.ndarray, true: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model of ``true`` by votes, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (true - p)) - weights
        bend = (x * (count * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _trusted(spans: DataFrame) -> set[int]:
    """Codes (kind and votes) of the look-alikes that the classifier reports.

    The corpus enters as counts of vote patterns: at most 81 for each kind.
    """
    seen = (spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").alias("n")).toPandas())
    trusted: set[int] = set()
    for kind, part in seen.groupby("kind"):
        codes = part["votes"].to_numpy()
        votes = np.stack([codes // 3 ** k % 3 - 1 for k in (3, 2, 1, 0)], 1)
        count = part["n"].to_numpy(float)
        weights = span_classifier(votes, count, reliabilities(votes, count))
        sure = 1 / (1 + np.exp(-(votes @ weights[:-1] + weights[-1]))) >= SURE
        trusted |= {int(kind) * 81 + int(c) for c in codes[sure]}
    return trusted


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each row of ``docs``.

    Returns ``doc_id``, the strict matches of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``strict`` and ``spans``: ``kind:start:end`` by
    kind and start, joined by commas, for the strict matches and for everything
    reported. Positions are code points, the end exclusive. Null and empty
    texts have none.
    """
    found = corpus.saved(docs.select("doc_id", _labelled("text").alias("spans")), "personal-data")
    trusted = [F.lit(c) for c in sorted(_trusted(found))]
    strict = F.filter("spans", lambda s: s["strict"])
    reported = F.filter("spans", lambda s: s["strict"] | F.array_contains(F.array(*trusted).cast("array<int>"), s["kind"] * 81 + s["votes"]))
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, _listed(strict).alias("strict"), _listed(reported).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents of ``data_dir``, with a digest of the strict matches."""
    found = find_personal_data(corpus.read(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("strict", 256).alias("base_sha256"), "spans")
