"""Personal data in texts, found by many weak labelers whose votes are weighed.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; these always count. Wider patterns propose more: spelled-out e-mail
addresses, phone numbers without a country code, national numbers and names.
Whether such a candidate is personal data no single rule can tell, so several
vote, or abstain: its form, lists of names and of other words, the words
before it, and what stands nearby.

How far to trust each labeler is learned without labelled texts. Expectation
and maximisation take turns: the votes give every candidate a probability, and
the probabilities give every labeler its hits and errors. This needs only the
number of candidates with each combination of votes. The probabilities then
train a classifier on the candidate's form and the words around it, which
decides, so that it can judge candidates on which all labelers abstain.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import staged

#: Kinds with a fixed pattern, then those that the classifier decides on.
FIXED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FIXED_KINDS, "spelled_email", "local_phone", "national_id", "person")

#: Common given names; pass longer lists for other languages.
GIVEN_NAMES = frozenset(
    "Alice Anna Anne Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emma Eva Hans Helen Jack James Jane Jean Jennifer "
    "John Jose Juan Julia Karl Laura Linda Lisa Louis Lucy Luis Maria Marie Mark Martin Mary Michael Michel Olga Paul Peter "
    "Pierre Richard Robert Sarah Sofia Susan Thomas William".split())
_TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split())
#: Words that end the names of places and organisations, not of persons.
_NO_SURNAMES = frozenset("Street Road Avenue Park River Lake School College University Hospital Church County City Company Bank".split())
#: Words before personal data, and before numbers that are none.
_CUES = frozenset("call phone tel telephone mobile cell fax mail email contact reach write ssn social name named signed regards sincerely from".split())
_COUNTER_CUES = frozenset("version order invoice isbn part item model figure page section serial ticket build chapter table number".split())

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_DOMAIN = re.compile(r"[\[(][Aa][Tt][\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(][Dd][Oo][Tt][\])]) ?[A-Za-z0-9-]{2,63})+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_CAPITALISED = re.compile(r"[A-Z][a-z]++\.?(?: [A-Z][a-z]++)+")
_WORD = re.compile(r"[^\W_]+")

_VOTERS = 6
_FEATURES = 1024
_NEAR = 120
_AROUND = 40
_SPANS = "array<struct<rank: int, start: int, end: int, votes: int, features: array<int>>>"


class Span(NamedTuple):
    start: int
    rank: int  # of its kind in KINDS
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _addresses(text: str, domain: re.Pattern[str], gap: str = "") -> Iterator[tuple[int, int]]:
    """A domain's matches, each with the name before it; ``gap`` may stand between them."""
    free = 0
    for found in domain.finditer(text):
        before = text[free:found.start()]
        start = free + len(before.removesuffix(gap).rstrip(_LOCAL_CHARACTERS))
        named = start < free + len(before.removesuffix(gap))
        free = found.end() if named else found.start() + 1
        if named:
            yield start, found.end()


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns; those of one kind do not overlap."""
    spans = [Span(start, 0, end) for start, end in _addresses(text, _DOMAIN)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(Span(found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(digits := _digits(found[0])) <= 19 and _passes_luhn(digits):
            spans.append(Span(found.start(), 2, found.end()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(found[0])) <= 15:
            spans.append(Span(found.start(), 3, found.end()))
    return sorted(spans)


def proposed_spans(text: str, names: frozenset[str]) -> list[Span]:
    """Matches of the wider patterns. Names need a title or a listed given name."""
    spans = [Span(start, 4, end) for start, end in _addresses(text, _SPELLED_DOMAIN, " ")]
    for rank, pattern in ((5, _LOCAL_PHONE), (6, _NATIONAL_ID)):
        spans += [Span(found.start(), rank, found.end()) for found in pattern.finditer(text)]
    for found in _CAPITALISED.finditer(text):
        words = found[0].split(" ")
        for i, word in enumerate(words[:-1]):
            if word.rstrip(".") in _TITLES or word in names:
                start = found.start() + sum(len(w) + 1 for w in words[:i])
                spans.append(Span(start, 7, start + len(" ".join(words[i:i + 3]))))
                break
    return spans


def _side_by_side(fixed: list[Span], proposed: list[Span]) -> list[Span]:
    """All fixed spans, and those proposed ones that overlap neither them nor earlier ones."""
    spans, reach, ahead = [], 0, [span.start for span in fixed]
    for span in sorted(fixed + proposed):
        if span.rank >= len(FIXED_KINDS):
            following = bisect_left(ahead, span.start)
            if span.start < reach or (following < len(ahead) and ahead[following] < span.end):
                continue
        spans.append(span)
        reach = max(reach, span.end)
    return spans


def _votes(text: str, span: Span, before: list[str], near: bool, names: frozenset[str]) -> list[int]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 to abstain."""
    found, digits = text[span.start:span.end], _digits(text[span.start:span.end])
    words = _WORD.findall(found)
    if span.rank < len(FIXED_KINDS):
        form = 1
    elif span.rank == 5:
        form = 1 if digits[0] > "1" and digits[3] > "1" else -1
    elif span.rank == 6:
        form = -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    else:
        form = 0
    placeholder = -1 if digits and (len(set(digits)) < 3 or digits in "01234567890123456789") else 0
    listed = 0 if span.rank != 7 else -1 if words[-1] in _NO_SURNAMES else 1 if names.intersection(words) else 0
    return [form, placeholder, listed, int(not _CUES.isdisjoint(before)), -int(not _COUNTER_CUES.isdisjoint(before)), int(near)]


def _features(text: str, span: Span, before: list[str]) -> list[int]:
    """Hashed places of the span's kind, form and neighbouring words in the classifier's vector."""
    kind = KINDS[span.rank]
    form = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", text[span.start:span.end][:64])))
    after = _WORD.findall(text[span.end:span.end + _AROUND].lower())[:1]
    known = [f"{kind}:{form}", *(f"before:{word}" for word in before), *(f"after:{word}" for word in after)]
    return sorted({crc32(value.encode()) % _FEATURES for value in (kind, *known)})


def _candidates(names: frozenset[str]):
    def find(texts: pa.Array) -> pa.Array:
        made = []
        for text in texts:
            text = text.as_py() or ""
            fixed = fixed_spans(text)
            spans, row = _side_by_side(fixed, proposed_spans(text, names)), []
            for i, span in enumerate(spans):
                before = _WORD.findall(text[max(0, span.start - _AROUND):span.start].lower())[-3:]
                near = any(other.rank != span.rank and span.start - other.end < _NEAR and other.start - span.end < _NEAR for other in spans[max(0, i - 1):i + 2])
                code = 0
                for vote in _votes(text, span, before, near, names):
                    code = code * 3 + vote + 1
                row.append({"rank": span.rank, "start": span.start, "end": span.end, "votes": code, "features": _features(text, span, before)})
            made.append(row)
        span_type = pa.struct([*((c, pa.int32()) for c in ("rank", "start", "end", "votes")), ("features", pa.list_(pa.int32()))])
        return pa.array(made, pa.list_(span_type))

    return F.arrow_udf(find, _SPANS)


def weigh_votes(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that candidates with each combination of votes are personal data.

    ``votes`` has a row per combination and a column per labeler; the labelers
    are taken to err independently. Each kind has a share of its own.
    """
    sure, counts = 1 / (1 + np.exp(-votes.sum(1, dtype=float))), counts.astype(float)
    same_kind = kinds[:, None] == np.unique(kinds)
    cast = votes[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        weights = np.stack([counts * (1 - sure), counts * sure])
        share = (weights @ same_kind + 1) / ((weights @ same_kind).sum(0) + 2)
        said = np.einsum("yn,njv->yjv", weights, cast) + 0.1
        said /= said.sum(2, keepdims=True)
        log = np.log(share) @ same_kind.T + np.einsum("njv,yjv->yn", cast, np.log(said))
        sure = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return sure


def _vote_table(found: DataFrame) -> DataFrame | None:
    """Every combination of kind and votes with its probability; there are at most 3**6 of each kind."""
    rows = found.groupBy("rank", "votes").count().collect()
    if not rows:
        return None
    kinds, codes, counts = (np.array(column) for column in zip(*rows))
    votes = codes[:, None] // 3 ** np.arange(_VOTERS)[::-1] % 3 - 1
    sure = weigh_votes(kinds, votes, counts)
    return found.sparkSession.createDataFrame(list(zip(kinds.tolist(), codes.tolist(), sure.tolist())), "rank int, votes int, sure double")


def _trained(found: DataFrame, sure: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights of a classifier that agrees with the weighed votes."""
    alike = found.join(F.broadcast(sure), ["rank", "votes"]).groupBy("features").agg(F.sum("sure").alias("for"), F.sum(1 - F.col("sure")).alias("against"))
    vector = F.udf(lambda places: Vectors.sparse(_FEATURES, places, [1.0] * len(places)), VectorUDT())
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("for").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("against").alias("weight"))))
    rows = alike.select(vector("features").alias("features"), both.alias("side")).select("features", "side.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(rows)
    return model.intercept, model.coefficients.toArray().tolist()


def find_personal_data(docs: DataFrame, text_column: str = "text", into: str = "personal", names: frozenset[str] = GIVEN_NAMES) -> DataFrame:
    """Replace every document's text by its personal data ``into``: an array of rank (of the kind in KINDS), start and end.

    All other columns stay. Spans are ordered by start and rank; start and end count code points from 0,
    end exclusive. Matches of the fixed patterns always stay; of the other
    candidates, which never overlap them or one another, those that the
    classifier takes for personal data. Null and empty texts have none. Repeated
    rows and ids are harmless, as every row is judged by itself.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, into)]
    rows = staged(docs.select(*others, _candidates(names)(F.col(f"`{text_column}`")).alias(into)), "personal-candidates")
    found = rows.select(F.inline(f"`{into}`"))
    sure = _vote_table(found)
    keep = lambda span: F.lit(True)
    if sure is not None and not found.where(F.col("rank") >= len(FIXED_KINDS)).isEmpty():
        intercept, weights = _trained(found, sure)
        score = lambda span: F.aggregate(span["features"], F.lit(intercept), lambda total, place: total + F.get(F.lit(weights), place))
        keep = lambda span: (span["rank"] < len(FIXED_KINDS)) | (score(span) > 0)
    spans = F.transform(F.filter(F.col(f"`{into}`"), keep), lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.withColumn(into, spans)


def listed_spans(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def personal_data_summary(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: numbers of spans of the fixed kinds, a checksum of these spans, and all spans as text."""
    found = find_personal_data(docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text")))
    fixed = F.filter("personal", lambda s: s["rank"] < len(FIXED_KINDS))
    count = lambda rank: F.size(F.filter("personal", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(FIXED_KINDS)),
        F.sha2(listed_spans(fixed), 256).alias("base_sha256"), listed_spans(F.col("personal")).alias("spans"))
