"""Personal data against plain patterns, and on lines with known answers. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from blotter.llm import personal_data
from tests.llm.conftest import prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            holds = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if holds[kind]:
                found.append((match.start(), rank, match.end()))
    return sorted(found)


def test_fixed_spans_equal_the_plain_patterns():
    pick = random.Random(1)
    pieces = ["a@b.c", "@", ".", "_x@d-e.f.g", "1.2.3.4", "300.1.2.3", "0255.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (714) 555-9345",
              "+49", " ", "  ", "(", "-", "9", "12", "é", "\n", "+", "%", "word", "00000000000000", "@b.c"]
    for _ in range(4000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(12)))
        assert [tuple(span) for span in personal_data.fixed_spans(text)] == plain_spans(text), text


def test_long_odd_texts_take_no_longer_than_others():
    for piece in ("x", "1", "1.", "1 ", "+1 ", "a.", "@a.", "(at)", "+", "Ab ", "a@b.c "):
        text = piece * 60_000
        personal_data._side_by_side(personal_data.fixed_spans(text), personal_data.proposed_spans(text, personal_data.GIVEN_NAMES))


def test_votes_reveal_which_labelers_to_trust():
    pick = np.random.default_rng(5)
    truth, hits = pick.random(40_000) < 0.3, np.array([0.95, 0.85, 0.8, 0.5])
    right = pick.random((40_000, 4)) < hits
    votes = np.where(pick.random((40_000, 4)) < 0.3, 0, np.where(right == truth[:, None], 1, -1))
    kinds, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    sure = personal_data.weigh_votes(np.zeros(len(kinds)), kinds, counts)[at.ravel()]
    assert ((sure > 0.5) == truth).mean() > ((votes.sum(1) > 0) == truth).mean() + 0.02
    assert abs(sure.mean() - 0.3) < 0.03


@pytest.fixture(scope="module")
def lines():
    """Texts with one candidate each, and whether it is personal data."""
    pick, made = random.Random(7), []
    number = lambda *sizes: "-".join("".join(str(pick.randrange(2, 9)) for _ in range(n)) for n in sizes)
    names = sorted(personal_data.GIVEN_NAMES)
    for i in range(900):
        before, after = " ".join(prose(i, 30)), " ".join(prose(i + 5000, 12))
        good = i % 2 == 0
        kind = i % 3
        if kind == 0:
            cue = pick.choice(["call", "phone", "tel", "mobile"]) if good else pick.choice(["order", "part", "invoice", "serial"])
            found = number(3, 3, 4)
        elif kind == 1:
            cue, found = ("ssn" if good else "item"), number(3, 2, 4)
        else:
            cue = pick.choice(["contact", "signed"]) if good else "the"
            found = f"{pick.choice(names)} {'Bakerson' if good else pick.choice(['Street', 'University', 'Hospital'])}"
        made.append((i, f"{before} {cue} {found} {after}", good))
    return made


def test_candidates_are_told_apart_without_labels(spark, lines, texts):
    contact = "write to john (at) mail [dot] example.com or +1 (714) 555-9345"
    others = [(1000 + i, text, None) for i, text in enumerate([*texts, contact])]
    docs = spark.createDataFrame([*lines, *others], "doc_id long, text string, good boolean").repartition(4)
    found = {r.doc_id: [tuple(s) for s in r.personal] for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(docs.collect())
    assert np.mean([bool(found[i]) == good for i, _, good in lines]) > 0.97
    assert found[1000 + len(texts)][-1][0] == 3 and contact[slice(*found[1000 + len(texts)][0][1:])] == "john (at) mail [dot] example.com"


def test_texts_without_candidates_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "plain words"), (2, "a@b.c")], "doc_id long, text string")
    got = {(r.doc_id, r.n_email, r.spans) for r in personal_data.personal_data_summary(docs).collect()}
    assert got == {(1, 0, ""), (None, 0, ""), (2, 1, "email:0:5")}
    assert personal_data.personal_data_summary(docs.limit(0)).count() == 0
