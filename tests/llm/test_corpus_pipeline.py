"""Stages of the corpus pipeline on rows with odd ids. All texts and credentials are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from blotter.llm.staging import staged
from tests.llm.conftest import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
SOUNDS = {"aa": ("the", "ing", "an", "or"), "bb": ("que", "ción", "lo", "es")}
UNKNOWN = {
    "pl": "Wczoraj wieczorem poszliśmy do kina na nowy film, ale sala była prawie pusta i bardzo zimna. Po seansie zjedliśmy kolację w małej restauracji niedaleko dworca, gdzie kelner opowiadał nam o historii miasta. Następnego dnia padał deszcz, więc zostaliśmy w domu.",
    "fi": "Eilen illalla menimme elokuviin katsomaan uutta elokuvaa, mutta sali oli melkein tyhjä ja hyvin kylmä. Näytöksen jälkeen söimme illallista pienessä ravintolassa aseman lähellä, missä tarjoilija kertoi meille kaupungin historiasta. Seuraavana päivänä satoi.",
}


def through(spark, docs, stages):
    for name, stage in stages:
        docs = staged(stage(spark, docs, ""), "tested-stage")
    return docs


@pytest.fixture(scope="module")
def taught():
    """Labelled texts of two invented languages, short ones among them."""
    return [(i, " ".join(prose(i, 4 + i % 90, SOUNDS[lang])), lang, f"s{i % 7}", None) for i, lang in enumerate([*SOUNDS] * 150, 1000)]


def test_rows_that_share_an_id_or_have_none_are_kept_and_masked(spark, taught):
    long, other = " ".join(prose(1, 60, SOUNDS["aa"])), " ".join(prose(2, 60, SOUNDS["aa"]))
    odd = [(1, long, "aa", "s1", None), (1, long, "aa", "s1", None), (2, other, "aa", "s1", None), (2, "1234 !", "aa", "s1", None),
           (None, " ".join(prose(3, 60, SOUNDS["aa"])) + " secret=theingan12", None, "s2", None)]
    left = through(spark, spark.createDataFrame(taught + odd, COLUMNS), corpus_pipeline.STAGES[:4])
    found = [(r.doc_id, r.text) for r in left.where("doc_id is null or doc_id < 1000").collect()]
    assert sorted(found, key=str) == sorted([(1, long), (2, other), (None, odd[4][1].replace("secret=theingan12", "[secret]"))], key=str)


def test_texts_in_languages_not_learned_go_and_short_clean_ones_stay(spark, taught):
    short = [(i, " ".join(prose(i, 6, SOUNDS["aa"])), None, "s1", None) for i in range(100, 120)]
    docs = spark.createDataFrame([*taught, *short, *((i, text, None, "s1", None) for i, text in enumerate(UNKNOWN.values()))], COLUMNS)
    left = {r.doc_id for r in through(spark, docs, corpus_pipeline.STAGES[:1]).collect()}
    assert not left & set(range(len(UNKNOWN))) and len(left & set(range(100, 120))) >= 19 and len(left) > 0.97 * (len(taught) + 20)


def test_only_values_that_many_sources_hold_stay_readable(spark):
    words = [" ".join(prose(i, 12)) for i in range(20)]
    rows = [(i, f"{words[i]} token=sharedbytwo1", None, f"s{i}", None) for i in range(2)]
    rows += [(i, f"{words[i]} token=publicexample", None, f"s{i}", None) for i in range(2, 8)]
    rows += [(i, f"{words[8]} token=copiedtext99", None, f"s{i}", None) for i in range(8, 16)]
    masked = {r.doc_id: r.text for r in corpus_pipeline.without_live_secrets(spark, spark.createDataFrame(rows, COLUMNS), "").collect()}
    assert [i for i in masked if "[secret]" not in masked[i]] == [i for i in masked if 2 <= i < 8]
