"""Helpers that other operators share."""

from __future__ import annotations

from pathlib import Path

from blotter.llm.sentence_pieces import _not_restored
from blotter.llm.staging import passing_tables, staged


def test_passing_tables_go_and_kept_ones_stay(spark):
    with passing_tables(spark):
        private, kept = staged(spark.range(3), "private"), staged(spark.range(4), "kept", keep=True)
        folders = [Path(df.inputFiles()[0].removeprefix("file:")).parent for df in (private, kept)]
        assert private.count() == 3 and all(f.exists() for f in folders)
    assert [f.exists() for f in folders] == [False, True] and kept.count() == 4


def test_words_that_decoding_changes_are_found_among_many():
    words = [f" w{i}" for i in range(50)]
    decode = lambda ids: "".join(words[i] if i not in (7, 31) else " ?" for i in ids)
    encoded = [[i] for i in range(50)]
    for together in (True, False):
        assert _not_restored(words, encoded, decode, 0, together) == {" w7": " ?", " w31": " ?"}
    assert _not_restored(words, encoded, lambda ids: decode(ids)[1:], 1, True) == {" w7": "?", " w31": "?"}
    assert _not_restored([], [], decode, 0, True) == {}
