"""Operators on documents against brute-force versions of the same definitions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import language_id, ngram_join, packing, paragraph_sketch, relative_parse, secret_ownership, sentence_pieces, training_order, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(seed, words, syllables):
    pick = random.Random(seed)
    return ["".join(pick.choice(syllables) for _ in range(pick.randint(1, 4))) for _ in range(words)]


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_word_hashes_do_not_depend_on_slices(monkeypatch, texts):
    whole, begin = words.hashed_words(pa.array(texts), fold_case=True)
    monkeypatch.setattr(words, "SLICE", 61)
    words._powers.cache_clear()
    cut, cut_begin = words.hashed_words(pa.array(texts[:12] + texts[17:26]), fold_case=True)
    monkeypatch.undo()
    words._powers.cache_clear()
    known = {}
    for hashes, at, rows in ((whole, begin, texts), (cut, cut_begin, texts[:12] + texts[17:26])):
        for i, text in enumerate(rows):
            found = (text or "").encode().lower().split()
            assert at[i + 1] - at[i] == len(found)
            assert all(known.setdefault(w, h) == h for w, h in zip(found, hashes[at[i]:at[i + 1]]))
    assert len(set(known.values())) == len(known)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(unique_documents, n, percent):
    sets = {}
    for i, (text,) in by_id(unique_documents, "text").items():
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} or ({tuple(found)} if found else set())
    group, links = {i: i for i in sets}, Counter()
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(ngram_join.near_duplicates(unique_documents, n, percent), "n_shingles", "component_id", "n_links")
    assert got == {i: (len(s), group[i], links[i]) for i, s in sets.items()}


def test_large_groups_are_joined_as_pairs_of_blocks(unique_documents, monkeypatch):
    whole = by_id(ngram_join.near_duplicates(unique_documents), "component_id", "n_links")
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 400)
    assert by_id(ngram_join.near_duplicates(unique_documents), "component_id", "n_links") == whole


def test_repeated_passages_equal_a_count_of_all_windows(unique_documents):
    found = {i: (text or "").encode().split() for i, (text,) in by_id(unique_documents, "text").items()}
    count = Counter(tuple(w[k:k + 35]) for w in found.values() for k in range(len(w) - 34))
    want = {}
    for i, w in found.items():
        gone = {k + j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
    cut = relative_parse.without_repeats(unique_documents, relative_parse.repeated_factors(unique_documents))
    assert by_id(cut, "left_over.n_words", "left_over.n_removed", "left_over.kept_sha256") == want
    assert {"copies", "a b"} < set(cut.columns)


def test_a_short_run_that_many_texts_share_does_not_fill_one_task(spark, monkeypatch):
    common = prose(0, 8, ("the", "an"))
    texts = [prose(2 * i + 1, 40, ("or", "st", "ing")) + common + prose(2 * i + 2, 40, ("re", "on", "ed")) for i in range(300)]
    texts += [texts[0][10:70] + ["end"], texts[1][5:80]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    cut = lambda: by_id(relative_parse.without_repeats(docs, relative_parse.repeated_factors(docs)), "left_over.n_removed", "left_over.kept_sha256")
    whole, largest = cut(), []
    monkeypatch.setattr(relative_parse, "ANCHOR_WINDOWS", 100)
    monkeypatch.setattr(relative_parse, "COUNTED", 1)
    rows = docs.withColumn("text_hash", F.hash("text")).toArrow().combine_chunks().to_batches()[0]
    crowded = relative_parse._crowded_anchors(docs.withColumn("text_hash", F.hash("text")), 35)
    for anchors in (crowded[:0], crowded):
        found = relative_parse._segments(rows, 35, anchors)
        sizes = Counter()
        for anchor, windows in zip(found["anchor"].to_pylist(), found["windows"].to_pylist()):
            sizes[anchor] += len(windows) // 6
        largest.append(max(sizes.values()))
    assert len(crowded) and largest[0] > 300 and largest[1] <= 100
    assert cut() == whole and sum(n > 0 for n, _ in whole.values()) == 4


SECRETS = [None, "", "token: secret=abcdefghij", 'é😀 password="abcdefgh" x', "TOKEN = aaaaaaaa,api-key=q; ApiKey:zzzzzzzzz", "f" * 33 + " AKIA" + "Z" * 12 + " AKIAAKIA123456789",
           "password=short secret:\n12345678", "key k3yK3yk3yK3yk3yK3yk3y end", "key k3yK3yk3yK3yk3yK3yk3y end", "only 9nly9nly9nly9nly9nly9 here"]


def test_secret_places_equal_a_python_scan(spark):
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(SECRETS)], "doc_id long, text string, source string")
    spans = secret_ownership.find_secrets(docs, owner=F.col("source"))
    got = by_id(secret_ownership.secret_summary(docs, spans), "base_sha256", "spans")
    for i, text in enumerate(SECRETS):
        found = []
        for rank, (kind, pattern, group, least) in enumerate((
                ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32))):
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = ",".join(x[2] for x in sorted(found))
        assert got[i][0] == hashlib.sha256(listed.encode()).hexdigest()
        assert got[i][1] == listed or i == 9
    assert got[9][1] == "opaque:5:26"  # one owner; the same string in two documents of different owners is no secret
    masked = by_id(secret_ownership.redact(docs, spans), "text")
    assert masked[3] == ('é😀 [secret]" x',) and masked[7] == (SECRETS[7],) and masked[0] == (None,)


def test_packing_holds_every_token_once_in_full_sequences(documents):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.packed(documents, TOKENIZER, 2, length=256, window=8, shares={"s1": 2.0, "s2": 1.0}).collect()
    places = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(p.offset + p.length <= 256 and p.length > 0 for p in pieces)
    got = Counter((p.doc_id, p.start, p.length, p.ids_crc32) for p in pieces)
    for row in documents.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted({p[1:3] for p in got if p[0] == row.doc_id})
        if row.doc_id != 5:  # a repeated row is packed twice, cut in different places
            assert sum(n for _, n in own) == len(ids)
            assert all((row.doc_id, a, n, zlib.crc32(ids[a:a + n].tobytes())) in got for a, n in own)


def test_mixture_is_held_until_a_queue_is_empty():
    rounds = packing.plan_rounds({"a": 9000, "b": 1000, "c": 10}, {"a": 1, "b": 1}, 100)
    assert rounds[0].takes == [1000, 1000, 0] and [sum(r.takes[i] for r in rounds) for i in range(3)] == [9000, 1000, 10]


def test_training_order_is_a_permutation_that_reads_back(documents, tmp_path):
    for count in (1, 2, 3, 100, 4097):
        assert sorted(training_order.permuted(np.arange(count), count, 3).tolist()) == list(range(count))
    write = lambda: training_order.write_training_order(documents, str(tmp_path), TOKENIZER, 2, length=128, per_shard=50).orderBy("slot").collect()
    rows, times = write(), {p: os.stat(tmp_path / p).st_mtime_ns for p in os.listdir(tmp_path)}
    back = list(training_order.read_training_order(str(tmp_path), np.dtype("<u2"), 0, 128, 50))
    assert [zlib.crc32(s.tobytes()) for s in back] == [r.ids_crc32 for r in rows] and [r.slot for r in rows] == list(range(len(back)))
    later = list(training_order.read_training_order(str(tmp_path), np.dtype("<u2"), 75, 128, 50))
    assert all((a == b).all() for a, b in zip(back[75:], later, strict=True))
    assert write() == rows and {p: os.stat(tmp_path / p).st_mtime_ns for p in os.listdir(tmp_path)} == times


def test_pieces_equal_those_of_the_sentencepiece_library(texts):
    encoder = sentence_pieces.PieceEncoder(PIECES)
    cases = [t for t in texts if len(t or "") < 20_000] + [" a  b\n\n c", "a ", "  ", "日本語 テキスト", "<s> hi"]
    ids, differing, restored = encoder.encode(cases)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [encoder.judge.encode(t or "") for t in cases] and not any(differing)
    # Judging word by word gives what decoding whole texts gives.
    assert restored == [back == (t or "") for back, t in zip(encoder.decode(ids), cases)]


def test_pieces_decode_to_the_whole_text(unique_documents):
    encoded = sentence_pieces.encoded_pieces(unique_documents, PIECES)
    want = {i: (text or "",) for i, (text,) in by_id(unique_documents, "text").items()}
    assert by_id(sentence_pieces.decoded_pieces(encoded, PIECES), "text") == want
    assert all(restored for restored, in by_id(encoded, "restored").values())


def test_fingerprint_likeness_equals_shared_paragraphs(texts):
    left, right = [t if t is None else t.replace("on", "on. ") for t in texts], [t if t is None else t.replace("on", "on. ")[50:] for t in texts[3:] + texts[:3]]
    split = lambda t: Counter(p for p in (t or "").replace(". ", ".\n").split("\n") if p)
    want = [sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0 for a, b in zip(map(split, left), map(split, right))]
    assert np.allclose(paragraph_sketch._likeness(pa.array(left), pa.array(right)).to_numpy(), want)
    assert paragraph_sketch._fingerprints(pa.array(left)).to_pylist() == paragraph_sketch._fingerprints(pa.array(left)).to_pylist()


def test_languages_are_told_apart_on_texts_not_learnt_from(spark):
    sounds = {"aa": ("the", "ing", "an"), "bb": ("que", "ción", "lo"), "cc": ("sch", "ung", "ä")}
    rows = [(i, " ".join(prose(i, 5 + i % 40, sounds[lang])), lang) for i, lang in enumerate([*sounds] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", None), (902, "12 !", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs, F.col("doc_id") % 3 != F.floor(F.col("doc_id") / 3) % 3, per_language=20)
    got = by_id(language_id.predict_language(docs, model), "lang_pred", "score")
    assert np.mean([got[i][0] == lang for i, _, lang in rows]) > 0.97 and all(0 <= s <= 1 for _, s in got.values())
    assert got[900] == got[901] == got[902] == ("und", 0.0)


def test_a_filter_on_the_language_does_not_predict_again(spark):
    docs = spark.createDataFrame([(1, "one of the two", "a"), (2, "kolme tai nelja", "b")], "doc_id long, text string, lang string")
    found = language_id.predict_language(docs, language_id.fit_language_model(docs, F.lit(True))).where("lang_pred <> 'und'")
    assert found.count() == 2
    assert found._jdf.queryExecution().optimizedPlan().toString().count("predict(") == 1


def test_least_scores_come_from_every_labelled_text(spark):
    sounds = {"aa": ("the", "ing", "an"), "bb": ("que", "ción", "lo")}
    rows = [(i, " ".join(prose(i, 5 + i % 9, sounds[lang])), lang) for i, lang in enumerate([*sounds] * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs, F.col("doc_id") < 200)
    begins = docs.where("doc_id >= 200 and length(text) >= 16").withColumn("text", F.substring("text", 1, 16))
    scores = by_id(language_id.predict_language(begins, model), "score")
    lows = [np.percentile([scores[i][0] for i, _, of in rows if of == lang and i in scores], 0.5) for lang in sounds]
    assert abs(language_id.least_scores(docs, model, F.col("doc_id") >= 200)[0] - min(lows)) < 2e-5


def test_texts_that_share_an_id_are_told_apart(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    one, other = f"{passage} secret=abcdefgh12", "token: zyxwvuts99"  # credentials made up for the test
    docs = spark.createDataFrame([(1, one), (1, one), (1, other), (2, f"new {passage}"), (3, None)], "doc_id long, text string")
    cut = relative_parse.without_repeats(docs, relative_parse.repeated_factors(docs)).select("doc_id", "left_over.n_words", "left_over.n_removed")
    assert sorted(map(tuple, cut.collect())) == [(1, 2, 0), (1, 41, 41), (1, 41, 41), (2, 41, 40), (3, 0, 0)]
    spans = secret_ownership.find_secrets(docs)
    at = len(passage) + 1
    listed = [f"assign:{at}:{at + 17}", f"assign:{at}:{at + 17}", "assign:0:17", "", ""]
    assert sorted(r.spans for r in secret_ownership.secret_summary(docs, spans).collect()) == sorted(listed)
    masked = [(1, "[secret]"), (1, f"{passage} [secret]"), (1, f"{passage} [secret]"), (2, f"new {passage}")]
    assert sorted(map(tuple, secret_ownership.redact(docs, spans).where("text is not null").collect())) == masked


def test_empty_tables_give_empty_results(no_documents, tmp_path):
    docs = no_documents
    spans = secret_ownership.find_secrets(docs)
    model = language_id.fit_language_model(docs, F.lit(True))
    for result in (
            ngram_join.near_duplicates(docs), relative_parse.without_repeats(docs, relative_parse.repeated_factors(docs)), secret_ownership.secret_summary(docs, spans),
            secret_ownership.redact(docs, spans), packing.packed(docs, TOKENIZER, 2), language_id.predict_language(docs, model),
            training_order.write_training_order(docs, str(tmp_path), TOKENIZER, 2), sentence_pieces.encoded_pieces(docs, PIECES)):
        assert result.collect() == []
