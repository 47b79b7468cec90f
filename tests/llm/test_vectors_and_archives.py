"""Vector groups against all pairs, and archives against what was put into them. All inputs are made up."""

from __future__ import annotations

import gzip
import hashlib
import io

import numpy as np
import pytest

from blotter.llm import archives, binary_codes
from blotter.llm.components import connected_components


def test_components_of_chains_rings_and_stars(spark):
    links = [*((i, i + 1) for i in range(100, 160)), (160, 100), *((900, i) for i in range(901, 930)), (7, 7), (950, 960), (960, 950)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 900 for i in range(900, 930)}, 950: 950, 960: 950}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(1)
    centres = np.repeat(random.standard_normal((40, 32)), 10, axis=0)
    vectors = np.concatenate([centres + 0.05 * random.standard_normal(centres.shape), centres[:3], random.standard_normal((200, 32))])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, unit string")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    reached = np.arange(len(units))
    for _ in range(20):
        reached = np.where(linked, reached, len(units)).min(1)
    want = {i: (int(linked[i].sum()) - 1, int(reached[i])) for i in range(len(units))} | {len(units) + i: (0, len(units) + i) for i in range(len(odd))}
    for block in (2048, 4):
        monkeypatch.setattr(binary_codes, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in binary_codes.near_vectors(table).collect()}
        assert got == want
    assert binary_codes.near_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("shift", [0.0, 1.0])
def test_pairs_near_the_threshold_are_found(spark, shift):
    random = np.random.default_rng(5)
    left = random.standard_normal((4000, 48)) + shift
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    side = random.standard_normal(left.shape)
    side -= (side * left).sum(1, keepdims=True) * left
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, 0.95, len(left))[:, None]
    vectors = np.concatenate([left, cosine * left + np.sqrt(1 - cosine ** 2) * side])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id for r in binary_codes.near_vectors(table).where("n_links > 0").collect()}
    lowest = [i in found for i in range(1000)]  # cosines below 0.9126
    assert len(found) >= 0.98 * len(vectors) and np.mean(lowest) >= 0.97, (len(found) / len(vectors), np.mean(lowest))


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    names = "URL IP-address Archive-date Content-type " + ("" if version == 1 else "Result-code Checksum Location Offset Filename ") + "Archive-length"
    opening = f"{version} 0 test\n{names}\n\n".encode()
    extra = "" if version == 1 else " 200 - - 0 -"
    parts = [f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {len(opening)}\n".encode() + opening]
    parts += [f"{url} 192.0.2.1 20010203040506 text/html{extra} {len(block)}\n".encode() + block for url, block in records]
    return b"".join(gzip.compress(part + b"\n") for part in parts)


def test_arc_records_become_warc_records(spark, tmp_path):
    page = lambda key, body: f"HTTP/1.1 200 OK\r\nX-Key: {key}\r\n\r\n".encode() + body
    large, small = b"<p>WARC/1.1\n\nsame</p>" * 10, b"tiny"
    files = {"a.arc.gz": arc(1, [("http://a/ b", page(9, large)), ("http://b", page(2, small)), ("dns:c", b"192.0.2.7\n")]), "b.arc.gz": arc(2, [("http://d", page(3, large)), ("http://e", page(4, small)), ("http://f", page(5, b""))])}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = spark.createDataFrame([(str(tmp_path / name),) for name in files], "path string")
    warcs = archives.convert_archives(paths, str(tmp_path / "warc"), "X-Key")
    got = {r.url: r for r in archives.warc_records(warcs, "X-Key").collect()}
    assert {u: (r.record_key, r.record_type, r.payload_bytes) for u, r in got.items()} == {
        "http://a/ b": (9, "revisit", len(large)), "http://b": (2, "response", 4), "dns:c": (None, "resource", 10),
        "http://d": (3, "response", len(large)), "http://e": (4, "response", 4), "http://f": (5, "response", 0)}
    assert got["http://a/ b"].refers_to_id == got["http://d"].record_id
    assert got["http://a/ b"].payload_digest == hashlib.sha256(large).hexdigest()


def test_heads_may_end_in_bare_line_feeds(spark, tmp_path):
    body = b"<p>one\n\ntwo\r\n\r\nthree</p>" * 9
    (tmp_path / "old.arc.gz").write_bytes(arc(1, [("http://old", b"HTTP/1.0 200 OK\nX-Key: 1\n\n" + body), ("http://new", b"HTTP/1.0 200 OK\r\nX-Key: 2\r\n\r\n" + body)]))
    warcs = archives.convert_archives(spark.createDataFrame([(str(tmp_path / "old.arc.gz"),)], "path string"), str(tmp_path / "warc"), "X-Key")
    got = {r.record_key: (r.record_type, r.payload_bytes, r.payload_digest) for r in archives.warc_records(warcs, "X-Key").collect()}
    assert got == {1: ("response", len(body), hashlib.sha256(body).hexdigest()), 2: ("revisit", len(body), hashlib.sha256(body).hexdigest())}


def test_no_archives_give_no_records(spark, tmp_path):
    warcs = archives.convert_archives(spark.createDataFrame([], "path string"), str(tmp_path))
    assert archives.warc_records(warcs).collect() == []


def test_a_cut_archive_is_an_error():
    whole = gzip.decompress(arc(1, [("http://a", b"0123456789")]))
    with pytest.raises(EOFError):
        list(archives.read_arc(io.BytesIO(whole[:-5])))
