"""Web archives as a round trip; neighbour search against brute force."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeweave.llm import neighbours, warc


def test_archives_return_every_page(spark):
    # Made-up pages: copies, short copies, nulls, odd addresses.
    long = "<p>\r\n\r\né</p>" * 20
    pages = [(5, "http://a/\n x", long), (2, None, long), (9, "u", "short"), (10, "u", "short"), (11, "u", None), (12, "u", long + "!")]
    files = warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html")
    got = {int(r.key): r for r in warc.read_archives(files).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        5: ("revisit", "2"), 2: ("response", None), 9: ("response", None), 10: ("response", None), 11: ("response", None), 12: ("response", None)
    }
    for key, url, html in pages:
        r = got[key]
        assert r.url == (url or "") and r.payload_bytes == len((html or "").encode())
        assert r.payload is None if r.record_type == "revisit" else r.payload.decode() == (html or "")


def test_damaged_archives_are_refused():
    record = warc.record_bytes(1, "u", b"x" * 200, None, "2024-01-01T00:00:00Z")
    assert len(list(warc.members(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(record[:-9])))
    data = next(warc.members(io.BytesIO(record)))
    with pytest.raises(ValueError):
        warc.parse_record(data.replace(b"xxx", b"xyx", 1))


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 1500)] + 0.4 * rng.normal(size=(1500, 16))).tolist()
    vectors[7:60] = [vectors[7]] * 53
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "id long, v array<double>")
    found = {}
    for r in neighbours.nearest(rows, "id", "v", F.col("id") % 20 == 0, count=5).collect():
        found.setdefault(r.query, []).append((r["rank"], r.key, r.score))
    matrix, hits = np.array(vectors), 0
    for q in range(0, 1500, 20):
        scores = matrix @ matrix[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:5]
        got = sorted(found[q])
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert np.allclose([g[2] for g in got], [scores[g[1]] for g in got])
        hits += len({g[1] for g in got} & set(best.tolist()))
    assert set(found) == set(range(0, 1500, 20))
    assert hits >= 0.9 * 5 * 75
    assert not neighbours.nearest(rows.limit(0), "id", "v", F.lit(True)).count()
