"""Vector, URL and web archive operators on small rows made up for the tests."""

from __future__ import annotations

import numpy as np

from evfleet.llm import embedding_groups, url_rules, vector_search, warc


def test_near_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, 16))
    vectors = [(c + 0.08 * random.standard_normal(16)).tolist() for c in np.repeat(centres, 12, axis=0)]
    vectors += [vectors[0], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in embedding_groups.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [i for i in range(145) if i != 5]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(usable)[:, None] % 2 == np.array(usable) % 2)
    assert [got[i].n_links for i in usable] == (near.sum(axis=1) - 1).tolist()
    assert len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(145, len(rows)))


def test_near_vectors_that_share_a_direction(spark):
    """Most signs are the same for all vectors, so many others lie between linked ones."""
    random = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common = unit(random.standard_normal(64))
    vectors = unit(np.sqrt(0.93) * common + np.sqrt(0.07) * unit(random.standard_normal((12_000, 64))))
    aside = random.standard_normal((600, 64))
    aside = unit(aside - (aside * vectors[:600]).sum(axis=1, keepdims=True) * vectors[:600])
    vectors = np.concatenate([vectors, 0.981 * vectors[:600] + np.sqrt(1 - 0.981**2) * aside])
    near = np.argwhere(np.triu(vectors @ vectors.T >= 0.98, 1))
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<double>, label int")
    got = {tuple(r) for r in embedding_groups.near_vector_links(table).collect()}
    assert len(near) >= 600 and got == set(map(tuple, near.tolist()))


def test_search_matches_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-5, 6, (700, 6))
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (1000, None), (1001, [1, None]), (1002, [7])]
    table = spark.createDataFrame(rows, "vec_id long, components array<long>")
    got = vector_search.top_inner_products(table, table.filter("vec_id % 50 = 0")).collect()
    want = []
    for query in range(0, 700, 50):
        scores = vectors @ vectors[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_search_takes_the_kth_score_to_other_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    test_search_matches_brute_force(spark)


def test_tree_search_with_floors_ties_and_huge_numbers():
    random = np.random.default_rng(6)
    for scale, kind in (1, float), (2**40, object):
        vectors = random.integers(-3, 4, (900, 3)).astype(object) * scale
        ids, queries = random.permutation(900), vectors[:20]
        for floor in vector_search.NO_FLOOR, 9 * scale**2:
            found = vector_search.search_shard(ids, vectors.astype(kind), ids[:20], queries.astype(kind), [floor] * 20, 5)
            want = []
            for number, query in enumerate(queries):
                scores = sorted((-int(v @ query), i) for v, i in zip(vectors, ids) if i != ids[number])[:5]
                want += [(number, i, -s) for s, i in scores if -s >= floor]
            assert [(n, int(i), int(s)) for n, i, s in found] == want


def test_pages_with_many_unclosed_tags():
    for part in "<p ", "<title ", "<a href ", "<!", '<a "':
        assert len(warc.page_text(part * 300_000)) <= 300_000 * len(part)


def test_url_rules(spark):
    urls = {
        "http://example.com/en/1": ("example.com/en/", "block"),
        "https://WWW.Example.com/en/1?x=/": ("www.example.com/en/", "allow"),
        "http://a.net/es/": ("net/es/", "block"),
        "http://notexample.com/x": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "http://example.com?u=/en/": (None, "allow"),
        "http://free-bets.org/1": ("*bets*", "block"),
        "http://alphabets.org/1": (None, "allow"),
        "no address": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, url_rules.SITES + url_rules.SPAM).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(urls.values())


def test_derived_records_refer_to_their_response(spark):
    body = b'<title>A &amp; B</title><script>var t="</p>"</script><p>One<br>two &lt;3</p><a href="/x">link</a>'
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a.org/b\r\nWARC-Payload-Digest: {warc.digest(body)}\r\nContent-Length: {len(http)}\r\n\r\n"
    rows = [(head.encode() + http + b"\r\n\r\n",), (None,), (b"",), (b"damaged",)]
    got = {r.warc_type: r for r in warc.derive_records(spark.createDataFrame(rows, "record binary")).collect()}
    assert set(got) == {"metadata", "conversion"} and {r.refers_to for r in got.values()} == {"<urn:x:1>"}
    for row in got.values():
        _, fields, block = warc.split_headers(bytes(row.record))
        fields = dict(fields)
        assert fields["WARC-Block-Digest"] == warc.digest(block[: int(fields["Content-Length"])])
    assert bytes(got["conversion"].record).endswith(b"\r\n\r\nOne\ntwo <3\nlink\r\n\r\n")
    about = bytes(got["metadata"].record).decode()
    assert "title: A & B" in about and "outlink: http://a.org/x" in about and warc.digest(body) in about
    assert got["conversion"].record_id in about
