"""Hard negatives, URL lists and token alignment against brute force, on rows that the tests make up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import alignment, negatives, urls

VECTORS = "vec_id long, label int, embedding array<float>, row_block string, anchor string, rank string"


def slow_negatives(rows, is_anchor):
    usable = [(i, y, [int(np.floor(256.0 * x)) for x in v]) for i, y, v in rows if y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, y, v in usable:
        if is_anchor(i):
            ranked = sorted((-score(v, w), j, z) for j, z, w in usable)
            for p, j, _ in [r for r in ranked if r[2] == y and r[1] != i][:5]:
                other = [r for r in ranked if r[2] != y and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
                found += [(i, j, n + 1, k, -p, -s) for n, (s, k, _) in enumerate(other)]
    return Counter(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    single = lambda v: [float(np.float32(x)) for x in v]
    made = [(i, int(rng.integers(0, 3)), single(rng.normal(size=6) + 0.5)) for i in range(300)]
    made += [(300 + i, i % 2, single([1, 1, 0, 0, 0, 0])) for i in range(40)]  # ties
    made += [(400, None, single([1] * 6)), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("nan")] * 6), (405, 2, [float("inf")] * 6), (406, 0, [])]
    made += [(407, 1, single([0.5, 2])), (3, *made[3][1:]), (7, *made[7][1:])]  # short vectors, repeated rows
    vectors = spark.createDataFrame([(*r, "x", "y", "z") for r in made], VECTORS)
    want = slow_negatives(made, lambda i: i % 20 == 0)
    for block in (negatives.BLOCK_ROWS, 50):
        monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block // 10)
        assert Counter(map(tuple, negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())) == want
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert negatives.hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        negatives.hard_negatives(spark.createDataFrame([(1, 1, [1e30] * 6, "", "", "")], VECTORS), F.lit(True))


def test_products_from_residues_are_exact():
    rng = np.random.default_rng(2)
    for width, most in ((3, 5), (64, 300), (200, 40_000), (130, 10_000_000)):
        a, b = (rng.integers(-most, most + 1, (n, width)) for n in (7, 9))
        a[0], b[0], b[1] = most, most, -most
        primes = negatives.primes_for(float(width) * most**2)
        assert (negatives.exact_products(negatives.residues(a, primes), negatives.residues(b, primes), primes) == a @ b.T).all()


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "Example.org", "/en/1"), ("block", "deep.example.org", ""), ("allow", "com", "/fr/")]


def slow_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), len(h), h.lower() + p, v) for v, h, p in RULES if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    *_, rule, verdict = max(fit, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules_equal_brute_force(spark):
    hosts = ["example.org", "WWW.Example.org", "badexample.org", "a.deep.example.org", "x.com", "com", "org", "", "É.org", "example.org:80"]
    made = [f"{s}://{h}{p}" for s in ("http", "") for h in hosts for p in ("", "/", "/es/1", "/es", "/en/12?q=/es/", "/fr/#x", "?/es/", "/a://b/")]
    made += [None, "", "no scheme/es/", "http:/x", "http://example.org/es/" + "long" * 9000, made[2], made[2]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(made)], "page_id long, url string, host string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, RULES).collect()}
    assert found == {i: slow_verdict(u) for i, u in enumerate(made)}
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, [], otherwise="block").collect()} == {"block"}


def test_entries_with_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(urls, "digest", len)
    listed = urls.DigestList(np.frombuffer(urls.list_bytes([("allow", "a.b", "/x"), ("block", "c.d", "/y")]), "u1"))
    assert listed.judge(["a.b", "c.d", "e.f"], ["/x", "/y", "/x"]) == (["a.b/x", "c.d/y", None], ["allow", "block", None])


@pytest.fixture(scope="module")
def aligner():
    return alignment.PieceAligner(alignment.read_vocabularies())


def slow_alignment(aligner, text):
    """Token counts, groups and links from all token ends in bytes."""
    if not text:
        return 0, 0, "", []
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    left, right = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not b"".join(left) == b"".join(right) == f" {text}".encode():
        return 0, 0, "", []
    ends_a, ends_b = np.cumsum([len(t) for t in left]), np.cumsum([len(t) for t in right])
    groups, at = [], 0
    for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
        sides = [",".join(str(i) for i, e in zip(ids, ends) if at < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(sides))
        at = end
    links = []
    for i, stop, size in zip(a, ends_a, map(len, left)):
        first, last = np.searchsorted(ends_b, stop - size, "right"), np.searchsorted(ends_b, stop)
        links += [(i, j) for j in b[first : last + 1]]
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_brute_force(spark, aligner, monkeypatch):
    rng = random.Random(3)
    signs = ["hello", "wörld", "don't", "漢字", "😀", "é", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\u00a0", "3.5", "…", "”,", "²", ".", "<s>", "<|endoftext|>", "<unk>", "x", "\x00", "👩‍👧", "l’"]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(400)]
    made += [None, "", " ", "\n", "a▁b", "▁", "same words here", "same words here", "words " * 9000, "unbroken" * 3000]
    want = [slow_alignment(aligner, t) for t in made]
    counts = Counter(pair for *_, links in want for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(made)], "doc_id long, text string, pair string")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/aligned"
    alignment.align_tokens(docs, alignment.read_vocabularies()).write.mode("overwrite").parquet(path)
    expected = Counter(
        (i // 2, n_a, n_b, groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
        for i, (n_a, n_b, groups, links) in enumerate(want)
    )
    for sent in (alignment.SENT_PAIRS, 0):
        monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
        found = alignment.count_links(spark.read.parquet(path)).select("doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum")
        assert Counter(map(tuple, found.collect())) == expected
    assert alignment.align_tokens(docs.limit(0), alignment.read_vocabularies()).count() == 0
