"""Corpus operators against brute force, on small rows that the tests make up, odd ones included."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import language, lines, mixing, packing, quality, queries, recounting, simhash, sketches, substrings, toxicity
from tallyhouse.llm.suffixes import equal_classes
from tallyhouse.llm.tokens import TokenIds, read_ranks

SYLLABLES = ["ra", "mi", "to", "ken", "sul", "ve", "or", "an"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string"


def words(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, copied, cut, repeated, long, periodic, empty and null texts; a column with a clashing name."""
    rng = random.Random(7)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [texts[3], texts[4] + " é ü " + texts[5], "é" * 90, "é" * 70, "ab" * 300, "", None, " \t\n ", "one two", "a  b\n\n c\t d " * 20]
    texts += [texts[6][20:] + words(rng, 30), words(rng, 9000), texts[7].upper(), "x\n" + texts[8] + "\n" + texts[8] + "\n"]
    return [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", None, "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, rows, nothing):
    seen, want = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        want[i] = (len(raw), bytes(b for b, g in zip(raw, gone) if not g))
    for crowd in (substrings.CROWD, 3, 0):
        found = substrings.remove_repeats(docs, crowd=crowd).collect()
        assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == want
    assert all(sum(s.stop - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in found)
    assert substrings.remove_repeats(nothing).count() == 0


def test_a_common_passage_is_dealt_to_many_buckets():
    rng = random.Random(11)
    passage = words(rng, 30)
    table = pa.table({"doc_id": range(500), "text": [words(rng, 20) + passage + words(rng, 20) for _ in range(500)]})
    block = substrings.Block(table, 50)
    crowded = substrings.crowded_keys(block.distinct_keys()[0], block.variants(), 100)
    assert len(crowded)
    _, texts, first = block.shared({}, crowded, 16)
    load = np.bincount((block.key[first] % np.uint64(16)).astype(int), [len(t) for t in texts], 16)
    assert load.max() < 1.5 * load.mean()


def test_blocks_do_not_depend_on_the_order_of_rows():
    rng = random.Random(14)
    texts = [words(rng, 40) for _ in range(6)] + [None, ""]
    one, two = (substrings.Block(pa.table({"doc_id": pa.array([3, 3, None, 3, None, 1, 3, 1]).take(pa.array(o)), "text": pa.array(texts).take(pa.array(o))}), 50) for o in (range(8), [5, 7, 2, 0, 4, 6, 3, 1]))
    assert one.raw == two.raw and one.ids.tolist() == two.ids.tolist() and one.key.tolist() == two.key.tolist()


def test_keys_by_bucket():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    for buckets in (1, 7, 4000):
        found = substrings.by_bucket(keys, buckets)
        assert {b: own.tolist() for b, own in found.items()} == {b: np.flatnonzero(keys % np.uint64(buckets) == b).tolist() for b in set((keys % np.uint64(buckets)).tolist())}
    assert substrings.by_bucket(keys[:0], 5) == {}


def test_suffix_classes_equal_brute_force():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 99, 4000).astype(np.uint8)
    text[2000:2600] = text[100:700]
    suffixes = rng.permutation(3900)
    order, new = equal_classes(text, suffixes, np.zeros(len(suffixes), np.uint64), 40)
    strings = [text[s : s + 40].tobytes() for s in suffixes[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


def slow_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:  # the longest chain
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.simhash & (2**64 - 1), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(nothing).count() == 0
    assert {r.doc_id for r in simhash.one_of_each(docs.union(docs)).collect()} == set(group.values())
    assert simhash.one_of_each(docs.union(docs)).count() == len(set(group.values()))


def test_links_join_clusters_larger_than_a_paired_group(spark):
    rng = random.Random(1)
    center = rng.getrandbits(63)
    near = {center} | {center ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a, 40)}
    far = {rng.getrandbits(63) for _ in range(500)}
    prints = spark.createDataFrame([(p,) for p in near | far], "simhash long")
    groups = simhash.components(simhash.links(prints)).collect()
    assert {r.node for r in groups} == near and {r.component for r in groups} == {min(near)}


def test_packing_round_trip(docs, rows, nothing):
    ids, ranks = TokenIds(read_ranks()), read_ranks()
    found = packing.pack(packing.token_pieces(docs.union(docs), longest=64), room=64).collect()
    pieces = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found)
    want = Counter()
    for i, text, *_ in rows:
        whole = TokenIds(ranks).whole(text or "") + bytes(4)
        assert ids.of(text) + bytes(4) == whole
        for n, (a, k) in enumerate(packing.cut(len(whole) // 4, 64)):
            want[i, n, a, k, zlib.crc32(whole[4 * a : 4 * (a + k)])] = 2
    assert pieces == want
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= 1.02 * sum(filled.values()) / 64 + 2
    assert packing.pack(packing.token_pieces(nothing)).count() == 0


def test_mix_reaches_its_targets(spark, docs, rows, nothing):
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"), (F.col("id") % 50).alias("size"))
    mix = mixing.draw_copies(sizes, mixing.plan_mix(sizes)).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    total = sum(r.target for r in mix)
    assert total == pytest.approx(3000 * 24.5)
    assert {r.source: round(r.target / total, 3) for r in mix} == {"s1": 0.625, "s2": 0.25, None: 0.125}
    assert all(abs(r.taken - r.target) < 0.02 * r.target and r.most <= 3 for r in mix)
    counted = mixing.document_sizes(docs).collect()
    assert {r.doc_id: r["size"] for r in counted} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert mixing.draw_copies(mixing.document_sizes(nothing), mixing.plan_mix(mixing.document_sizes(nothing))).count() == 0


def test_mix_targets_equal_plain_resharing(spark):
    rng = random.Random(13)
    cases = [[1, 1, 1, 40, 5, 40, 40], [10] * 4, [0, 0], [0, 7], [5]] + [[rng.choice([0, 1, 1, 5, 40, 300]) for _ in range(rng.randint(1, 9))] for _ in range(8)]
    for sizes in cases:
        names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
        weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
        want, open_ = [0.0] * len(sizes), set(range(len(sizes)))
        while open_:  # fill up the sources that get too much, share the rest anew
            left = sum(sizes) - sum(want[i] for i in range(len(sizes)) if i not in open_)
            share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
            full = {i for i in open_ if share[i] > 3 * sizes[i]}
            for i in full or open_:
                want[i] = 3.0 * sizes[i] if full else share[i]
            open_ = open_ - full if full else set()
        table = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(dict(zip(names, want)))


def test_text_measures_equal_brute_force(docs, rows, nothing):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        filled = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        twice = {k + j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(own), sum(map(len, own)), len(filled) - len(set(filled)), len(twice))
    assert quality.judge_quality(nothing).count() == 0


def test_votes_find_the_accurate_rules(spark):
    rng = random.Random(5)
    truth = [rng.random() < 0.7 for _ in range(4000)]
    vote = lambda good, right: (1 if good == (rng.random() < right) else -1) if rng.random() < 0.9 else 0
    made = spark.createDataFrame([(int(g), *(vote(g, p) for p in (0.95, 0.9, 0.85, 0.55))) for g in truth], "good int, a int, b int, c int, d int")
    model = quality.fit_votes(made, ["a", "b", "c", "d"])
    right = made.where((model.posterior() >= 0.5).cast("int") == F.col("good")).count()
    assert right > 0.93 * 4000 and model.good == pytest.approx(0.7, abs=0.05)


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(9)
    insults = ["grumbleface", "zorkhead", "blivet"]  # invented insults

    def text(bad):
        found = words(rng, rng.randint(20, 80)).split()
        for _ in range(3 * bad):
            found.insert(rng.randrange(len(found)), rng.choice(insults))
        return " ".join(found)

    labels = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [text(y) for y in labels]
    model = toxicity.fit_toxicity(texts[:400], labels[:400])
    held = spark.createDataFrame([(i, t) for i, t in enumerate(texts)][400:], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(held, model).collect()}
    assert sum((scores[i] >= 0.7) == bool(labels[i]) for i in scores) >= 0.97 * len(scores)
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    run = lambda bad: "".join(words(rng, 60).split()) + "zorkhead" * bad + "".join(words(rng, 60).split())  # made-up text without spaces
    runs = [run(y) for y in labels]
    scores = toxicity._scorer(toxicity.fit_toxicity(runs[:400], labels[:400]))(runs[400:])
    assert np.mean((scores >= 0.7) == np.array(labels[400:], bool)) >= 0.97
    assert all(0 <= r.score < 0.7 for r in toxicity.score_toxicity(docs.where("text is null or text = ''"), toxicity.fit_toxicity([], [])).collect())


def test_toxicity_follows_the_share_of_all_labelled_texts(spark):
    rng = random.Random(12)
    labels = [int(i % 5 == 0) for i in range(500)]
    texts = [words(rng, 30) + (" zorkhead" if rng.random() < (0.9 if y else 0.1) else "") for y in labels]  # an invented insult
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    some, kinds, weights = toxicity.labelled_examples(docs, known, per_class=100)
    assert Counter(kinds) == {0: 100, 1: 100} and sum(weights) == 500
    copied = [(t, y) for t, y, w in zip(some, kinds, weights) for _ in range(int(w))]
    assert toxicity.fit_toxicity(some, kinds, weights).bias == pytest.approx(toxicity.fit_toxicity(*map(list, zip(*copied))).bias)


def test_language_by_cross_parsing(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "ro", "mun"], "bb": ["schle", "ing", "wor"]}
    text = lambda k: " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20))
    model = language.fit_languages({k: [text(k) for _ in range(50)] for k in kinds})
    made = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 20)] + [(100, None, "und"), (101, "12 !?", "und"), (102, "", "und")]
    found = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(made, "doc_id long, text string, lang string"), model).collect()}
    assert all(found[i].lang_pred == k and 0 <= found[i].score <= 1 for i, _, k in made)


def test_phrases_equal_brute_force():
    rng = random.Random(4)
    references = ["".join(rng.choices(letters, k=60)).encode() for letters in ("abc", "abd", "c")]
    texts = ["".join(rng.choices("abcde", k=rng.randint(0, 40))).encode() for _ in range(200)] + [references[0] * 9]
    found = language.PhraseCounter(references)(texts)
    for text, row in zip(texts, found):
        for reference, phrases in zip(references, row):
            count, at = 0, 0
            while at < len(text):
                end = min(len(text), (at // language.STRETCH + 1) * language.STRETCH)
                size = next((k for k in range(end - at, 0, -1) if text[at : at + k] in reference), 1)
                count, at = count + 1, at + size
            assert phrases == count


def test_sketches_recover_differences():
    rng = random.Random(6)
    sentences = [words(rng, 5) for _ in range(900)]
    one = [". ".join(sentences[:n]) for n in (1, 30, 600)] + ["", None]
    two = [". ".join(sentences[5:n]) for n in (9, 35, 900)] + ["", "x"]
    units = [(Counter(sketches.paragraphs(a)), Counter(sketches.paragraphs(b))) for a, b in zip(one, two)]
    differ = [(a - b).total() + (b - a).total() for a, b in units]
    a, b = sketches.Digests(one), sketches.Digests(two)
    assert sketches.differences(a, b).tolist() == differ
    assert sketches.likeness(a, a).tolist() == [1.0] * 5 and sketches.likeness(a, b)[4] == 0
    assert sketches.fingerprints(a) == sketches.fingerprints(sketches.Digests(one))


def test_token_counts_follow_edits():
    ids, rng = TokenIds(read_ranks()), random.Random(8)
    for start in (words(rng, 600), "", "a  b\n\nc " * 200, "é" * 900):
        text, tree = start, recounting.CountTree(start, ids)
        for _ in range(40):
            at, length, new = rng.randint(0, len(text) + 3), rng.choice([0, 1, 7, 900]), rng.choice(["", " ", "\n", "x", words(rng, 9), " y "])
            tree.replace(at, length, new)
            text = text[:at] + new + text[at + length :]
            assert (tree.total, tree.chars[1]) == (len(ids.whole(text)) // 4, len(text))


def test_repeated_lines(spark, nothing):
    made = [(1, "Same  line here\nother words"), (2, "x\nsame line HERE"), (3, None), (4, "same line here\nsame line here")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    gone = lines.repeated_units(docs, least_words=2)
    assert sorted(map(tuple, gone.collect())) == [(2, 2, 16, 1, 0), (4, 0, 14, 1, 0), (4, 15, 29, 1, 0)]
    assert {r.doc_id: r.text for r in lines.without_units(docs, gone).collect()} == {1: made[0][1], 2: "x\n", 3: None, 4: "\n"}
    assert lines.repeated_units(nothing).count() == 0


def test_sentences_repeated_inside_long_lines_are_listed(spark, monkeypatch):
    shared = "The same passage stands in both lines."
    made = [(1, f"One start here. {shared} One end."), (2, f"Another start! {shared} Another end."), (3, shared)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    for share in (lines.CROWDED, 2):
        monkeypatch.setattr(lines, "CROWDED", share)
        gone = lines.repeated_units(docs)
        assert sorted(map(tuple, gone.collect())) == [(2, 15, 15 + len(shared), 1, 16), (3, 0, len(shared), 1, 16)]
    overlapping = spark.createDataFrame([(2, 0, 30), (2, 15, 20), (2, 28, 40)], "doc_id long, start long, stop long")
    assert {r.doc_id: r.text for r in lines.without_units(docs, overlapping).collect()}[2] == made[1][1][40:]


def test_short_repeated_lines_are_listed(spark, tmp_path):
    made = [(1, "Read more\nHome"), (2, "home\n\n \nread  more")]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, queries.repeated_lines(spark, str(tmp_path)).collect())) == [(2, 0, 4, 1, 10), (2, 8, 18, 1, 0)]
