"""Ranked search, licence scan and Merkle manifest, each against a plain version over small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm.license_scan import NOTICES, PHRASES, license_notices
from wardline.llm.merkle import addresses, build_manifest, verify
from wardline.llm.ranked_search import Postings, best_rows, ranked_search

#: Columns beyond those that an operator reads have names that it uses inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank long, tree string, place long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \n\t. ", "É é É", "one " * 30_000]


def table(spark, rows):
    made = [(i, t, lang, "web", None if t is None else len(t), 1, "x", 2) for i, t, lang in rows]
    return spark.createDataFrame(made, SCHEMA)


def word_list(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, k):
    counts = [(i, Counter(word_list(t))) for i, t, _ in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 50 + 50 * c.total() * n_docs // n_words
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * length))
                for w in set(word_list(text)) & set(c)
            )
            scores += [(-score, i)] if score and i is not None else []
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("queries", [3, 100])
def test_ranked_search_scores_every_document(spark, queries):
    rng = random.Random(7)
    some = lambda n: " ".join(f"w{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(n))
    docs = [(i, some(rng.randrange(1, 50)), "en") for i in range(300)]
    docs += [(300 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(310, docs[0][1], "en"), (310, docs[0][1], "en"), (None, some(9), "en")]
    items = [(i, some(rng.randrange(1, 12)).upper()) for i in range(8)] + [(8, None), (9, "unheard of"), (10, "ONE é")]
    found = ranked_search(table(spark, docs).repartition(3), spark.createDataFrame(items, "item_id int, text string"), 10, queries)
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, items, 10))
    assert ranked_search(table(spark, []), spark.createDataFrame(items, "item_id int, text string")).isEmpty()
    assert ranked_search(table(spark, docs), spark.createDataFrame([], "item_id int, text string")).isEmpty()


def test_accumulators_stop_without_losing_a_row():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size, terms = int(rng.integers(1, 40)), 6
        gains = rng.integers(0, 9, (terms, size)) * (rng.random((terms, size)) < 0.4) * (10 ** np.arange(terms)[::-1, None] // 100 + 1)
        term, row = np.nonzero(gains)
        first = np.searchsorted(term, np.arange(terms + 1))
        block = Postings(first, row, gains[term, row], gains.max(axis=1), size)
        least = int(rng.integers(0, 3000))
        rows, scores = best_rows(block, np.arange(terms), 3, least)
        total = gains.sum(axis=0)
        best = np.nonzero(total >= max(least, 1, np.sort(total)[-3] if size >= 3 else 0))[0]
        assert set(best) <= set(rows) and scores.tolist() == total[rows].tolist()


def test_licence_names_and_retyped_notices(spark):
    notices = list(NOTICES)
    rng, rows, planted = random.Random(5), [], {}
    filler = lambda: " ".join(rng.choice(["the", "ünder", "license", "of", "software", "cc", "by", "mit", "gnu"]) for _ in range(30))
    for i in range(60):
        notice = rng.choice(notices)
        typed = list(notice)
        # Made up: typing errors, at most as many as the notice allows.
        for place in rng.sample(range(1, len(typed) - 1), len(typed) // 12):
            typed[place] = rng.choice(["", "q", typed[place] + "q"])
        text = "".join(typed).upper().replace(" ", ",\n ")
        before = filler() + ". "
        planted[i] = (NOTICES[notice], len(before), len(before) + len(text))
        rows.append((i, f"{before}{text}. {filler()}", "en"))
    rows += [(100 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(100, None, None), (None, "CC-BY", None)]
    found = license_notices(table(spark, rows)).collect()
    assert sorted(map(named, rows), key=str) == sorted(((r.doc_id, r.n_words, sorted(map(tuple, r.phrases))) for r in found), key=str)
    for row in found:
        if row.doc_id in planted:
            label, start, end = planted[row.doc_id]
            hits = [n for n in row.notices if n.label == label and n.start < end and n.end > start]
            assert hits and abs(hits[0].start - start) <= 12 and abs(hits[0].end - end) <= 12
        else:
            assert row.notices == []


def named(row):
    """doc_id, number of words, and where the words of licence names stand."""
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
    names = [(name.split(), label) for name, label in PHRASES.items()]
    return row[0], len(w), sorted((label, k) for name, label in names for k in range(len(w)) if w[k : k + len(name)] == name)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def merkle(rows):
    """{doc_id: (leaf, subroot, root, siblings)}, by plain pairing of neighbours."""
    leaf, way, groups = {}, defaultdict(list), defaultdict(list)
    for i, text, lang in rows:
        fields = (i, "web", lang, None if text is None else len(text), text)
        leaf[i] = digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))
        groups[lang].append(i)

    def top(nodes):
        while len(nodes) > 1:
            pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
            for pair in pairs:
                for own, other in zip(pair, pair[::-1]):
                    for i in own[1]:
                        way[i] += [other[0]] if len(pair) == 2 else []
            nodes = [(digest(*(d for d, _ in pair)), [i for _, ids in pair for i in ids]) for pair in pairs]
        return nodes[0]

    subroots = [top([(leaf[i], [i]) for i in sorted(groups[lang])]) for lang in sorted(groups, key=lambda x: (x is not None, x or ""))]
    root = top(subroots)[0]
    return {i: (leaf[i], subroot, root, digest(*way[i])) for subroot, ids in subroots for i in ids}


def test_every_row_is_proved_and_changes_are_noticed(spark):
    rng = random.Random(2)
    # One group holds most rows; others have one row, an odd number, or no name.
    rows = [(i, f"text {i}", "en") for i in rng.sample(range(1000), 333)]
    rows += [(1000, None, "é"), (1001, "", None), (1002, "x" * 300_000, None), *((1010 + i, "same", "de") for i in range(17))]
    docs = table(spark, rows).repartition(5)
    changed = docs.where("doc_id <> 1001").withColumn("text", F.when(F.col("doc_id") % 5 > 0, F.col("text")).otherwise("other"))
    found = {r.doc_id: r for r in verify(build_manifest(docs, height=2), changed).collect()}
    plain = merkle(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in found.items()} == plain
    texts = {i: t for i, t, _ in rows}
    assert {i for i, r in found.items() if not r.verified} == {i for i in texts if i % 5 == 0} | {1001}
    assert found[1001].folded_root is None
    assert {r.folded_root for r in found.values() if r.verified} == {plain[1000][2]}


def test_manifest_of_repeated_rows_and_of_none(spark):
    twice = table(spark, [(1, "a", "en"), (1, "a", "en"), (1, "b", "en"), (None, "c", None)])
    assert [r.verified for r in verify(build_manifest(twice), twice).collect()] == [True] * 4
    assert verify(build_manifest(table(spark, [])), twice).isEmpty()


def test_subtrees_are_stored_from_the_middle():
    assert [level.tolist() for level in addresses(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    for levels in range(1, 12):
        assert sorted(np.concatenate(addresses(levels)).tolist()) == list(range(2**levels - 1))
