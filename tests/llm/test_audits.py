"""Quality votes, filter audits and manifests, against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby, permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchpulse.llm import filter_audit, manifest, quality

ODD = [None, "", " \n\t ", "a a a a", "ÄÖ ß 漢字\u00a0x " * 3, "w" * 300_000, "same line\n\nsame line\r\nsame line", "one two three four"]


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_measures_equal_brute_force():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["ab ", "c ", "#x\n", "É! ", "d|\t"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in texts:
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        inside = {k + i for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for i in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        copies = sum(line in lines[:k] for k, line in enumerate(lines))
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert quality.measured(text)[:5] == (len(own), sum(map(len, own)), symbols, copies, len(inside))


def test_votes_find_bad_texts_without_labels(spark, scratch):
    rng = random.Random(2)
    known = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(500)]
    prose = lambda n: " ".join(w + rng.choice(["", "", "", ",", "."]) for w in rng.choices(known, k=n))
    junk = [lambda t: re.sub(r"\s", "### ", t), lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | ")]
    rows = [(k, rng.choice(junk)(prose(150)) if k % 9 == 0 else prose(rng.randrange(60, 400))) for k in range(900)]
    found = quality.quality(spark.createDataFrame(rows + [(None, t) for t in ODD], "doc_id long, text string"), scratch)
    got = {r.doc_id: r.quality for r in found.where("doc_id is not null").collect()}
    assert all((got[k] < 0.5) == (k % 9 == 0) for k in range(900))
    assert found.count() == 900 + len(ODD)
    assert quality.quality(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0


def test_label_model_finds_accuracies():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    right = np.array([[0.95, 0.9], [0.9, 0.7], [0.85, 0.8], [0.9, 0.9]])  # for good and for bad texts
    says_good = np.where(good[:, None], rng.random((len(good), 4)) < right[:, 0], rng.random((len(good), 4)) >= right[:, 1])
    votes, counts = np.unique(np.where(rng.random(says_good.shape) < 0.1, 0, 2 * says_good - 1), axis=0, return_counts=True)
    _, up, down = quality.label_model(votes, counts)
    assert up == pytest.approx(np.log(right[:, 0] / (1 - right[:, 1])), abs=0.5)
    assert down == pytest.approx(np.log((1 - right[:, 0]) / right[:, 1]), abs=0.5)


def test_audit_equals_a_run_of_every_order(spark, scratch):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "b", ""]), rng.random() < 0.4, rng.random() < 0.2) for k in range(300)] + [(300, "clean", True, True)]
    failed = {f: {k for k in range(300) if rng.random() < share} for f, share in zip("WXYZ", (0.5, 0.3, 0.1, 0))}
    failing = {f: spark.createDataFrame([(k,) for k in ids], "row long") for f, ids in failed.items()}
    got = filter_audit.audit(spark.createDataFrame(rows, "row long, part string, good boolean, toxic boolean"), failing, scratch).collect()
    expected, shares = {}, Counter()
    for order in permutations("WXYZ"):
        for part in ("a", "b", "", "clean"):
            left = {r[0]: r for r in rows if r[1] == part}
            everyone = set(left)
            for step, f in enumerate(order, 1):
                gone = [left.pop(k) for k in failed[f] & left.keys()]
                only = {k for k in failed[f] & everyone if sum(k in s for s in failed.values()) == 1}
                redundant = len(failed[f] & everyone) - len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), redundant, len(only), sum(r[2] for r in gone), sum(r[3] for r in gone))
                shares[part, f] += len(gone)
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == expected
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def test_filters_and_copies_in_odd_documents(spark, tmp_path):
    texts = [*ODD, "Word " * 250, " ".join(map(str, range(250))), " ".join(map(str, range(250)))]
    docs = [(k, t, "s" if k % 2 else None) for k, t in enumerate(texts)] + [(None, "a a a a", "s"), (3, "a a a a", "s")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(8, 1, 0), (8, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.audited_documents(spark, str(tmp_path)).where("filter_order = 'EDCBA'")
    totals = {r.step: (r.removed, r.redundant, r.good_lost) for r in got.groupBy("step").agg(*[F.sum(c).alias(c) for c in ("removed", "redundant", "good_lost")]).collect()}
    fails = {"E": 0, "D": 0, "C": 0, "B": 0, "A": 0}
    seen = set()
    for _, text, _ in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        text, own = text or "", words(text)
        fails["A"] += len(own) < 200
        fails["B"] += 100 * len(set(own)) < 50 * len(own)
        fails["C"] += 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
        fails["D"] += bool(re.search("[#$%&*|]", text))
        fails["E"] += text in seen
        seen.add(text)
    assert {k: totals[k][0] + totals[k][1] for k in totals} == dict(enumerate(fails.values(), 1))
    assert sum(t[2] for t in totals.values()) == 1


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root above some leaves, and what stands beside the path of each."""
    paths, spans, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        above, wider = [], []
        for start in range(0, len(level), 8):
            run = level[start : start + 8]
            for k in range(len(run)):
                for leaf in spans[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(hashed(*run))
            wider.append(sum(spans[start : start + 8], []))
        level, spans = above, wider
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"en": 600, None: 65, "de": 64, "ß": 9, "fr": 8, "Z": 1}, {"en": 1}, {}, {c: 1 for c in "abcdefghij"}])
def test_manifest_equals_a_tree_made_by_hand(spark, scratch, sizes):
    ids = iter(random.Random(6).sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), name, hashed(name or "", str(k)), "extra") for name, n in sizes.items() for k in range(n)]
    got = manifest.manifest(spark.createDataFrame(rows, "doc_id long, tree string, leaf string, lo string"), scratch).collect()
    expected, ordered = {}, sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    trees = [[r[2] for r in group] for _, group in groupby(ordered, key=lambda r: r[1])]
    if trees:
        roots = [tree(leaves) for leaves in trees]
        root, above = tree([r for r, _ in roots])
        paths = [path + upper for (_, own), upper in zip(roots, above) for path in own]
        subroots = [r for (r, _), leaves in zip(roots, trees) for _ in leaves]
        expected = {r[0]: (*r[1:], subroot, root, path) for r, subroot, path in zip(ordered, subroots, paths)}
    assert {r[0]: (*r[1:6], [tuple(p) for p in r.path]) for r in got} == expected


def test_proofs_find_changed_texts(spark, tmp_path):
    docs = [(k, f"{'Text' if k % 2 else 'text'} ä{k}" if k % 5 else None, "en", "s", None) for k in range(40)] + [(None, "Text", None, None, 4)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in manifest.document_proofs(spark, str(tmp_path)).collect()}
    assert got[1].leaf == hashed("1:1", "1:s", "2:en", "-", "8:Text ä1")
    tampered = {k for k in range(40) if k % 2 and k % 5 and crc32(str(k).encode()) % 3 == 0}
    assert {k for k, r in got.items() if not r.verified} == tampered != set()
    assert len({r.root for r in got.values()}) == 1 and got[None].verified
