"""Operators on vectors, pages and conversations. All rows are made up for the tests."""

import numpy as np
import pytest

from patchpulse.llm import chat, topk, urls


@pytest.mark.parametrize("shard", [40, 5000])
def test_top_matches_equal_brute_force(spark, scratch, shard):
    rng = np.random.default_rng(1)
    vectors = {k: rng.normal(size=8).round(1).tolist() for k in range(300)}
    vectors |= {1000: vectors[50], 1001: vectors[50], 1002: [0.5]}
    odd = [(2000, None), (2050, [1.0, None]), (2100, [float("nan")]), (2150, [float("inf")])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = topk.top_matches(rows, "vec_id % 50 = 0", scratch, shard=shard, block=16).collect()
    whole = {k: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 8 - len(v)))).astype(int) for k, v in vectors.items()}
    expected = set()
    for q in (k for k in whole if k % 50 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected
    assert topk.top_matches(rows.limit(0), "vec_id % 50 = 0", scratch).count() == 0


def test_repeated_vectors_take_one_rank(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=4).round(1).tolist()) for k in range(60)]
    search = lambda rows: topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", scratch, shard=20)
    once = sorted(map(tuple, search(rows).collect()))
    assert len(once) == 10
    assert sorted(map(tuple, search(rows + rows[50:51] + 3 * rows[:20]).collect())) == once


def test_longest_rule_decides_and_distrust_follows_links_backwards(spark, scratch):
    rules = spark.createDataFrame([("allow", "good.org/"), ("block", "good.org/ads/"), ("block", "bad.com/")], "verdict string, rule string")
    link = lambda host: f'<a class="x" HREF="https://{host}/page">x</a>'
    rows = [
        (1, "http://WWW.good.org/x?q#f", link("friend.net")),
        (2, "http://good.org/ads/1", None),
        (3, "http://notgood.org/x", ""),
        (4, "https://bad.com/", ""),
        (5, "https://farm.biz/a", link("bad.com")),
        (6, "https://friend.net", link("bad.com")),
        (7, None, None),
        (8, "no scheme", link("bad.com")),
    ]
    got = {r.page_id: tuple(r)[1:] for r in urls.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules, scratch).collect()}
    assert got[1] == ("www.good.org", "/x", "good.org/", "allow")
    assert got[2] == ("good.org", "/ads/1", "good.org/ads/", "block")
    assert got[3] == ("notgood.org", "/x", None, "allow")
    assert got[4] == ("bad.com", "/", "bad.com/", "block")
    assert got[5] == ("farm.biz", "/a", None, "block")
    assert got[6][:3] == ("friend.net", "", None)
    assert got[7] == got[8] == ("", "", None, "allow")


def test_distrust_reaches_hosts_many_links_away(spark, scratch):
    hosts = [f"h{k}" for k in range(15)]
    edges = spark.createDataFrame(list(zip(hosts, hosts[1:])), "source string, target string")
    seeds = spark.createDataFrame([("h14", 0, 1)], "host string, trust long, distrust long")
    got = {r.host: r.distrust for r in urls.host_scores(edges, seeds, scratch).collect()}
    assert got == pytest.approx({f"h{k}": 0.15 * 0.85 ** (14 - k) for k in range(1, 15)} | {"h0": 0.15 * 0.85**14})


def test_snapshots_of_a_longer_conversation_go(spark, scratch):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "<|im_end|> bye"), (None, None)]
    logs = {1: talk[:2], 2: talk[:3], 3: talk, 4: talk, 5: talk[1:3], 6: [("user", "Hi"), ("assistant", "Hey")]}
    rows = [(conv, turn, *said) for conv, turns in logs.items() for turn, said in enumerate(turns)]
    rows += [(3, 0, "user", "Hi"), (None, 0, "user", "lost")]
    rows += [(7, turn, "user", str(turn)) for turn in range(1100)] + [(8, turn, "user", str(turn)) for turn in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): (r.n_turns, r.text) for r in chat.rendered(chat.maximal_conversations(turns, scratch)).collect()}
    assert set(got) == {(3, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)}
    assert got[6, 0][1] == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHey<|im_end|>\n"
    assert got[3, 0][1].count("<|im_end|>") == 4 and sum(got[7, k][0] for k in range(3)) == 1100
