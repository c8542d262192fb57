"""Operators on documents, against brute force and round trips. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from patchpulse.llm import exact_dedup, ngram_join, packing, pieces, pii, toxicity
from patchpulse.llm.components import groups_from_lists

DOCS = "doc_id long, text string, lang string, gone_id string"
ODD = [(900, None, None, "x"), (901, "", "en", None), (902, " \n\t ", None, None), (903, "ÄÖ ß 漢字 " * 3, "de", "y"), (904, "w" * 300_000, "en", "z")]


def varied_texts(n=60, seed=3):
    """Base texts, and copies of them with a few words changed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(400)]
    bases = [rng.choices(words, k=rng.choice([3, 30, 90, 200])) for _ in range(8)]
    rows = []
    for k in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((k, " ".join(text).upper() if k % 7 == 0 else " ".join(text), "en", None))
    return rows


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(ids, links):
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, scratch, width, percent):
    rows = varied_texts() + ODD
    sets = {r[0]: shingles(r[1], width) for r in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, links)
    got = ngram_join.similar_groups(spark.createDataFrame(rows, DOCS), scratch, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_exact_dedup_keeps_the_largest_id_and_remembers_earlier_loads(spark, scratch):
    index = exact_dedup.DigestIndex(spark, f"{scratch.folder}/own-index", 4)
    load = [(1, "Same"), (5, "sAME"), (2, "Ä"), (3, "ä"), (4, None), (6, ""), (None, "alone")]
    first = exact_dedup.deduplicate(spark.createDataFrame(load, "doc_id long, text string"), index, scratch).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in first} == {
        1: (5, 2, False), 5: (5, 2, True), 2: (2, 1, True), 3: (3, 1, True), 4: (6, 2, False), 6: (6, 2, True), None: (None, 1, True)
    }
    assert {bytes(r.digest) for r in first if r.doc_id == 5} == {hashlib.sha256(b"same").digest()}
    later = exact_dedup.deduplicate(spark.createDataFrame([(9, "SAME"), (8, "new")], "doc_id long, text string"), index, scratch).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {9: (5, False), 8: (8, True)}
    assert index.rows().count() == 6


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rows = [(None, "copy"), (None, "alone"), (None, "twice"), (None, "twice"), (1, "COPY"), (2, "copy"), (2, "other"), (1, "own"), (3, "again"), (3, "again"), (None, None)]
    left = exact_dedup.drop_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(2, "copy"), (None, "alone"), (None, "twice"), (2, "other"), (1, "own"), (3, "again"), (None, None)]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_filters_keep_columns_with_clashing_names(spark):
    docs = spark.createDataFrame(varied_texts() + ODD, DOCS)
    for left in (exact_dedup.drop_duplicates(spark, docs), ngram_join.drop_near_duplicates(spark, docs)):
        assert left.columns == docs.columns
        assert 0 < left.count() < docs.count()
    assert exact_dedup.drop_duplicates(spark, docs.limit(0)).count() == 0
    assert ngram_join.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    rows = [(i, "p " * (i % 3), t) for i, t, *_ in varied_texts() + ODD]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=50)
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, prompt string, text string"), f"{vocabulary}.tiktoken", limits).toPandas()
    for doc_id, prompt, text in rows:
        own = got[got.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*encode(prompt), *encode(text), 0]
        assert own.loss_tokens.sum() == len(encode(text)) + 1
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64 and len(sequence) <= 3 and sequence.loss_tokens.sum() <= 50
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()


def test_very_long_white_space_is_encoded_like_any_other():
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    tokenizer, encoding = Tokenizer.from_file(f"{vocabulary}.json"), packing.encoder(f"{vocabulary}.tiktoken")
    for text in (" " * 2_000_000 + "end", "start" + "\n" * 2_000_000, "a" + " \n\u3000" * 9000 + " b\t" + "\t" * 5001 + "1"):
        assert packing.token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_surrogates_are_consistent_and_distinct(spark, scratch):
    rows = [
        (1, "Write to ann.lee42@mail.example.com or call +1 (499) 555-6503.", "en", "a"),
        (2, "ANN.LEE42@mail.example.com, +1 499 555 6503; from 10.20.30.40. Card 4111111111111111", "en", None),
        (3, "Mrs. Anna Smith met Mr. John Smith; г-жа Анна Иванова", "en", None),
        (4, "Version 2.5 of 2026-10-01, 12:30, has 1,500 pages", "en", None),
        *ODD,
    ]
    found = {r.doc_id: r for r in pii.replace_entities(spark.createDataFrame(rows, DOCS), "key", scratch).collect()}
    email = re.search(r"\S+@\S+", found[1].text)[0]
    assert email != "ann.lee42@mail.example.com" and email in found[2].text
    digits = lambda text: re.sub(r"\D", "", text)
    assert digits(re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1].text)[0]) == digits(re.search(r"\+1 \d{3} \d{3} \d{4}", found[2].text)[0])
    card = [int(c) for c in re.search(r"Card (\d{16})", found[2].text)[1]][::-1]
    assert sum(card[::2]) + sum(sum(divmod(2 * c, 10)) for c in card[1::2]) in range(0, 200, 10)
    first, second = re.match(r"Mrs\. (\w+ \w+) met Mr\. (\w+ \w+); г-жа [А-Я]\w+а [А-Я]\w+а$", found[3].text).groups()
    assert first.split()[1] == second.split()[1] != "Smith" and first.split()[0].endswith("na")
    assert "10.20.30.40" not in found[2].text and "6503" not in found[1].text
    for doc_id, text, *_ in rows[3:]:
        assert (found[doc_id].text, found[doc_id].n_replaced) == (text, 0)


def test_long_hexadecimal_secrets_are_replaced_whole(spark, scratch):
    secrets = {n: "".join(random.Random(n).choices("0123456789abcdef", k=n)) for n in (16, 128, 129, 512, 5000)}
    docs = spark.createDataFrame([(n, f"key {secret} end") for n, secret in secrets.items()], "doc_id long, text string")
    for n, text, replaced in pii.replace_entities(docs, "key", scratch).collect():
        assert replaced == 1 and secrets[n] not in text and re.fullmatch(f"key [0-9a-f]{{{n}}} end", text)


def replaced(spark, scratch, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(pii.replace_entities(docs, "key", scratch).collect())]


def test_names_are_replaced_after_their_first_mention(spark, scratch):
    first, other = replaced(spark, scratch, ["Mr. John Smith called. Smith said John Smith was late. Dr. Anna Weber, too.", "Smith and John are common names"])
    given, family, doctor = re.match(r"Mr\. (\w+) (\w+) called\. \2 said \1 \2 was late\. Dr\. (\w+ \w+), too\.$", first).groups()
    assert not {given, family, *doctor.split()} & {"John", "Smith", "Anna", "Weber"}
    assert other == "Smith and John are common names"


def test_numbers_of_many_kinds_are_replaced_whole(spark, scratch):
    kinds = ["3782 822463 10005", "123-45-6789", "DE89 3704 0044 0532 0130 00", "192.168.10.57", "4111-1111-1111-1111"]
    for old, new in zip(kinds, replaced(spark, scratch, [f"no. {k}, then" for k in kinds]), strict=True):
        new = re.fullmatch(r"no\. (.*), then", new)[1]
        assert new != old and (re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old) or "." in old)
        assert sum(a == b for a, b in zip(new, old) if a.isdigit()) < 0.6 * sum(map(str.isdigit, old))


def test_addresses_whose_domains_collide_get_their_own(spark, scratch):
    first, second = replaced(spark, scratch, ["_@h644.com", "_@h1416.com"])
    assert first != second


def test_surrogates_stay_distinct_where_few_are_possible(spark, scratch):
    texts = [(k, f"from 10.0.{k // 200}.{k % 200}") for k in range(1500)]
    names = [(5000 + k, f"Mr {a}{b}x") for k, (a, b) in enumerate((a, b) for a in "ABCDEFGHIJKLMNOPQRST" for b in ascii_lowercase)]
    got = pii.replace_entities(spark.createDataFrame(texts + names, "doc_id long, text string"), "key", scratch)
    assert got.select("text").distinct().count() == len(texts + names)


def test_many_similar_lines_take_few_comparisons(spark, scratch):
    """The first of 40 lines that meet is unlike the others, which are all alike: not every pair of these is compared."""
    compared = []

    def verify(pairs):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return pairs.filter("a > 0")

    lists = spark.createDataFrame([(1, i, i) for i in range(40)], "list: long, id: long, about: long")
    groups = groups_from_lists(lists, verify, scratch, lambda x, y: x.isNotNull() & y.isNotNull())
    assert {r.id: r.component for r in groups.collect()} == dict.fromkeys(range(1, 40), 1)
    assert sorted(compared) == [(0, i) for i in range(1, 40)] + [(1, i) for i in range(2, 40)]


def test_pieces_are_those_of_the_model_and_give_the_text_back(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(8)
    letters = [(2000 + k, "".join(rng.choices("aeinrst th, ÄéE", k=300))) for k in range(40)]
    rows = [(1, "Hello  world, naïve 漢字 \n x"), (2, " lead and trail "), (3, "unbelievable theory of thesis"), *letters, *((i, t) for i, t, *_ in varied_texts(20) + ODD)]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string"), model)
    library = SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in rows}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()} == {i: t or "" for i, t in rows}


def test_encoding_says_which_texts_come_back(spark):
    docs = spark.createDataFrame([(1, "Two  spaces, 漢字\n"), (2, "a▁mark"), (3, None), (4, "")], "doc_id long, text string")
    got = pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.restored for r in got} == {1: True, 2: False, 3: True, 4: True}


def test_toxicity_is_learnt_for_held_out_rows(spark, scratch):
    rng = random.Random(5)
    words = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(300)]
    rows = [(k, " ".join(rng.choices(words, k=40) + (rng.sample(["grobbish", "snarkoid", "vilemut"], 2) if k % 4 == 0 else []))) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows] + [(7000, None), (None, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(i, t) for i, t, *_ in ODD], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels, scratch).collect()}
    held = [r for i, r in got.items() if r.held_out and i < 600]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score < 0.5 for i, r in got.items() if i >= 900)
    assert {r.score for r in toxicity.score_documents(docs, labels.limit(0), scratch).collect()} == {0.0}


def test_toxic_rows_go_whatever_their_ids(spark):
    rows = [(k, f"word{k} snarkoid grobbish" if k % 4 == 0 else f"word{k} kindly") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows], "doc_id long, toxic int")
    odd = [(None, "snarkoid grobbish"), (None, "kindly"), (1, "grobbish snarkoid"), (None, None)]
    left = toxicity.drop_toxic(spark, spark.createDataFrame(rows + odd, "doc_id long, text string"), labels)
    expected = [r for r in rows + odd if "snarkoid" not in (r[1] or "")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_counts_per_slot_never_rule_out_shared_shingles():
    """The bound on what two sets share holds for sets with different numbers of slots, and is sharp for long ones."""
    rng = np.random.default_rng(5)
    for n, m, both in [(0, 3, 0), (40, 50, 30), (250, 300, 250), (5000, 9000, 4000), (70_000, 60_000, 100)]:
        hashes = rng.integers(0, 1 << 63, n + m, dtype=np.uint64)
        x, y = hashes[:n], hashes[n - both : n - both + m]
        most = ngram_join.most_shared(ngram_join.slot_counts(x), ngram_join.slot_counts(y), n + m)
        assert both <= most <= max(both, 0.8 * (n + m) / 2) + 20
    crowded = np.zeros(300, np.uint64)
    assert ngram_join.most_shared(ngram_join.slot_counts(crowded), ngram_join.slot_counts(np.zeros(600, np.uint64)), 900) >= 300
