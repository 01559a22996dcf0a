"""Decontamination and personal data on texts made up for the tests; no address or number is real."""

from __future__ import annotations

import hashlib
import random
import re

from roadscope.llm import decontamination, personal_data
from tests.llm.helpers import SCHEMA, documents


def test_copied_and_edited_items_are_found(spark):
    rng = random.Random(6)
    words = [f"wörd{i}" for i in range(2000)]
    text = lambda n: rng.choices(words, k=n)
    items = [text(30) for _ in range(20)]
    rows, expected = [None, "", "the of and"], set()
    for i in range(120):
        doc = text(rng.randrange(40, 600))
        if i % 3 == 0:
            k = i // 3 % len(items) if i % 2 else 0
            copy = list(items[k])
            for at in rng.sample(range(30), i % 4):
                copy[at] = "edited"
            at = rng.choice([0, len(doc), len(doc) // 2])
            doc[at:at] = copy
            expected.add((len(rows), k))
        rows.append(" ".join(doc).title() + ".")
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (90, None), (91, "the of"), (0, " ".join(items[0]))], "item_id bigint, text string")
    docs = documents(spark, rows)
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    left = decontamination.without_test_items(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(rows) - len({d for d, _ in expected})
    assert decontamination.contaminated(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.where("false")).count() == 0


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    item = [f"term{i}" for i in range(40)]
    edited = ["changed" if i % 5 == 4 else word for i, word in enumerate(item)]
    docs = documents(spark, [" ".join(edited), *[" ".join(item)] * 3])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: r.score for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {0: 0.625, 1: 1, 2: 1, 3: 1}


def test_pairs_are_those_of_aligning_everything(spark):
    # A phrase that every text shares, and copies with up to a third of their words changed.
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    items = [["one", "of", "the", "most", *rng.choices(words, k=rng.randrange(12, 40))] for _ in range(15)]
    texts = []
    for i in range(150):
        copy = [w if rng.random() > i % 7 / 18 else "changed" for w in rng.choice(items)]
        texts.append(" ".join([*rng.choices(words, k=rng.randrange(50)), "one of the most", *copy, *rng.choices(words, k=20)]))
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    every = {(d, i): slow_score(t.split(), item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    every = {pair: score for pair, score in every.items() if score >= 0.5}
    assert found.items() <= every.items() and len(found) >= 0.95 * len(every) > 100


def test_every_shared_sequence_makes_a_candidate(spark):
    rng = random.Random(12)
    often = lambda k: {min(int(rng.expovariate(0.2)), 40) for _ in range(k)}
    items, texts = [often(5) for _ in range(12)], [often(6) for _ in range(300)]
    found = spark.createDataFrame([(i, [*t]) for i, t in enumerate(texts)], "passage_id bigint, seeds array<bigint>")
    sequences = spark.createDataFrame([(i, s) for i, own in enumerate(items) for s in own], "item_id bigint, seed bigint")
    got = decontamination.candidates(found, sequences, key_passages=7).collect()
    assert sorted(map(tuple, got)) == [(t, i) for t in range(300) for i in range(12) if texts[t] & items[i]]


def test_items_in_scripts_without_spaces_are_found(spark):
    items = ["敏捷的棕色狐狸跳过了那只懒惰的狗，然后回家睡觉。", "แมวสีดำนอนอยู่บนเก้าอี้ในห้องครัว", "猫は台所の椅子の上で静かに眠っています"]
    docs = documents(spark, [f"前言{items[0].replace('，', '、')}结尾", f"ก่อน {items[1]}", f"Note: {items[2]}!", "今天的天气很好，我们去公园散步"])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.score) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0, 1), (1, 1, 1), (2, 2, 1)}


def slow_score(passage, item):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / len(item)


def test_alignment_equals_the_plain_table():
    rng = random.Random(7)
    for _ in range(200):
        passage, item = rng.choices("abcd", k=rng.randrange(1, 25)), rng.choices("abcd", k=rng.randrange(1, 15))
        assert decontamination.alignment_score(" ".join(passage), " ".join(item)) == slow_score(passage, item)


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def slow_spans(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits[::-1])) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "@x.y", "_", "1", "12", "255", ".", ".4", "-", " ", "+", "+1", "(", ")", "é", "4111 1111 1111 1111", "10.0.0.1", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert personal_data.pattern_spans(text) == slow_spans(text), text


def test_repeated_values_get_one_label(spark):
    rng = random.Random(9)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} or write a{i}@mail.example.com, item 2024-01-{i % 28 + 1:02} 10:00" for i in range(150)]
    texts += [f"call +1 {(n := number())} now. Again: {n}." for _ in range(30)]
    texts += [None, "", "no data at all", "1" * 50_000, "@" * 50_000, "a" * 200_000, "call (200) 555-0000"]
    got = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:183]):
        base = personal_data.joined(slow_spans(text or ""))
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got[i].spans.split(","))
    assert all(got[i].spans.count("phone:") == 2 and got[i].n_phone == 1 for i in range(150, 180))
    assert all(got[i].spans.count(":") == 4 for i in range(150)) and not got[182].spans
    assert personal_data.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_spans_do_not_depend_on_the_number_of_other_documents(spark):
    text = "call +1 (212) 555-0100 now. Again: (212) 555-0100."
    for others in (100, 10_000):
        rng = random.Random(10)
        number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        texts = [text, *(f"part {number()}" if i % 20 == 0 else f"call +1 {number()} or a{i}@mail.example.com" for i in range(others))]
        got = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).where("doc_id < 2").collect()}
        assert got == {0: "phone:5:22,phone:35:49", 1: ""}, others


def test_every_repeat_of_a_value_gets_its_label(spark):
    texts = [f"call +1 (212) 555-{i:04}." + f" Again: (212) 555-{i:04}." * n for i, n in enumerate([1, 39, 500] + [0] * 50)]
    texts += [f"part (300) 555-{i:04}" for i in range(20)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert [got[i].count("phone:") for i in range(4)] == [2, 40, 501, 1] and not got[60]


def test_the_field_counts_every_mention(spark):
    text = "part 555-0000 7 " * 150 + "a@mail.example.com"
    found = personal_data.document_mentions(documents(spark, [text]))
    field = personal_data.fitted(found)
    assert field.shape[0, 0] > -0.7 > field.shape[0, 1]
