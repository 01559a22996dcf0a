"""Chat formatting and sharding on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

from roadscope.llm import chat, sharding
from tests.llm.helpers import SCHEMA, documents

# Made-up turns, most of them quoting or imitating the template.
TEXTS = ["", None, "hello", "\\", "\\### x", "### user\nhi\n</turn>\n", "</turn>", "\\\\</turn>\\", "a\n</turn>", "é\n\n", "$1 \\$2", "x " * 50_000]


def test_conversations_read_back(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a: b\n% +", None]), rng.choice(TEXTS), "extra")
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += rows[:5]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted string")
    expected = {}
    for c in {r[0] for r in rows}:
        own = sorted((r[1:4] for r in rows if r[0] == c), key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        trained = "".join(t or "" for _, role, t in own if role == "assistant")
        expected[c] = (len(own), digest("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in own)), len(trained), digest(trained))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(frame).collect()}
    assert got == expected
    assert chat.conversation_digests(frame.where("false")).count() == 0


def test_only_conflicting_turns_are_escaped(spark):
    frame = spark.createDataFrame([("user", "a \\ b #"), ("user", "### a")], "role string, text string")
    assert [r.piece for r in chat.format_turns(frame).collect()] == ["### user\na \\ b #\n</turn>\n", "### user\n\\### a\n</turn>\n"]


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(900)] + [f"copy {i // 3}" for i in range(600)] + ["hot"] * 700 + [None, ""]
    random.Random(2).shuffle(texts)
    got = sharding.sharded(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert all((r.size, r.text_crc32) == (len(t := (texts[r.doc_id] or "").encode()) + 1, zlib.crc32(t)) for r in got)
    places = {}
    for r in got:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(places[f"copy {i}"]) == 1 for i in range(200)) > 180
    assert len([1 for _, n in Counter(r.shard for r in got if texts[r.doc_id] == "hot").items() if n > 50]) <= 4
    assert sharding.sharded(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_do_not_depend_on_the_order_of_rows(spark):
    docs = documents(spark, [f"text {i}" for i in range(60)] + [f"copy {i // 4}" for i in range(80)] + ["hot"] * 90)
    first, second = (sorted(map(tuple, sharding.sharded(d).select("doc_id", "shard", "slot").collect()))
                     for d in (docs, docs.repartition(5, "text")))
    assert first == second


def test_exchanges_keep_every_size():
    rng = random.Random(3)
    wishes = {(a, b): rng.randrange(50) for a in range(5) for b in range(-1, 5)}
    flow = Counter()
    for source, _, first, last, target in sharding.exchange_plan(wishes, 5):
        flow[source, target] += last - first + 1
    assert all(flow[a, b] == flow[b, a] for a, b in [*flow])
