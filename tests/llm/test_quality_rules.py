"""Quality rules against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from roadscope.llm import quality_rules
from tests.llm.helpers import SCHEMA, documents


def figures(text: str | None) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen: dict[tuple, list[int]] = {}
    for i in range(len(found) - 7):
        seen.setdefault(tuple(found[i : i + 8]), []).append(i)
    repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t", "a b c d e f g h", "x " * 9, "tab\tand\x0bline\r\n#*$%&|<>", "é 𝒳 y\n" * 3]
    for _ in range(80):
        text = [rng.choice(["ab", "ß", "c", "<d>"]) + rng.choice(["", "1"]) for _ in range(rng.randrange(5, 90))]
        at = rng.randrange(len(text))
        texts.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in [*text, *text[at : at + 12]]))
    return [*texts, "word1 " * 100_000, " ".join(map(str, range(30_000))) * 2]


def test_figures_match_plain_python(spark):
    texts = made_up_texts()
    got = {r.doc_id: r for r in quality_rules.judged(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = figures(text)
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    assert quality_rules.judged(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_of_too_many_texts_are_boilerplate(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(25))
    menu, notice = "HOME | Page one | about us and our many partners in all towns of the region", "All rights reserved"
    texts = [f"{menu.upper() if i % 2 else menu}\n{own(i)}\n{notice}" for i in range(11)]
    texts += [f"{menu}\n{notice}\n" + own(50)[:20], own(60), own(60) + "\n" + notice] + [own(70)] * 15 + [None]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") != 13, F.col("doc_id")))
    got = {r.doc_id: r.kept for r in quality_rules.judged(docs, most_documents=10).collect()}
    # Copies of one text don't make its lines boilerplate; only the text of menu and notice is depleted.
    assert {i for i, kept in got.items() if not kept} == {11, 29}
    elsewhere = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "t"))
    assert all(r.kept for r in quality_rules.judged(elsewhere).where("n_words > 0").collect())

    left = {r.doc_id: r.text for r in quality_rules.without_boilerplate(docs).collect()}
    assert left[0] == own(0) and left[11] == own(50)[:20] and left[None] == own(60) and left[29] is None and left[20] == own(70)
