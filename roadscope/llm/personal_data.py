"""Personal data: fixed patterns, completed by a skip-chain conditional random field over each document."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)  # the label of a mention that is no personal data
SAME = float(np.log(1e7))  # log-potential of equal labels for mentions of one value: chance repeats seven digits once in ten million
DOUBT = 0.02  # share of mentions whose label the patterns may have missed, however many there are
SURE = 0.9  # probability from which a mention is added
ROUNDS = 10

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
HINT = re.compile(r"[0-9@]")
MENTION = re.compile(r"[^\s@]+(?:@| at )[^\s@]+|\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All matches of the four patterns by start, then kind; each kind is searched from left to right on its own."""
    if not HINT.search(text):
        return []
    spans = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if 12 <= len(digits := DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGITS.sub("", m[0])) <= 15:
            spans.append((3, m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def mentions(text: str, spans: list[Span]) -> list[tuple[int, int, int, str, int]]:
    """What may be personal data, as (label, start, end, value, shape) by start: the given spans and looser matches outside them.

    Mentions of one value share ``value``: the last seven digits, or the
    address without case and signs.  ``shape`` tells the number of digits and
    which signs stand between them.
    """
    found, taken = [*spans], 0
    rest = iter(sorted((a, b) for _, a, b in spans))
    span = next(rest, None)
    for m in MENTION.finditer(text) if HINT.search(text) else ():
        while span and span[1] <= m.start():
            span = next(rest, None)
        if (not span or span[0] >= m.end()) and m.start() >= taken:
            found.append((NOTHING, m.start(), m.end()))
            taken = m.end()
    rows = []
    for label, start, end in sorted(found, key=lambda s: (s[1], s[0])):
        own = text[start:end]
        digits = DIGITS.sub("", own)
        if "@" in own or " at " in own:
            value, shape = re.sub(r"[\W_]|(?<=\W)at(?=\W)", "", own.lower()), 0
        else:
            value = digits[-7:]
            shape = 1 + min(len(digits), 20) * 8 + (own.count(".") == 3) * 4 + ("(" in own or "-" in own) * 2 + (" " in own)
        rows.append((label, start, end, value, shape))
    return rows


SHAPES = 1 + 21 * 8
MENTION_TYPE = "array<struct<label:int,start:int,end:int,value:string,shape:int>>"


def document_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, mentions) of every whole text; a null text has none."""
    fields = [("label", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("shape", pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in fields]
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            rows = [[dict(zip(names, m)) for m in mentions(t, pattern_spans(t))] for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.struct(fields)))], names=["id", "mentions"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id bigint, mentions {MENTION_TYPE}")


class Field:
    """Potentials of the random field: label by shape, and labels of neighbouring mentions."""

    def __init__(self, counts: np.ndarray, pairs: np.ndarray):
        """From how often each shape has each label, and how often each label follows each other.

        No pattern matches some shapes at all, so however often they are seen
        without a label, ``DOUBT`` remains: potentials follow the rates, not
        the number of mentions.
        """
        size = NOTHING + 1
        counts = counts + 0.2
        self.shape = np.log((1 - DOUBT) * counts / counts.sum(axis=1, keepdims=True) + DOUBT / size)
        by_chance = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0) / max(pairs.sum(), 1)
        self.next = np.log((pairs + 1 + DOUBT * by_chance) / (1 + by_chance))
        self.same = SAME * np.eye(size)

    def marginals(self, labels: np.ndarray, shapes: np.ndarray, follows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probability of each label for each mention, by loopy message passing over all documents at once.

        ``follows`` marks mentions whose predecessor is in the same document.
        Mentions that a pattern found keep their label.  Skip edges join each
        other mention to the first one of its value that a pattern found, or
        else to the first one, so a label reaches every repeat in one step.
        ``values`` are numbered per document.
        """
        alone = self.shape[shapes].copy()
        known = labels != NOTHING
        alone[known] = -1e6  # more than any number of repeats can outweigh
        alone[known, labels[known]] = 0
        after = np.flatnonzero(follows)
        order = np.lexsort((np.arange(len(values)), ~known, values))
        _, begins, group = np.unique(values[order], return_index=True, return_inverse=True)
        first = order[begins[group]]
        again = np.flatnonzero((order != first) & ~known[order])
        left, right = np.r_[after - 1, first[again]], np.r_[after, order[again]]
        edges = np.concatenate([np.tile(self.next, (len(after), 1, 1)), np.tile(self.same, (len(again), 1, 1))])
        source, target = np.r_[left, right], np.r_[right, left]
        edges = np.concatenate([edges, edges.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(left)) + len(left), np.arange(len(left))]
        messages = np.zeros((len(source), alone.shape[1]))
        for _ in range(ROUNDS):
            belief = alone.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + edges
            top = sent.max(axis=1)
            sent = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        belief = alone.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def _graph(rows: list[list[dict]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, shapes, whether the mention before is in the same document, and a number per value and document."""
    numbers: dict[tuple[int, str], int] = {}
    flat = [(m["label"], m["shape"], k > 0, numbers.setdefault((i, m["value"]), len(numbers))) for i, own in enumerate(rows) for k, m in enumerate(own)]
    labels, shapes, follows, values = np.array(flat, np.int64).reshape(-1, 4).T
    return labels, shapes, follows.astype(bool), values


def fitted(found: DataFrame) -> Field:
    """The field of all ``mentions``, counted in their tasks; the counts have a fixed size.

    A mention that no pattern found, but whose value one found elsewhere in
    the document, has an unknown label and is left out.
    """
    size = NOTHING + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, shapes, follows, values = _graph(batch.column(0).to_pylist())
            told = (labels != NOTHING) | ~np.isin(values, values[labels != NOTHING])
            both = follows[1:] & told[1:] & told[:-1]
            places = np.r_[shapes[told] * size + labels[told], (SHAPES + labels[:-1][both]) * size + labels[1:][both]]
            place, n = np.unique(places, return_counts=True)
            yield pa.record_batch([pa.array(place, pa.int64()), pa.array(n, pa.int64())], names=["place", "n"])

    sums = found.select("mentions").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((SHAPES + size) * size)
    counts[sums["place"].to_numpy(np.int64)] = sums["n"].to_numpy(np.float64)
    counts = counts.reshape(-1, size)
    return Field(counts[:SHAPES], counts[SHAPES:])


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in every whole text.

    The patterns' matches always stay.  The field adds looser mentions, such
    as a phone number without its country code, where their shape and the
    labels of the same value elsewhere in the document make a kind at least
    ``SURE``.  It is fitted on the mentions of all documents.

    Returns one row per input row: ``id_col``, n_email, n_ip, n_card, n_phone
    and base_sha256 for the patterns' matches, spans for all.  Positions are
    code points, the end exclusive.  Null texts have no spans; other columns
    are ignored.
    """
    found = written(document_mentions(docs, id_col, text_col), "personal-data")
    field = fitted(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            graph = _graph(rows)
            likely = iter(field.marginals(*graph)[:, :NOTHING] if len(graph[0]) else ())
            out = []
            for own in rows:
                base, every = [], []
                for m, p in zip(own, likely):
                    kind = m["label"] if m["label"] != NOTHING else int(p.argmax())
                    if m["label"] != NOTHING:
                        base.append((kind, m["start"], m["end"]))
                    if m["label"] != NOTHING or p[kind] >= SURE:
                        every.append((kind, m["start"], m["end"]))
                counts = [sum(k == kind for k, *_ in base) for kind in range(len(KINDS))]
                out.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(sorted(every, key=lambda s: (s[1], s[0])))))
            columns = [pa.array(c, pa.int64() if i < len(KINDS) else pa.string()) for i, c in enumerate(zip(*out))]
            yield pa.record_batch([batch.column(0), *columns], names=["id", *names])

    names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    schema = ", ".join(["id bigint", *(f"{n} bigint" for n in names[: len(KINDS)]), "base_sha256 string", "spans string"])
    return found.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(table(spark, folder, "documents"))
