"""Quality rules for web text: word and line figures per document, and lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written

SPACE, NO_SPACE = r"[ \t-\r]", r"[^ \t-\r]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8  # words
LEAST_WORDS = 20
MOST_REPEATED_PCT = 30
MOST_DOCUMENTS = 10  # a line in more different texts of one host is boilerplate
LEAST_LEFT = 0.3  # share of a text's characters that must be left without boilerplate


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though ``body`` may use it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: whatever stands between white space."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def repeated_window_words(found: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes.  Most texts repeat none, which the
    number of distinct hashes shows; only the others are sorted to find where.
    """
    starts = lambda w: F.when(F.size(w) > WINDOW, F.sequence(F.lit(0), F.size(w) - WINDOW)).otherwise(F.array().cast("array<int>"))
    window = lambda w: lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    hashes = _with(F.transform(found, lambda word: F.xxhash64(word)), lambda w: F.transform(starts(w), window(w)))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))))
        again = lambda s: F.filter(
            s, lambda x, i: (x["hash"] == F.get(s, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(s, F.greatest(i - 1, F.lit(0)))["hash"]))
        )
        begins = F.sort_array(F.transform(_with(placed, again), lambda x: x["start"]))
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        grown = lambda seen, at: F.struct(
            (seen["words"] + at + WINDOW - F.greatest(seen["end"], at)).alias("words"), (at + WINDOW).alias("end")
        )
        return F.aggregate(begins, none, grown, lambda seen: seen["words"])

    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def line_hash(line: Column) -> Column:
    """What lines share that are equal but for case and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(line), f"{SPACE}+", ""))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Word and line figures of every whole text, and its lines as hashes with their number of characters.

    A null text counts as empty.  One pass over the texts, without a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(NO_SPACE)))
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), repeated_window_words(w).alias("n_repeat_words")
    )
    of_lines = lambda l: F.struct(
        (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines"),
        F.transform(l, lambda x: F.struct(line_hash(x).alias("line"), F.char_length(x).alias("chars"))).alias("lines"),
    )
    read = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.unhex(F.md5(text)).alias("text_hash"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"), _with(words(text), of_words).alias("w"), _with(lines, of_lines).alias("l"),
    )
    figures = ["w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words"]
    return read.select("id", "host", "text_hash", *[F.col(c).cast("bigint").alias(c.split(".")[-1]) for c in figures], "l.lines")


def frequent_lines(texts: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """The lines (host, text_hash, line, chars) of each text that too many texts of its host hold.

    ``texts`` is the result of :func:`measured`.  Copies of one text are one
    document here, so a text is not boilerplate for having been copied.  Lines
    are counted by their hash, first in each task; the text with a frequent
    line finds it by a join that adaptive execution splits where a line is in
    very many texts.
    """
    host = F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host")
    lines = texts.select(host, "text_hash", "lines").distinct().select("host", "text_hash", F.inline("lines"))
    lines = written(lines.groupBy("host", "text_hash", "line").agg(F.sum("chars").alias("chars")), "quality-lines")
    documents = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    return lines.join(documents.where(F.col("documents") > most_documents).drop("documents"), ["host", "line"])


def judged(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    most_documents: int = MOST_DOCUMENTS,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """Figures and verdict for every document.

    A document fails for having fewer than ``LEAST_WORDS`` words, for more than
    ``MOST_REPEATED_PCT`` percent of its words in repeated windows, or for being
    depleted: without the lines that more than ``most_documents`` different
    texts of its host hold, less than ``least_left`` of its characters are left.

    Returns one row per input row: ``id_col``, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (the first two rules) and kept.
    Documents without a host are compared with one another.  Ids may be of any
    type, null or repeated; other columns are ignored.
    """
    texts = written(measured(docs, id_col, text_col, host_col), "quality-figures")
    removed = frequent_lines(texts, most_documents).groupBy("host", "text_hash").agg(F.sum("chars").alias("removed"))
    removed = removed.select(F.col("host").alias("_host"), F.col("text_hash").alias("_text_hash"), "removed")
    host = F.coalesce(F.concat(F.lit("="), "host"), F.lit(""))
    found = texts.join(removed, (host == F.col("_host")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    chars = F.aggregate("lines", F.lit(0).cast("bigint"), lambda total, line: total + line["chars"])
    depleted = F.coalesce(chars - F.col("removed") < chars * least_left, F.lit(False))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))
    return found.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
    )


def without_boilerplate(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", most_documents: int = MOST_DOCUMENTS
) -> DataFrame:
    """``docs`` with the lines taken out of their texts that too many texts of the same host hold; all rows and columns stay."""
    frequent = frequent_lines(written(measured(docs, text_col, text_col, host_col).drop("id"), "quality-figures"), most_documents)
    lines = frequent.groupBy(F.col("host").alias("_host"), F.col("text_hash").alias("_text_hash")).agg(F.collect_set("line").alias("_lines"))
    host = F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit(""))
    same = (host == F.col("_host")) & (F.unhex(F.md5(F.col(text_col))) == F.col("_text_hash"))
    left = F.filter(F.split(text_col, "\n"), lambda line: ~F.array_contains("_lines", line_hash(line)))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    return docs.join(lines, same, "left").withColumn(text_col, text).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for all documents."""
    return judged(table(spark, folder, "documents"))
