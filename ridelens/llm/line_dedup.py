"""Repeated and nearly repeated lines across documents, by an edit join.

Equal lines meet by their hash. Lines of at least ``min_chars`` characters are also linked if few
insertions, deletions or substitutions turn one into the other: at most ``max_edits`` of characters,
or one of whole words for every ``words_per_edit`` words of the shorter line, so that long lines may
differ in more places. In scripts written without spaces every character counts as a word.

Such lines are found by :mod:`ridelens.llm.near_lines`.

Linked lines form classes; the first line of a class, by document and place, stays. Lines are
compared without white space around them, and blank lines stay. All links are found by Spark's own
expressions; :func:`drop_repeated_lines` needs only the classes, which take fewer comparisons. A null text has no lines; rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm import near_lines
from ridelens.llm.components import components
from ridelens.sources.workspace import checkpointed


def lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no from 0, line, key) of every line that isn't blank."""
    trimmed = F.transform(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")))
    return docs.select("doc_id", F.posexplode(trimmed).alias("line_no", "line")).filter("line <> ''").withColumn("key", F.xxhash64("line"))


def line_classes(docs: DataFrame, max_edits: int = 2, min_chars: int = 30, words_per_edit: int = 10) -> DataFrame:
    """(doc_id, line_no, n_links, first_doc_id, first_line_no, kept) of every line that isn't blank.

    ``n_links`` counts the different lines that are linked directly; the first line is the one that stays.
    """
    every = lines(docs)
    return _classes(every, edit_links(every, max_edits, min_chars, words_per_edit))


def _classes(every: DataFrame, links: DataFrame) -> DataFrame:
    """:func:`line_classes` of the lines ``every``, as ``links`` (a, b) connect their keys."""
    first = every.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    links = checkpointed(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("n_links"))
    groups = components(links).select(F.col("node").alias("key"), "component")
    linked = first.join(degree.join(groups, "key"), "key")
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    near = linked.join(leaders, "component").select("key", F.col("leader").alias("first"), "n_links")
    repeated = first.filter("copies > 1").join(near, "key", "left_anti").select("key", "first", F.lit(0).cast("bigint").alias("n_links"))
    out = every.select("doc_id", "line_no", "key").join(near.unionByName(repeated), "key", "left")
    own = F.struct("doc_id", "line_no")
    out = out.select("doc_id", F.col("line_no").cast("bigint").alias("line_no"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("first", own).alias("first"), F.coalesce(F.col("first") == own, F.lit(True)).alias("kept"))
    return out.select("doc_id", "line_no", "n_links", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").cast("bigint").alias("first_line_no"), "kept")


def edit_links(every: DataFrame, max_edits: int, min_chars: int, words_per_edit: int = 10) -> DataFrame:
    """(a, b) for all different keys a < b of ``every`` (line, key) whose lines are few edits of characters or words apart.

    Different lines that share a part are compared pairwise: being near isn't transitive, so none can stand for another.
    """
    return near_lines.all_links(every, max_edits, min_chars, words_per_edit)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def drop_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 30, words_per_edit: int = 10) -> DataFrame:
    """``docs`` with only the first line of each class left in the texts, and ``n_chars``, if there is one, to match.

    Every document stays, also one whose lines all stand in earlier documents.
    """
    every = lines(docs)
    repeated = _classes(every, near_lines.connections(every, max_edits, min_chars, words_per_edit)).filter("not kept")
    gone = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("line_no").cast("int"))).alias("gone")).select(F.col("doc_id").alias("of"), "gone")
    left = _let(F.split(docs["text"], "\n", -1), lambda found: _without(found, gone["gone"]))
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    out = docs.join(gone, docs["doc_id"] == gone["of"], "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
    return with_length(out)


def _without(items: Column, gone: Column) -> Column:
    """An array without the items at the sorted places ``gone``: the runs between them, put together."""

    def run_after(place: Column, i: Column) -> Column:
        end = F.coalesce(F.get(gone, i), F.size(items))
        return F.slice(items, place + 2, end - place - 1)

    return F.flatten(F.transform(F.concat(F.array(F.lit(-1)), gone), run_after))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew, if it is there."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs
