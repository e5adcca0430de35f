"""Pairs of lines that few edits can turn into each other, found by parts that such lines share.

An edit of a word changes two pairs of neighbouring words. So with k edits allowed, of the first
2k + 1 word pairs of each line, in any order that is the same for all lines, near lines have one in
common. Long word pairs come first, as they are rare. One edit of a character changes at most three
word pairs; lines with too few words for that are cut by characters instead.

Lines that share a part are told apart by bits of their words first, and those left by the edits
between them. For that a word is written as one character in each of two ways, by its hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.components import components
from ridelens.operators.joins import broadcast_if_small
from ridelens.sources.workspace import checkpointed

#: What parts words: white space, and the place before each character of a script written without spaces.
BETWEEN_WORDS = r"\s+|(?=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?<=\S)"
#: A character from the first of these scripts on; most lines have none and are split faster.
MAYBE_UNSPACED = r"[\x{e00}-\x{10ffff}]"
HASH_BITS = 48
MARKS = ["mark_0", "mark_1"]


def candidates(every: DataFrame, max_edits: int, min_chars: int, words_per_edit: int) -> tuple[DataFrame, DataFrame]:
    """Lines of ``every`` (line, key) that share parts: (part, key, n, marks), and what :func:`near` needs of each."""
    long = every.filter(F.length("line") >= min_chars).select("key", "line")
    shared = checkpointed(sharing(long, max_edits, words_per_edit))
    keys = broadcast_if_small(shared.select("key").distinct())
    lines = every.join(keys, "key", "left_semi").groupBy("key").agg(F.min("line").alias("line"))
    hashed = lines.withColumn("hashes", F.transform(split_words(F.col("line")), lambda word: F.xxhash64(word))).withColumn("n", F.size("hashes"))
    # Edits of characters lead no further where as many words may differ.
    text = F.when(F.col("n") < (2 * words_per_edit + 1) * max_edits, F.col("line")).alias("text")
    described = checkpointed(hashed.select("key", "n", text, _written("hashes", 0).alias("code"), _written("hashes", 20).alias("code_2"), *_marks("hashes")))
    return shared.join(described.select("key", "n", *MARKS), "key"), described.drop(*MARKS)


def all_links(every: DataFrame, max_edits: int, min_chars: int, words_per_edit: int) -> DataFrame:
    """(a, b) for all different keys a < b of ``every`` (line, key) whose lines are near."""
    shared, described = candidates(every, max_edits, min_chars, words_per_edit)
    return near(_meeting(checkpointed(shared), max_edits, words_per_edit), described, max_edits, words_per_edit)


def connections(every: DataFrame, max_edits: int, min_chars: int, words_per_edit: int) -> DataFrame:
    """(a, b): links between keys of ``every`` (line, key) that connect the same lines as :func:`all_links`.

    Lines are compared with one of those that share a part first; the others only if they aren't in one class yet.
    """
    shared, described = candidates(every, max_edits, min_chars, words_per_edit)
    shared = checkpointed(shared)
    lowest = shared.groupBy("part").agg(F.min("key").alias("a"))
    links = checkpointed(near(shared.join(lowest, "part").filter("a < key").select("a", F.col("key").alias("b")).distinct(), described, max_edits, words_per_edit))
    classes = components(links).withColumnRenamed("node", "key")
    apart = checkpointed(shared.join(classes, "key", "left").withColumn("component", F.coalesce("component", "key")))
    more = _meeting(apart, max_edits, words_per_edit, F.col("x.component") != F.col("y.component"))
    return links.unionByName(near(more, described, max_edits, words_per_edit))


def _meeting(shared: DataFrame, max_edits: int, words_per_edit: int, wanted: Column | None = None) -> DataFrame:
    """(a, b): keys a < b that share a part and may be near."""
    x, y = shared.alias("x"), shared.alias("y")
    fits = (F.col("x.key") < F.col("y.key")) & may_be_near("x", "y", max_edits, words_per_edit)
    met = x.join(y, (F.col("x.part") == F.col("y.part")) & (fits if wanted is None else fits & wanted))
    return met.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()


def may_be_near(a: str, b: str, max_edits: int, words_per_edit: int) -> Column:
    """False only for lines that differ in too many words, by the marks of the rows ``a`` and ``b``; one word changes one bit."""
    apart = sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in MARKS), F.lit(0))
    shorter = F.least(f"{a}.n", f"{b}.n")
    return apart <= F.greatest(2 * F.floor(shorter / words_per_edit), F.lit(3 * max_edits))


def near(pairs: DataFrame, described: DataFrame, max_edits: int, words_per_edit: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose lines are few edits of characters, or of whole words, apart."""
    a, b = (described.select(F.col("key").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in ("n", "text", "code", "code_2"))) for k in "ab")
    allowed = F.floor(F.least("n_a", "n_b") / words_per_edit).cast("int")

    def within(column: str, edits: Column) -> Column:
        return F.call_function("levenshtein", F.col(f"{column}_a"), F.col(f"{column}_b"), edits) >= 0

    by_words = within("code", allowed) & within("code_2", allowed)
    return pairs.join(a, "a").join(b, "b").filter(by_words | F.coalesce(within("text", F.lit(max_edits)), F.lit(False))).select("a", "b")


def _written(hashes: str, shift: int) -> Column:
    """A text of one character for each word, by 19 bits of its hash."""
    codes = F.transform(hashes, lambda h: F.hex(F.shiftright(h, shift).bitwiseAND(0x7FFFF) + 0x10000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(codes, "000"))), "UTF-32")


def _marks(hashes: str) -> list[Column]:
    """Bits of a line in two numbers, of which a word more or less changes one."""

    def mark(chosen: Callable[[Column], Column]) -> Column:
        def changed(bits: Column, h: Column) -> Column:
            return bits.bitwiseXOR(F.call_function("shiftleft", F.shiftright(chosen(h), 40).bitwiseAND(1), F.shiftright(h, 42).bitwiseAND(63).cast("int")))

        return F.aggregate(hashes, F.lit(0).cast("bigint"), changed)

    return [mark(chosen).alias(name) for name, chosen in zip(MARKS, (lambda h: h, F.bitwise_not), strict=True)]


def split_words(line: Column) -> Column:
    return F.when(line.rlike(MAYBE_UNSPACED), F.split(line, BETWEEN_WORDS)).otherwise(F.split(line, r"\s+"))


def sharing(long: DataFrame, max_edits: int, words_per_edit: int) -> DataFrame:
    """(part, key): the parts that different lines of ``long`` (key, line) share, with those lines; near lines share one.

    Copies of a line may repeat in ``long``: their parts are smaller than the texts that finding them would move.
    """
    by_words = max(2 * words_per_edit, 10 * max_edits)
    lines = long.withColumn("words", split_words(F.col("line"))).withColumn("n", F.size("words"))
    edits = F.floor(F.col("n") / words_per_edit).cast("int")
    pairs = F.when(F.col("n") >= by_words, F.greatest(2 * edits + 1, F.lit(3 * max_edits + 1))).when(edits > 0, 2 * edits + 1)
    by_pairs = F.when(pairs.isNotNull(), F.array_distinct(F.slice(F.sort_array(_word_pairs(F.col("words"))), F.lit(1), pairs)))
    by_characters = F.when(F.col("n") < by_words + max_edits, _substrings(F.col("line"), max_edits))
    empty = F.array().cast("array<bigint>")
    found = lines.select("key", F.concat(F.coalesce(by_pairs, empty), F.coalesce(by_characters, empty)).alias("parts"))
    same = Window.partitionBy("part")
    # The outer form, as Spark would compute the parts once more to leave out lines without any.
    parts = found.select("key", F.explode_outer("parts").alias("part")).filter("part IS NOT NULL")
    return parts.select("part", "key", F.min("key").over(same).alias("low"), F.max("key").over(same).alias("high")).filter("low < high").select("part", "key").distinct()


def _word_pairs(words: Column) -> Column:
    """A number for each word and the next one, smaller for longer ones."""

    def number(word: Column, i: Column) -> Column:
        following = F.get(words, i + 1)
        size = F.least(F.octet_length(word) + F.coalesce(F.octet_length(following), F.lit(0)), F.lit(255))
        return F.shiftleft((F.lit(255) - size).cast("bigint"), HASH_BITS).bitwiseOR(F.xxhash64(word, following).bitwiseAND((1 << HASH_BITS) - 1))

    return F.transform(words, number)


def _substrings(line: Column, max_edits: int) -> Column:
    """Hashes of all substrings that can be a segment of a line at most ``max_edits`` characters shorter.

    A line is cut into one segment more than edits are allowed, of the same length but for one character
    more in the last ones. Of the edits, those before a segment bound its shift from the left end, and
    those after it the shift from the right end; the first unchanged segment is found under both bounds.
    """
    n, places = max_edits + 1, []
    for less in range(n):
        for i in range(n):
            places += [(less, i, shift) for shift in range(max(-i, less - max_edits + i), min(i, less + max_edits - i) + 1)]

    def hashed(place: Column) -> Column:
        length, segment = F.length(line) - place["less"], place["segment"]
        short, first_longer = F.floor(length / n).cast("int"), n - F.pmod(length, F.lit(n))
        start = short * segment + F.greatest(segment - first_longer, F.lit(0)) + place["shift"]
        return F.xxhash64(length, segment, line.substr(start + 1, short + (segment >= first_longer).cast("int")))

    return F.transform(F.array(*(F.struct(*(F.lit(x).alias(k) for k, x in zip(("less", "segment", "shift"), p, strict=True))) for p in places)), hashed)
