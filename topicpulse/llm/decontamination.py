"""Benchmark items inside texts, also with other numbers, names or units.

Texts and items are brought to templates: numbers, capitalised names within a
sentence and units after a number become placeholders of their type, other
words are lower-cased. Windows of eight template words are joined by their
hash. Where neighbouring windows of an item match in order, the values behind
the placeholders are compared: the same value in the item must stand for the
same value in the text. That tells a question asked anew with other parameters
from words that merely have the same shape.

Capitals don't always mark a name: whole sentences are written in them, and a
first word has one after a colon too. So windows with capitalised words get a
second hash, in which those that the items use as ordinary words count as such.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import BROADCAST_ROWS, text_or_empty
from topicpulse.session import staged

#: Words of a window; items with fewer words are compared whole, down to the least.
WINDOW, LEAST_WORDS = 8, 5
#: Share of an item's windows that a text must hold.
SHARE = 0.5
#: Neighbouring words of an item that are a find whatever their share of it, if all values equal the item's.
PASSAGE = 20
NUMBER, NAME, UNIT = 1, 2, 3
UNITS = ("%", "cm", "dollars", "euros", "feet", "g", "grams", "hours", "inches", "kg", "km", "l", "litres", "m", "meters", "metres", "miles", "minutes", "mm", "percent", "pounds", "s", "seconds", "years")


def _own_step(table: DataFrame, name: str, value: Column, *keep: str) -> DataFrame:
    """``keep`` and a column that later expressions can't compute anew (a generator of one row)."""
    return table.select(*keep, F.explode(F.array(F.struct(value.alias("value")))).alias("_one")).select(*keep, F.col("_one.value").alias(name))


def _split_words(table: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the words of ``text``."""
    # Sentence ends stay with their word, to tell names from first words; so do the parts of a number like 1,200 or 1 200.
    words = F.filter(F.split("text", r"(?!(?<=\d)[ ,]\d{3}(?!\d))[^\p{L}\p{N}%.!?]+"), lambda w: (w >= "0") & ~w.startswith("?") | w.startswith("%"))
    return _own_step(table, "words", words, *keep)


def _plain(word: Column) -> Column:
    return F.lower(F.rtrim(word, F.lit(".!?")))


def _capitalised(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return (word >= "A") & (word < "[") | (word >= "\u00c0") & (first != F.lower(first))


def _codes() -> Column:
    """The template codes of ``words``: a type's number or a word's hash."""
    def code(word: Column, i: Column) -> Column:
        before, plain = F.get("words", i - 1), _plain(word)
        in_sentence = (i > 0) & ~before.endswith(".") & ~before.endswith("!") & ~before.endswith("?")
        return (
            F.when((word >= "0") & (word < ":"), F.lit(NUMBER).cast("bigint"))
            .when(_capitalised(word) & in_sentence, F.lit(NAME).cast("bigint"))
            .when((i > 0) & (before >= "0") & (before < ":") & plain.isin(*UNITS), F.lit(UNIT).cast("bigint"))
            .otherwise(F.xxhash64(plain))
        )

    return F.transform("words", code)


def _without_names(ordinary: list[int] | None = None) -> Column:
    """``codes`` with names read as words: all of them, or those whose hash is in ``ordinary``."""
    def code(known: Column, i: Column) -> Column:
        word, before = F.get("words", i), F.get("words", i - 1)
        unit = (before >= "0") & (before < ":") & _plain(word).isin(*UNITS)
        as_word = F.when(unit, F.lit(UNIT).cast("bigint")).otherwise(F.xxhash64(_plain(word)))
        read = as_word if ordinary is None else F.when(unit | F.xxhash64(_plain(word)).isin(ordinary), as_word).otherwise(known)
        return F.when(known == NAME, read).otherwise(known)

    return F.transform("codes", code)


def _windows(sizes: list[int]) -> Column:
    """For each size the hashes of all windows, then those of ``other_codes`` (null where they are the same)."""
    def of(size: int) -> Column:
        places = F.when(F.size("codes") >= size, F.sequence(F.lit(0), F.size("codes") - size))
        first = F.transform(places, lambda i: F.xxhash64(F.slice("codes", i + 1, size)))
        second = F.transform(places, lambda i: F.when(F.slice("codes", i + 1, size) != F.slice("other_codes", i + 1, size), F.xxhash64(F.slice("other_codes", i + 1, size))))
        nothing = F.array().cast("array<bigint>")
        return F.coalesce(F.when(F.col("codes") == F.col("other_codes"), first).otherwise(F.concat(first, second)), nothing)

    return F.array(*map(of, sizes))


def _values(words: Column | str, at: Column, places: Column) -> Column:
    """The words at ``places``, counted from ``at``."""
    return F.transform(places, lambda i: _plain(F.get(words, at + i)))


def _longest(held: Column, size: Column) -> Column:
    """The most neighbouring words that windows of ``size`` words at the sorted places ``held`` cover."""
    def step(run: Column, at: Column) -> Column:
        start = F.when(at <= run["end"], run["start"]).otherwise(at)
        return F.struct(start.alias("start"), (at + size).alias("end"), F.greatest(run["longest"], at + size - start).alias("longest"))

    return F.aggregate(held, F.struct(F.lit(0).alias("start"), F.lit(-1).alias("end"), F.lit(0).alias("longest")), step)["longest"]


def _item_windows(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """A row per distinct item, window and reading of its names, and the hashes of the items' ordinary words.

    The rows have hash, item_id, item_at, size, slots (the placeholders' places in the window), item_slots (the values
    there) and n_windows.
    """
    items = items.select("item_id", text_or_empty("text").alias("text")).distinct()
    templates = _own_step(_split_words(items, "item_id"), "codes", _codes(), "item_id", "words").filter(F.size("codes") >= LEAST_WORDS)
    templates = staged(items.sparkSession, templates, "benchmark-templates")
    ordinary = [r.code for r in templates.select(F.explode("codes").alias("code")).distinct().filter(~F.col("code").between(NUMBER, UNIT)).collect()]
    size = F.least(F.size("codes"), F.lit(WINDOW))
    # Names stand for any name, for themselves where they are also ordinary words, or all for themselves.
    readings = F.explode(F.array_distinct(F.array("codes", _without_names(ordinary), _without_names()))).alias("read")
    placed = templates.select("item_id", "words", "codes", size.alias("size"), readings)
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.size("codes") - F.col("size"))).alias("item_at"))
    # A window of placeholders alone says nothing.
    telling = F.size(F.filter(F.slice("codes", F.col("item_at") + 1, F.col("size")), lambda c: ~c.between(NUMBER, UNIT))) * 2 >= F.col("size")
    slots = F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.get("read", F.col("item_at") + i).between(NUMBER, UNIT))
    rows = placed.filter(telling).select(F.xxhash64(F.slice("read", F.col("item_at") + 1, F.col("size"))).alias("hash"), "item_id", "item_at", "size", slots.alias("slots"), "words")
    rows = rows.select("hash", "item_id", "item_at", "size", "slots", _values("words", F.col("item_at"), F.col("slots")).alias("item_slots")).distinct()
    counts = rows.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"))
    return staged(items.sparkSession, rows.join(counts, "item_id"), "benchmark-windows"), ordinary


def find_benchmark_items(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """The items (item_id, text) that whole texts of ``docs`` (doc_id, text) hold.

    Returns doc_id, key (a digest of the text), item_id, share (of the
    item's windows that the text has with consistent values) and verbatim
    (whether all values equal the item's); only pairs with at least ``share``
    or with ``PASSAGE`` neighbouring words of the item verbatim.
    Null texts count as empty. Items of under five words are left out, as
    they occur in clean texts. Rows that repeat id and text give one row, and
    repeated items count once.
    """
    windows, ordinary = _item_windows(items)
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    text = text_or_empty("text")
    texts = docs.select("doc_id", F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"))
    templates = _own_step(_split_words(texts, "doc_id", "key"), "codes", _codes(), "doc_id", "key", "words")
    templates = _own_step(templates, "other_codes", _without_names(ordinary), "doc_id", "key", "words", "codes")
    templates = _own_step(templates, "windows", _windows(sizes or [WINDOW]), "doc_id", "key", "words")
    # Items beyond what may be broadcast are compared in blocks of that size.
    blocks = 1 + windows.count() // BROADCAST_ROWS
    found = []
    for i, size in enumerate(sizes or [WINDOW]):
        placed = templates.select("doc_id", "key", "words", F.posexplode(F.col("windows")[i]).alias("place", "hash"))
        placed = placed.withColumn("at", F.col("place") % (F.size("words") - size + 1))
        for block in range(blocks):
            part = windows.filter((F.col("size") == size) & (F.pmod(F.col("hash"), F.lit(blocks)) == block))
            found.append(placed.join(F.broadcast(part), "hash"))
    hits = reduce(DataFrame.unionByName, found)
    values = F.arrays_zip("item_slots", _values("words", F.col("at"), F.col("slots")).alias("text_slots"))
    hits = hits.select("doc_id", "key", "item_id", "n_windows", "item_at", "size", (F.col("at") - F.col("item_at")).alias("shift"), F.transform(values, lambda v: F.struct(v["item_slots"].alias("item"), v["text_slots"].alias("text"))).alias("values"))
    # One place of the item in the text: at most as many rows as the item has windows.
    same = F.forall("values", lambda v: v["item"] == v["text"])
    places = hits.groupBy("doc_id", "key", "item_id", "n_windows", "size", "shift").agg(
        F.collect_set("item_at").alias("held"), F.sort_array(F.collect_set(F.when(same, F.col("item_at")))).alias("copied"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    consistent = F.size(F.array_distinct(F.col("values.item"))) == F.size("values")
    places = places.withColumn("passage", _longest(F.col("copied"), F.col("size"))).filter(consistent | (F.col("passage") >= PASSAGE))
    # Where values contradict each other, only the windows copied verbatim count.
    places = places.withColumn("held", F.when(consistent, F.col("held")).otherwise(F.col("copied"))).withColumn("verbatim", same)
    held = places.groupBy("doc_id", "key", "item_id", "n_windows").agg(F.size(F.array_distinct(F.flatten(F.collect_set("held")))).alias("held"), F.every("verbatim").alias("verbatim"), F.max("passage").alias("passage"))
    return held.select("doc_id", "key", "item_id", (F.col("held") / F.col("n_windows")).alias("share"), "verbatim", "passage").filter((F.col("share") >= share) | (F.col("passage") >= PASSAGE)).drop("passage")


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` without the texts that hold a benchmark item; all columns kept."""
    found = staged(docs.sparkSession, find_benchmark_items(docs, items, share).select("key").distinct(), "contaminated")
    # The whole row travels in one column, so its names can't clash with the key.
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text_or_empty("text").cast("binary"))).alias("key"))
    return rows.join(found, "key", "left_anti").select("row.*")
