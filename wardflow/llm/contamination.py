"""Benchmark passages in training texts, found by winnowing.

A text is read in windows of ten words. Each window is represented by the smallest
hash of its runs of four words; neighbouring windows mostly share it, so that far
fewer fingerprints than words are left. Equal windows have equal fingerprints,
wherever they stand: none that a text shares with a benchmark item can be missed.
Fingerprints whose last 16 bits no item has are left out at once. The others are
joined with those of the items, and each hit is extended: the windows that the
fingerprint stands for are compared whole.

Items of fewer than ten words are a window of their own length. For each such
length every run of words in the documents is a fingerprint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import checkpoint_dir

WIDTH, GRAM = 10, 4
#: Windows in a row that one fingerprint stands for.
SPREAD = WIDTH - GRAM + 1
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(word: Column) -> Column:
    """``word`` with A-Z as a-z and all other characters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _merge(table: DataFrame, column: str, step: int, merge) -> DataFrame:
    """``table`` in which each value of an array is merged with that ``step`` places on."""
    later = F.slice(column, F.lit(step + 1), F.greatest(F.size(column) - step, F.lit(0)))
    return table.withColumn(column, F.zip_with(column, later, merge))


def _with_words(texts: DataFrame, text: Column) -> DataFrame:
    """``texts`` with the hash of every word of ``text`` in column ``words`` and the
    smallest hash of GRAM words of each window in ``lows``."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")
    texts = texts.withColumn("words", F.transform(found, lambda w: F.xxhash64(_lower(w)))).withColumn("lows", F.col("words"))
    for step in (1, 2):  # runs of 2, then 4 words
        texts = _merge(texts, "lows", step, lambda a, b: F.xxhash64(a, b))
    for step in (1, 2, 3):  # smallest of 2, 4, then 7 runs
        texts = _merge(texts, "lows", step, lambda a, b: F.least(a, b))
    return texts.withColumn("lows", F.slice("lows", F.lit(1), F.greatest(F.size("words") - WIDTH + 1, F.lit(0))))


def _mark(key: Column) -> Column:
    return key.bitwiseAND(F.lit(0xFFFF).cast("long"))


def _fingerprints(short: list[int], marks: list[int]) -> Column:
    """Fingerprints with one of the ``marks``: ``key``, the number ``at`` of the first window's first word, the ``length`` of
    the windows and the words ``near``, which hold all windows that the key stands for."""
    entry = lambda key, at, length, near: F.struct(key.alias("key"), at.alias("at"), F.lit(length).alias("length"),
                                                   near.alias("near"))
    # a key that lasts for more than SPREAD windows is listed again
    starts = lambda low, i: ~low.eqNullSafe(F.get("lows", i - 1)) | low.eqNullSafe(F.get("lows", i - SPREAD))
    windows = F.transform("lows", lambda low, i: F.when(
        _mark(low).isin(marks) & starts(low, i), entry(low, i, WIDTH, F.slice("words", i + 1, F.lit(WIDTH + SPREAD - 1)))))

    def runs(n: int) -> Column:
        run = lambda i: F.slice("words", i + 1, F.lit(n))
        return F.transform("words", lambda w, i: F.when(
            (i <= F.size("words") - n) & _mark(F.xxhash64(run(i))).isin(marks), entry(F.xxhash64(run(i)), i, n, run(i))))

    return F.filter(F.concat(windows, *map(runs, short)), lambda e: e.isNotNull())


def _windows(near: Column, length: Column) -> Column:
    """Hash of every window in the words ``near``."""
    return F.transform(F.sequence(F.lit(1), F.size(near) - length + 1), lambda i: F.xxhash64(F.slice(near, i, length)))


def find_contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, spans, items)`` for every row of ``documents``.

    A word is a run of letters, digits and characters beyond ASCII; A-Z count as
    a-z. ``spans`` lists the stretches, ``start`` to ``end`` (word numbers from 0,
    end exclusive), that are covered by windows of benchmark items; ``items`` lists
    the ids of those items, ordered as text.

    A null text has no words and no spans; a null or empty item matches nothing. An
    item without an id marks its spans but isn't listed; rows that repeat an item
    count as one. Document rows that repeat an id, or have none, stay apart.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark)}/benchmark-{uuid.uuid4().hex}"
    items = _with_words(items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")),
                        F.col("text")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WIDTH))
    windows = items.select("item", length.alias("length"), F.explode(_windows(F.col("words"), length)).alias("window"))
    windows.distinct().write.parquet(f"{folder}/windows")
    (items.select(F.explode(F.when(F.size("lows") > 0, F.col("lows")).otherwise(F.array(F.xxhash64("words")))).alias("key"))
     .distinct().withColumn("hit", F.lit(True)).write.parquet(f"{folder}/keys"))
    # as stored tables their sizes are known: Spark broadcasts them if small, else shuffles
    windows, keys = spark.read.parquet(f"{folder}/windows"), spark.read.parquet(f"{folder}/keys")
    marks = [r[0] for r in keys.select(_mark(F.col("key"))).distinct().collect()]  # 65,536 numbers at most
    short = sorted(r[0] for r in windows.filter(F.col("length") < WIDTH).select("length").distinct().collect())

    # each row also sends an entry without a window, which carries its id and number of words
    whole = F.struct(F.xxhash64("row").alias("key"), F.size("words").alias("at"), F.lit(0).alias("length"),
                     F.array().cast("array<bigint>").alias("near"))
    entries = (_with_words(documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                            F.col(text_col).alias("text")), F.col("text"))
               .select("row", "id", F.explode(F.concat(F.array(whole), _fingerprints(short, marks))).alias("e"))
               .select("row", "id", "e.*"))
    found = entries.join(keys, "key", "left").filter("hit or length = 0").drop("key", "hit").checkpoint()

    hits = (found.filter("length > 0")
            .select("row", "at", "length", F.posexplode(_windows(F.col("near"), F.col("length"))).alias("i", "window"))
            .join(windows, ["length", "window"])
            .select("row", (F.col("at") + F.col("i")).alias("at"), "length", "item").distinct())
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1)))))
    merged = (hits.groupBy("row").agg(F.collect_set(F.struct("at", "length")).alias("places"),
                                      F.sort_array(F.collect_set("item")).alias("items"))
              .select("row", "items", covered.alias("words")))
    edge = lambda step: F.filter("words", lambda w, i: ~(w + step).eqNullSafe(F.get("words", i + step)))
    merged = merged.select("row", "items", F.arrays_zip(edge(-1).alias("start"), F.transform(edge(1), lambda w: w + 1)
                                                        .alias("end")).alias("spans"))
    return (found.filter("length = 0").join(merged, "row", "left")
            .select(F.col("id").alias(id_col), F.col("at").cast("long").alias("n_words"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
