"""Quality rules with thresholds that adapt to each language and source.

Each text gets measures of repetition, symbols and word shape. Their
distributions are kept in quantile sketches: a sketch counts values in buckets
whose bounds grow by a fixed factor, so a quantile is right to within that
factor, and two sketches merge by adding counts, in any order and with the
same result. One sketch is kept per language, source and measure. It is blended
with that of its language, and that with the one of all texts: the wider sketch
counts as a fixed number of texts, so it matters less the more texts a group has.
A text is rejected where a measure lies far outside its group's quartiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.words import pieces, span_hashes, windows, word_spans

SYMBOLS = "#*$%&|<>"
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
}
#: Bounds of a sketch's buckets grow by this factor.
GROWTH = 1.02
#: Values up to this size share the lowest bucket.
SMALLEST = 1e-3
#: The next wider group's sketch counts as this many texts of a group.
WIDER_TEXTS = 50
#: A text is far outside if it lies beyond the upper quartile by this many
#: times the distance between the quartiles, or SLACK if that is larger.
FENCE = 3.0
SLACK = {"symbol_share": 0.05, "repeated_share": 0.25, "duplicate_line_share": 0.3, "mean_word_chars": 6.0}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_SAME_CHAR = np.zeros(256, bool)  # bytes that continue a character
_SAME_CHAR[0x80:0xC0] = True
_BREAK = 10


def _seen_before(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner has it earlier, and at all elsewhere."""
    order = np.lexsort((value, owner))  # stable: equal values keep their order
    same = (owner[order][1:] == owner[order][:-1]) & (value[order][1:] == value[order][:-1])
    earlier, elsewhere = np.zeros(len(value), bool), np.zeros(len(value), bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] = same
    elsewhere[order[:-1]] |= same
    return earlier, elsewhere


def _count(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of counts per text."""
    n = len(offsets) - 1
    per_text = lambda at: np.diff(np.searchsorted(at, offsets))
    out = np.zeros((n, len(_COUNTS)), np.int64)
    start, end = word_spans(data, offsets[:-1])
    if not len(start):
        return out
    out[:, 0] = per_text(start)
    inside = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1]
    out[:, 1] = per_text(np.flatnonzero((inside > 0) & ~_SAME_CHAR[data]))
    out[:, 2] = per_text(np.flatnonzero(_IS_SYMBOL[data]))

    line_start = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == _BREAK) + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == _BREAK)
    full = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[full], line_end[full]
    owner = np.searchsorted(offsets, line_start, "right") - 1
    earlier, _ = _seen_before(owner, span_hashes(data, line_start, line_end))
    out[:, 3] = np.bincount(owner, minlength=n)
    out[:, 4] = np.bincount(owner[earlier], minlength=n)

    if len(start) >= 3:
        owner = np.searchsorted(offsets, start, "right") - 1
        triple = np.flatnonzero(owner[2:] == owner[:-2])
        _, twice = _seen_before(owner[triple], windows(span_hashes(data, start, end), 3)[triple])
        covered = np.zeros(len(start), bool)
        for i in range(3):
            covered[triple[twice] + i] = True
        out[:, 5] = np.bincount(owner[covered], minlength=n)
    return out


def _measured(text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_count(data, offsets) for _, _, data, offsets in pieces(batch.column(text_at))]
            counts = np.concatenate(counts) if counts else np.zeros((0, len(_COUNTS)), np.int64)
            others = [(n, c) for i, (n, c) in enumerate(zip(batch.schema.names, batch.columns)) if i != text_at]
            yield pa.RecordBatch.from_arrays([c for _, c in others] + [pa.array(c) for c in counts.T.copy()],
                                             [n for n, _ in others] + _COUNTS)
    return run


def text_counts(documents: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the counts of each whole text; null counts as
    empty. Words are runs of characters other than space and tab to carriage
    return; ``n_repeat_words`` are words in runs of three that the text holds
    at least twice, ``n_dup_lines`` lines with a word that equal an earlier
    line."""
    kept = documents.select(*keep, F.col(text_col).cast("string").alias("_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(_measured(len(keep)), types + "".join(f", {c} long" for c in _COUNTS))


def sketch_bucket(value: Column) -> Column:
    low = F.log(F.lit(SMALLEST))
    return F.ceil((F.log(F.greatest(value, F.lit(SMALLEST))) - low) / F.log(F.lit(GROWTH))).cast("int")


def bucket_value(bucket: Column) -> Column:
    """The upper bound of a bucket; 0 for the lowest."""
    return F.when(bucket <= 0, 0.0).otherwise(F.lit(SMALLEST) * F.pow(F.lit(GROWTH), bucket))


def _weighed(sketch: Column, weight: Column) -> Column:
    return F.transform(sketch, lambda s: F.struct(s["bucket"].alias("bucket"), (s["n"] * weight).alias("n")))


def _quantile(sketch: Column, q: float) -> Column:
    """The value below which the share ``q`` of a sorted sketch lies, whose counts sum to 1."""
    start = F.struct(F.lit(0.0).alias("upto"), F.lit(None).cast("int").alias("bucket"))
    # the sum may miss 1 by rounding
    found = F.aggregate(sketch, start, lambda a, s: F.struct(
        (a["upto"] + s["n"]).alias("upto"),
        F.when(a["upto"] < q - 1e-9, s["bucket"]).otherwise(a["bucket"]).alias("bucket")))
    return bucket_value(found["bucket"])


def thresholds(measured: DataFrame, groups: list[str]) -> DataFrame:
    """The highest allowed value of each measure for every group.

    ``measured`` has the ``groups`` columns, widest first, and the measures.
    Returns one row per group with the columns ``max_<measure>``.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), sketch_bucket(F.col(m)).alias("bucket"))
                                 for m in MEASURES])).alias("v")
    sketches = measured.select(*groups, values).groupBy(*groups, "v.measure", "v.bucket").agg(F.count("*").alias("n"))
    wider = None
    for depth in range(len(groups) + 1):
        by = groups[:depth]
        own = (sketches.groupBy("measure", "bucket", *by).agg(F.sum("n").alias("n"))
               .groupBy("measure", *by).agg(F.sum("n").alias("total"), F.collect_list(F.struct("bucket", "n")).alias("own")))
        if wider is None:
            wider = own.select("measure", _weighed(F.col("own"), 1 / F.col("total")).alias("sketch"))
            continue
        same = [F.col("a.measure") == F.col("b.measure"), *[F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in by[:-1]]]
        weight = 1 / (F.col("total") + WIDER_TEXTS)
        wider = own.alias("a").join(wider.alias("b"), same).select("a.measure", *[f"a.{c}" for c in by], F.concat(
            _weighed(F.col("own"), weight), _weighed(F.col("sketch"), WIDER_TEXTS * weight)).alias("sketch"))
    slack = F.create_map(*[F.lit(x) for pair in SLACK.items() for x in pair])
    limits = (wider.withColumn("sketch", F.sort_array("sketch"))
              .withColumns({"q1": _quantile(F.col("sketch"), 0.25), "q3": _quantile(F.col("sketch"), 0.75)})
              .withColumn("limit", F.col("q3") + F.greatest(FENCE * (F.col("q3") - F.col("q1")), slack[F.col("measure")])))
    return limits.groupBy(*groups).agg(*[
        F.max(F.when(F.col("measure") == m, F.col("limit"))).alias(f"max_{m}") for m in MEASURES])


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts, measures, limits and the verdict ``kept`` for every row.

    ``base_failed`` marks texts of fewer than 50 words and those in which more
    than half of the words repeat. They are rejected and do not shape the
    thresholds. The others are kept unless a measure exceeds the limit of
    their language and source. Null languages and sources form groups of
    their own. An empty table gives no rows.
    """
    groups = ["_lang", "_source"]
    named = documents.select(F.col(id_col).alias("_id"), F.col(lang_col).cast("string").alias("_lang"),
                             F.col(source_col).cast("string").alias("_source"), F.col(text_col).alias("_text"))
    counted = (text_counts(named, "_text", ["_id", *groups]).withColumns({m: F.expr(e) for m, e in MEASURES.items()})
               .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    limits = thresholds(counted.filter("not base_failed"), groups)
    joined = counted.alias("t").join(
        limits.alias("l"), [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in groups], "left")
    within = [F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True)) for m in MEASURES]
    verdict = ~F.col("base_failed")
    for rule in within:
        verdict = verdict & rule
    return joined.select(F.col("_id").alias(id_col), F.col("t._lang").alias(lang_col), F.col("t._source").alias(source_col),
                         *_COUNTS, "base_failed", verdict.alias("kept"), *MEASURES, *[f"max_{m}" for m in MEASURES])
