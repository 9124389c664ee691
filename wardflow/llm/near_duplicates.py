"""Near-duplicate documents by MinHash with one permutation.

One hash per shingle: a document's distinct shingle hashes are dealt into
bins by value and each bin keeps its smallest. Empty bins are filled from
bins that a fixed random sequence names (optimal densification), so short
texts have full signatures too. Runs of bins form bands; documents that agree
in a band share a bucket.

Pairs stay bounded. Documents with equal shingle sets are first reduced to
one. In each bucket every member is then paired with one hub only, the member
found in the largest buckets, which among edited copies is the one closest to
the original. The pair is confirmed on the full shingle sets. Members that
their hub does not confirm are compared with the hub's other members in blocks
of bounded size, so that a link between two of them is not lost; because
one minus the Jaccard similarity is a metric, only those whose distances from
the hub differ by no more than the allowed distance need comparing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.words import LOWER, mix, shingles, word_hashes
from wardflow.session import checkpoint_dir

BANDS, ROWS = 32, 4
#: Rows of either side of a block of comparisons.
BLOCK = 1024

_bins = BANDS * ROWS
_EDGES = (np.arange(_bins, dtype=object) * 2 ** 64 // _bins).astype(np.uint64)
_LENDERS = np.random.default_rng(7).integers(0, _bins, (64, _bins))


def signature(distinct: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin of a sorted, non-empty set of hashes, empty
    bins filled."""
    at = np.searchsorted(distinct, _EDGES)
    filled = at < np.append(at[1:], len(distinct))
    values = distinct[np.minimum(at, len(distinct) - 1)]
    lender = np.arange(_bins)
    empty = np.flatnonzero(~filled)
    for row in _LENDERS:
        if not len(empty):
            break
        lender[empty] = row[empty]
        empty = empty[~filled[row[empty]]]
    if len(empty):  # hardly any bin is filled: take the next one round the circle
        full = np.flatnonzero(filled)
        lender[empty] = full[np.searchsorted(full, empty) % len(full)]
    return values[lender]


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + column)
    return keys.view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands = [], [], []
            for words in word_hashes(batch.column(1), LOWER):
                own = shingles(words, width)
                sizes.append(len(own))
                sets.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                bands.append(band_keys(signature(own)) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])
    return run


def _similarities(width: int):
    """Exact similarity of each row's two texts; rows of one hub come together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_hub, hub_set = None, None
        for batch in batches:
            member, hub = batch.column(0), batch.column(1).to_pylist()
            both, sizes = [], []
            for i, words in enumerate(word_hashes(batch.column(2), LOWER)):
                if hub[i] != last_hub:
                    last_hub = hub[i]
                    hub_set = shingles(next(word_hashes(batch.column(3).slice(i, 1), LOWER)), width)
                own = shingles(words, width)
                both.append(_shared(own, hub_set))
                sizes.append(len(own) + len(hub_set))
            both, sizes = np.array(both, np.int64), np.array(sizes, np.int64)
            yield pa.RecordBatch.from_arrays([member, batch.column(1), pa.array(both), pa.array(sizes - both)],
                                             ["member", "hub", "shared", "either"])
    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a)) if len(b) else 0


def _block_links(width: int, percent: int):
    """Links between the open and the other members of one block."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for is_open in (True, False):
            side = rows[rows.is_open == is_open]
            sets = [shingles(w, width) for w in word_hashes(pa.array(side.text, pa.string()), LOWER)]
            sides.append((side.member.to_numpy(), side.component.to_numpy(), sets))
        (ids, parts, left), (other_ids, other_parts, right) = sides
        if not len(ids) or not len(other_ids):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        common = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))
        shared = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, len(common), 8192):
            part = common[at:at + 8192]
            shared += _members(left, part) @ _members(right, part).T
        total = np.add.outer([len(s) for s in left], [len(s) for s in right])
        shared = np.rint(shared).astype(np.int64)
        linked = (100 * shared >= percent * (total - shared)) & (parts[:, None] != other_parts[None, :])
        a, b = np.nonzero(linked)
        # one link from a member to each component joins them; more add nothing
        return (pd.DataFrame({"a": ids[a], "b": other_ids[b], "c": other_parts[b]})
                .drop_duplicates(["a", "c"])[["a", "b"]])
    return run


def _members(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(part)), np.float32)
    for i, own in enumerate(sets):
        own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], "right")]
        at = np.searchsorted(part, own)
        out[i, at[part[np.minimum(at, len(part) - 1)] == own]] = 1
    return out


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row.

    ``n_shingles`` is the number of distinct runs of ``width`` words, A-Z
    lower-cased. Documents whose sets overlap by at least ``percent`` of their
    union are linked; ``component_id`` is the smallest id reachable over links
    and ``kept`` marks that document. A text with fewer words is one shingle.
    A null text or one without words has none, is linked with nothing and is
    kept. A row without an id has no component and is kept. Rows that repeat
    an id count as one document.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = texts.mapInArrow(_signatures(width), "id long, n_shingles long, set_key binary, bands array<long>")
    signed = signed.checkpoint()

    sets = (signed.filter("set_key is not null and id is not null").groupBy("set_key")
            .agg(F.min("id").alias("member"), F.first("bands").alias("bands")))
    entries = sets.select("member", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    entries = entries.join(shared, "bucket").checkpoint()

    weight = entries.groupBy("member").agg(F.sum("n").alias("weight"))
    hubs = (entries.join(weight, "member").groupBy("bucket")
            .agg(F.max(F.struct("weight", -F.col("member"))).alias("top"))
            .select("bucket", (-F.col("top.col2")).alias("hub")))
    star = entries.join(hubs, "bucket").filter("member != hub").select("member", "hub").distinct().checkpoint()

    # the texts of documents with a partner are stored once for all comparisons
    paired = star.select(F.explode(F.array("member", "hub")).alias("id")).distinct()
    folder = f"{checkpoint_dir(spark)}/paired-texts-{uuid.uuid4().hex}"
    texts.join(paired, "id", "left_semi").write.parquet(folder)
    texts = spark.read.parquet(folder)
    member_text = star.join(texts.withColumnRenamed("id", "member"), "member")
    hub_text = texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    measured = (member_text.hint("merge").join(hub_text, "hub")
                .select("member", "hub", "text", "hub_text")
                .mapInArrow(_similarities(width), "member long, hub long, shared long, either long").checkpoint())
    linked = F.expr(f"100 * shared >= {int(percent)} * either")
    links = measured.filter(linked).select("member", "hub")
    parts = connected_components(links, "member", "hub")

    more = _links_between_members(measured, parts, texts, width, percent).checkpoint()
    if not more.isEmpty():
        parts = connected_components(parts.toDF("a", "b").unionByName(more), "a", "b")

    named = (sets.select("set_key", "member").join(parts.withColumnRenamed("node", "member"), "member", "left")
             .select("set_key", F.coalesce("component", "member").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.drop("bands").join(named, "set_key", "left").select(
        F.col("id").cast(id_type).alias(id_col), "n_shingles", component.cast(id_type).alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _links_between_members(measured: DataFrame, parts: DataFrame, texts: DataFrame,
                           width: int, percent: int) -> DataFrame:
    """Links between members of a hub that are in different components.

    A member is open if it is not in its hub's component. Open members meet all
    members of the hub whose distance from it is in the same or the next ring,
    rings being as wide as the allowed distance.
    """
    ring = F.floor((F.lit(1.0) - F.col("shared") / F.col("either")) * F.lit(100.0 / (100 - percent + 1e-7)))
    component = parts.toDF("member", "component")
    placed = (measured.withColumn("ring", ring.cast("int"))
              .join(component, "member", "left").join(component.toDF("hub", "hub_component"), "hub", "left")
              .withColumn("component", F.coalesce("component", "member"))
              .withColumn("is_open", F.col("component") != F.coalesce("hub_component", "hub")).checkpoint())
    groups = placed.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("is_open").alias("n_open"))
    placed = placed.join(groups.filter("n > 1 and n_open > 0"), "hub")
    spread = lambda n: F.ceil(F.col(n) / F.lit(BLOCK)).cast("int")
    own = lambda n: F.pmod(F.xxhash64("member"), spread(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), spread(n) - 1))
    open_side = (placed.filter("is_open").withColumn("i", own("n_open"))
                 .withColumn("ring", F.explode(F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1)))
                 .withColumn("j", every("n")))
    other_side = placed.withColumn("j", own("n")).withColumn("i", every("n_open")).withColumn("is_open", F.lit(False))
    keep = ["hub", "ring", "i", "j", "member", "component", "is_open"]
    rows = open_side.select(keep).unionByName(other_side.select(keep))
    block = ["hub", "ring", "i", "j"]
    useful = (rows.groupBy(*block)
              .agg(F.max("is_open").alias("some_open"), F.min("is_open").alias("all_open"),
                   F.min("component").alias("c0"), F.max("component").alias("c1"))
              .filter("some_open and not all_open and c0 != c1").select(block))
    return (rows.join(useful, block).join(texts.withColumnRenamed("id", "member"), "member")
            .groupBy(*block).applyInPandas(_block_links(width, percent), "a long, b long"))
