"""Vectors compressed to short codes by product quantisation, in whole numbers.

Components become integers. A vector is cut into parts, and each part is replaced
by the number of the nearest entry in a codebook of its position. The search runs
on Walsh-Hadamard transforms of parts and entries, padded with zeros to a power of
two. The transform has only additions, and it multiplies squared distances by that
power exactly. Its coefficients come in sequency order, slow changes first, which
hold most of the difference between smooth parts. Their squared differences are
added up one by one, and an entry leaves the search as soon as its sum exceeds the
whole distance of another. No floating-point number takes part, so codes do not
depend on the order of rows, the number of tasks or the processor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Vectors compared with a codebook at a time.
BLOCK = 1024


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, padded to a power of two, in
    sequency order (by number of sign changes)."""
    size = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*parts.shape[:-1], size), np.int64)
    padded[..., :parts.shape[-1]] = parts
    return _butterflies(padded)[..., np.argsort(_sign_changes(size))]


def _butterflies(x: np.ndarray) -> np.ndarray:
    shape, step = x.shape, 1
    while step < shape[-1]:
        pairs = x.reshape(*shape[:-1], -1, 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(shape)
        step *= 2
    return x


def _sign_changes(size: int) -> np.ndarray:
    waves = _butterflies(np.eye(size, dtype=np.int64))
    return np.count_nonzero(np.diff(waves, axis=0), axis=0)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry to each part, ties to the lower one, and the
    squared distance. Both arguments are transformed."""
    of, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    width = parts.shape[1]
    for at in range(0, len(parts), BLOCK):
        x = parts[at:at + BLOCK]
        sums = (x[:, :1] - entries[:, 0]) ** 2
        limit = ((x - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        c, stays = 1, sums <= limit[:, None]
        # leaving entries out pays once most of them are gone
        while c < width and 8 * np.count_nonzero(stays) > stays.size:
            sums += (x[:, c:c + 1] - entries[:, c]) ** 2
            c, stays = c + 1, sums <= limit[:, None]
        row, entry = np.nonzero(stays)
        sums = sums[row, entry]
        for c in range(c, width):
            sums = sums + (x[row, c] - entries[entry, c]) ** 2
            near = sums <= limit[row]
            row, entry, sums = row[near], entry[near], sums[near]
        # sum and number in one key: the smallest is the nearest entry, ties to the lower number
        best = np.minimum.reduceat(sums * 256 + entry, np.searchsorted(row, np.arange(len(x))))
        of[at:at + BLOCK], distance[at:at + BLOCK] = best % 256, best // 256
    return of, distance // width


def _whole_numbers(column: pa.Array, n_parts: int) -> np.ndarray:
    """Integer components as (vector, part, place in part), zeros at the end."""
    if not len(column):
        return np.zeros((0, n_parts, 1), np.int64)
    x = np.floor(np.asarray(column.flatten()).reshape(len(column), -1) * SCALE).astype(np.int64)
    width = -(-x.shape[1] // n_parts)
    return np.pad(x, ((0, 0), (0, n_parts * width - x.shape[1]))).reshape(len(x), n_parts, width)


def _sums(codebooks: np.ndarray):
    """Component sums and counts of the parts nearest to each entry."""
    n_parts, n_entries, width = codebooks.shape
    changed = transform(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            x = _whole_numbers(batch.column(0), n_parts)
            for p in range(n_parts if len(x) else 0):
                of, _ = nearest_entries(transform(x[:, p]), changed[p])
                np.add.at(sums[p], of, x[:, p])
                counts[p] += np.bincount(of, minlength=n_entries)
        places = np.arange(sums.size)
        used = np.repeat(counts.ravel(), width) > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(places[used]), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])],
            ["place", "total", "n"])
    return run


def _codes(codebooks: np.ndarray):
    changed = transform(codebooks)
    digits = np.array([list(b"%02x" % i) for i in range(256)], np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole_numbers(batch.column(0), len(codebooks))
            found = [nearest_entries(transform(x[:, p]), changed[p]) for p in range(len(codebooks))]
            text = digits[np.stack([of for of, _ in found], axis=1)]
            offsets = np.arange(len(x) + 1, dtype=np.int32) * 2 * len(codebooks)
            code = pa.Array.from_buffers(pa.string(), len(x), [None, pa.py_buffer(offsets), pa.py_buffer(text.tobytes())])
            error = np.sum([d for _, d in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], code, pa.array(error)],
                                             [*batch.schema.names[1:], "code", "error"])
    return run


def _sound(table: DataFrame, vector_col: str, n_parts: int) -> DataFrame:
    """Rows with a usable vector, as doubles in column ``_vector``."""
    vector = F.col(vector_col).cast("array<double>")
    table = table.withColumn("_vector", vector).filter(F.size("_vector") > 0)
    lengths = table.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0]["n"] if lengths else 1
    # larger numbers would overflow in the 64-bit sums of the search
    size = 1 << (-(-length // n_parts) - 1).bit_length()
    most = 2.0 ** 26 / size / SCALE
    return table.filter((F.size("_vector") == length)
                        & F.forall("_vector", lambda x: x.isNotNull() & (F.abs(x) < most)))


def fit_codebooks(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_parts: int = 16,
                  n_entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as an integer array (part, entry, place in part).

    They start as the parts of the ``n_entries`` (256 at most) smallest ids. Each
    round moves every entry to the rounded-down mean of the parts nearest to it,
    over all rows; an entry that none is nearest to stays. Tasks send one sum per
    entry, so only numbers of the size of the codebooks reach Spark's driver.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = _sound(table, vector_col, n_parts).select(F.col(id_col).alias("_id"), "_vector")
    first = rows.orderBy(F.col("_id").asc_nulls_last(), "_vector").limit(n_entries).select("_vector").collect()
    start = pa.array([r[0] for r in first], pa.list_(pa.float64()))
    codebooks = np.ascontiguousarray(_whole_numbers(start, n_parts).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        sums = (rows.select("_vector").mapInArrow(_sums(codebooks), "place long, total long, n long").groupBy("place")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        for place, total, n in sums:
            codebooks.reshape(-1)[place] = int(total) // n
    return codebooks


def encode_vectors(table: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding",
                   keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` with ``code``, two hexadecimal digits per part, and
    ``error``, the squared distance between the integer vector and its entries.

    Vectors that are null or empty, hold nulls, NaN, infinite or very large numbers
    (from 65,536 on for parts of four), or differ in length from most have no row.
    A length that the parts don't divide is filled up with zeros. Rows that repeat
    an id, or have none, stay apart.
    """
    rows = _sound(table, vector_col, len(codebooks)).select("_vector", *keep)
    kept = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(_codes(codebooks), f"{kept}, code string, error long")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray, code_col: str = "code") -> DataFrame:
    """``codes`` with ``vector``, the entries that each code names, back in the
    scale of the original components."""
    parts = F.array(*[F.array(*[F.array(*[F.lit(float(v) / SCALE) for v in entry]) for entry in book])
                      for book in codebooks])
    number = lambda i: F.conv(F.substring(F.col(code_col), 2 * i + 1, 2), 16, 10).cast("int")
    return codes.withColumn("vector", F.flatten(F.array(*[F.get(F.get(parts, F.lit(i)), number(i))
                                                          for i in range(len(codebooks))])))
