"""Sampled segmentations of texts into vocabulary pieces, and back.

All ways to cut a text into pieces form a lattice; a cut is as probable as the
product of its pieces' probabilities. Each cut gets a Gumbel-perturbed log
probability, and the highest ``k`` are a sample without replacement. They are
found best first, without looking at the others: the highest value of a set
of cuts depends only on the set's total probability. After a cut is taken, the
rest of its set falls into the sets that leave it at one place each. These wait
in a queue by their highest value, drawn below that of the cut taken, and the
next cut comes from the best of them.

Random numbers are hashes of the row's key, so a row gives the same cuts
wherever and whenever it is read.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tokens import SPACE, uncrossed
from wardflow.llm.words import mix

#: Characters whose lattices are built together.
BATCH_CHARS = 1 << 20
#: Minus the log of a probability that rounding hides.
NEGLIGIBLE = 50.0
_BASE = 0x9E3779B97F4A7C15
_vocabularies: dict[str, Vocabulary] = {}


class Vocabulary:
    """Pieces with log probabilities. Models that only rank their pieces get
    probabilities that fall with the rank (Zipf's law)."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("only models with byte fallback that take texts as they are can be sampled")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.pieces = [p.piece for p in model.pieces]
        normal = [i for i, p in enumerate(model.pieces) if p.type == model.SentencePiece.NORMAL]
        score = np.array([model.pieces[i].score for i in normal])
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            score = -np.log(10 - score)
        score = score - np.logaddexp.reduce(score)
        self.cut = re.compile(uncrossed({self.pieces[i] for i in normal}))
        self.byte_ids = np.array([i for i, p in enumerate(model.pieces) if p.type == model.SentencePiece.BYTE], np.int32)
        self.byte_score = score.min() - 1.0
        bytes_of = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.spelt = pa.array([bytes_of.get(i) or p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)], pa.binary())
        own = {self.pieces[i]: (i, s) for i, s in zip(normal, score)}
        # everything that a piece begins with, by length; -1 where it is no piece itself
        self.beginnings = {}
        for length in range(1, max(map(len, own)) + 1):
            texts = sorted({piece[:length] for piece in own if len(piece) >= length})
            points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            hashes = _stretches(points, np.arange(0, len(points), length), length)
            order = np.argsort(hashes)
            ids, scores = zip(*[own.get(t, (-1, 0.0)) for t in texts])
            self.beginnings[length] = hashes[order], np.array(ids, np.int32)[order], np.array(scores)[order]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of segmentations; null for null."""
        offsets = pa.array(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.spelt.take(ids.flatten())), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no text
            texts = pa.array([b.decode(errors="replace") for b in joined.to_pylist()], pa.string())
        texts = pc.utf8_slice_codeunits(texts, len(self.prefix))
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def _stretches(points: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` characters from each start."""
    out = np.zeros(len(start), np.uint64)
    for i in range(length):
        out = (out + points[start + i] + np.uint64(1)) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return out


def _times(a: int, b: int) -> np.uint64:
    return np.uint64(a * b % 2 ** 64)


class Lattices:
    """The lattices of many different pieces of text.

    A node is a character. ``first[n]`` to ``first[n + 1]`` are its arcs, each
    with the vocabulary entry, the node it leads to (-1: the end), the log
    probability of taking it and, for drawing, the sum ``upto`` of the node's
    probabilities so far in units of 2^-32.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[str]):
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(lengths) - lengths
        left = np.repeat(self.start + lengths, lengths) - np.arange(len(points))
        source, entry, score, width = [], [], [], []
        at, rolling = np.arange(len(points)), np.zeros(len(points), np.uint64)
        for length, (hashes, ids, scores) in vocabulary.beginnings.items():
            rolling = (rolling + points[at + length - 1] + np.uint64(1)) * np.uint64(_BASE)
            rolling ^= rolling >> np.uint64(29)
            place = np.minimum(np.searchsorted(hashes, rolling), len(hashes) - 1)
            begun = hashes[place] == rolling
            if length == 1:  # characters outside the vocabulary are spelt in bytes
                odd = at[~begun]
                size = 1 + (points[odd] > 0x7F).astype(int) + (points[odd] > 0x7FF) + (points[odd] > 0xFFFF)
                found = odd, -1 - points[odd].astype(np.int32), size * vocabulary.byte_score
                for whole, part in zip((source, entry, score, width), (*found, np.ones(len(odd), np.int64))):
                    whole.append(part)
            at, rolling, place = at[begun], rolling[begun], place[begun]
            piece = ids[place] >= 0
            for whole, part in zip((source, entry, score), (at, ids[place], scores[place])):
                whole.append(part[piece])
            width.append(np.full(len(source[-1]), length))
            more = left[at] > length
            at, rolling = at[more], rolling[more]
        source, score, width = np.concatenate(source), np.concatenate(score), np.concatenate(width)
        order = np.argsort(source, kind="stable")
        source, self.entry, score, width = source[order], np.concatenate(entry)[order], score[order], width[order]
        self.first = np.searchsorted(source, np.arange(len(points) + 1))
        self.to = np.where(left[source] == width, -1, source + width)

        # total probability of what follows each node, from the last characters backwards
        total = np.zeros(len(points) + 1)  # the last is the end
        remaining = left[source].astype(np.min_scalar_type(lengths.max(initial=0) + 1))  # small types sort faster
        back = np.argsort(remaining, kind="stable")
        bounds = np.append(0, np.cumsum(np.bincount(remaining, minlength=lengths.max(initial=0) + 1)[1:]))
        for a, b in zip(bounds, bounds[1:]):
            arcs = back[a:b]
            value, nodes = score[arcs] + total[self.to[arcs]], source[arcs]
            begin = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            high = np.maximum.reduceat(value, begin)
            sizes = np.diff(np.append(begin, len(value)))
            total[nodes[begin]] = high + np.log(np.add.reduceat(np.exp(value - np.repeat(high, sizes)), begin))
        self.log_p = np.minimum(score + total[self.to] - total[source], 0.0)
        # whole numbers add up alike wherever a node stands in the batch
        sums = np.cumsum((np.exp(self.log_p) * 2.0 ** 40).astype(np.int64))
        within = sums - np.append(0, sums)[self.first[source]]
        self.upto = np.minimum(within >> 8, 2 ** 32 - 1).astype(np.uint32)
        self.upto[self.first[1:] - 1] = 2 ** 32 - 1
        self.halvings = int(np.diff(self.first).max(initial=1) - 1).bit_length()

    def _choose(self, nodes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The first arc of each node whose ``upto`` reaches ``chance``."""
        low, high = self.first[nodes], self.first[nodes + 1] - 1
        for _ in range(self.halvings):
            middle = (low + high) >> 1
            beyond = self.upto[middle] < chance
            low, high = np.where(beyond, middle + 1, low), np.where(beyond, high, middle)
        return low

    def draw(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One random path from each node to its end: the arcs of all paths in
        order, and the number of arcs of each."""
        steps, active = [], np.arange(len(nodes))
        count = np.zeros(len(nodes), np.int64)
        while len(active):
            chance = mix(keys[active] + _times(len(steps) + 1, _BASE)) >> np.uint64(32)
            arcs = self._choose(nodes, chance.astype(np.uint32))
            steps.append((active, arcs))
            count[active] += 1
            nodes = self.to[arcs]
            on = nodes >= 0
            active, nodes = active[on], nodes[on]
        start, out = np.cumsum(count) - count, np.empty(count.sum(), np.int64)
        for i, (paths, arcs) in enumerate(steps):
            out[start[paths] + i] = arcs
        return out, count


def _gumbel(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix(keys) >> np.uint64(11)) + 0.5) / 2.0 ** 53))


def _below(limit: float, values: np.ndarray) -> np.ndarray:
    """Gumbel values conditioned to stay below ``limit``."""
    return -np.logaddexp(-limit, -values)


def sample_cuts(lattices: Lattices, free: list[tuple[np.ndarray, np.ndarray]], key: np.uint64, k: int) -> list[tuple]:
    """The ``k`` highest perturbed cuts of one text, as ``(arcs, log probability,
    log inclusion probability)``; fewer if it has fewer.

    ``free[i]`` holds the arcs, and the text piece of each arc, of an independent
    random cut; the i-th result takes from it what follows its departure.
    """
    seed = lambda i: np.uint64((int(key) + i * 0xD1B54A32D192ED03) % 2 ** 64)
    arcs, piece = free[0]
    taken, queue = [], []
    value, departs, excluded = float(_gumbel(np.array([seed(1)]))[0]), 0, ()
    while True:
        log_p = lattices.log_p[arcs]
        before = np.cumsum(log_p) - log_p
        taken.append((arcs, float(log_p.sum()), piece))
        # all sets beyond here together are less likely than the rounding of the others
        before = before[:max(departs + 1, np.searchsorted(-before, NEGLIGIBLE))]
        log_p = log_p[:len(before)]
        # the sets that share this cut up to one place and leave it there
        with np.errstate(divide="ignore"):
            mass = before[departs:] + np.log(-np.expm1(log_p[departs:]))
            if excluded and len(mass):
                gone = np.exp(lattices.log_p[[*excluded, arcs[departs]]]).sum()
                mass[0] = before[departs] + np.log(1 - gone if 1 - gone > 1e-12 else 0.0)
            noise = _gumbel(seed(len(taken) + 1) + np.arange(len(mass), dtype=np.uint64) * np.uint64(_BASE))
            values = _below(value, mass + noise)
        best = np.argpartition(-values, k - 1)[:k] if len(values) > k else np.arange(len(values))
        for i in best[np.isfinite(mass[best])]:
            others = (*excluded, int(arcs[departs])) if i == 0 and excluded else (int(arcs[departs + i]),)
            heapq.heappush(queue, (-float(values[i]), len(taken) - 1, departs + int(i), others))
        if len(taken) == k or not queue:
            break
        value, parent, departs, excluded = heapq.heappop(queue)
        value, (arcs, _, piece) = -value, taken[parent]
        # leave by another arc, finish the piece of text, then go on with a fresh cut
        node = int(np.searchsorted(lattices.first, arcs[departs], "right")) - 1
        own, here, step = [], piece[departs], 0
        while node >= 0:
            choices = np.arange(lattices.first[node], lattices.first[node + 1])
            if step == 0:
                choices = np.array([c for c in choices if c not in excluded])
            weight = np.cumsum(np.exp(lattices.log_p[choices] - lattices.log_p[choices].max()))
            chance = float(mix(np.array([seed(1000 + 100_000 * len(taken) + step)]))[0]) / 2.0 ** 64
            own.append(int(choices[min(np.searchsorted(weight, chance * weight[-1], "right"), len(choices) - 1)]))
            node, step = int(lattices.to[own[-1]]), step + 1
        rest, rest_piece = free[len(taken)]
        after = np.searchsorted(rest_piece, here, "right")
        arcs = np.concatenate([arcs[:departs], own, rest[after:]]).astype(np.int64)
        piece = np.concatenate([piece[:departs], np.full(len(own), here), rest_piece[after:]])
    limit = -queue[0][0] if queue else -np.inf
    over = np.array([p for _, p, _ in taken]) - limit
    with np.errstate(over="ignore"):
        # 1 - exp(-exp(x)), which is exp(x) for small x
        chances = np.where(over < -30, over, np.log(-np.expm1(-np.exp(np.maximum(over, -30)))))
    return [(a, p, float(c)) for (a, p, _), c in zip(taken, chances)]


def _segment(vocabulary: Vocabulary, keys: np.ndarray, texts: list[str], k: np.ndarray) -> Iterator[tuple]:
    """Up to ``k[row]`` cuts of each text: ``(row, sample, ids, log probability, log inclusion probability)``."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__  # a new piece gets the next number
    pieces = [list(map(known.__getitem__, vocabulary.cut.findall(
        vocabulary.prefix + t.replace(" ", SPACE)))) if t else [] for t in texts]
    if not known:
        yield from ((row, 0, np.zeros(0, np.int32), 0.0, 0.0) for row in range(len(texts)))
        return
    lattices = Lattices(vocabulary, list(known))
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    bounds = np.append(0, np.cumsum(sizes))
    nodes = lattices.start[np.concatenate([np.array(p, np.int64) for p in pieces])]
    place = np.arange(len(nodes)) - np.repeat(bounds[:-1], sizes)
    own_key = mix(np.repeat(keys, sizes) ^ mix(place.astype(np.uint64)))
    drawn = []
    for i in range(k.max(initial=0)):
        own = np.flatnonzero(np.repeat(k > i, sizes))
        count = np.zeros(len(nodes), np.int64)
        arcs, count[own] = lattices.draw(nodes[own], mix(own_key[own] + np.uint64(i)))
        drawn.append((arcs, np.repeat(place, count), np.append(0, np.cumsum(count))[bounds]))
    for row in range(len(texts)):
        if not sizes[row]:
            yield row, 0, np.zeros(0, np.int32), 0.0, 0.0
            continue
        free = [(arcs[at[row]:at[row + 1]], piece[at[row]:at[row + 1]]) for arcs, piece, at in drawn[:k[row]]]
        for i, (arcs, log_p, chance) in enumerate(sample_cuts(lattices, free, keys[row], int(k[row]))):
            yield row, i, _spell(vocabulary, lattices.entry[arcs]), log_p, chance


def _spell(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Replace characters outside the vocabulary by their bytes."""
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids
    parts, last = [], 0
    for i in odd:
        spelt = chr(-1 - int(ids[i])).encode("utf-8", "surrogatepass")
        parts += [ids[last:i], vocabulary.byte_ids[np.frombuffer(spelt, np.uint8)]]
        last = i + 1
    return np.concatenate([*parts, ids[last:]])


def _vocabulary(model_name: str) -> Vocabulary:
    if model_name not in _vocabularies:
        _vocabularies[model_name] = Vocabulary(SparkFiles.get(model_name))
    return _vocabularies[model_name]


def _samples(model_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_name)
        for batch in batches:
            sizes = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_CHARS, "right")))
                part = batch.slice(first, last - first)
                keys = part.column(3).to_numpy(zero_copy_only=False).view(np.uint64)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = list(_segment(vocabulary, keys, texts, part.column(4).to_numpy()))
                row, sample, ids, log_p, chance = zip(*rows)
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                n_samples = np.bincount(row)[list(row)]
                row = pa.array(row)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                restored = pc.equal(vocabulary.decode(ids), pc.fill_null(part.column(1), "").take(row))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), *[c.take(row) for c in part.columns[5:]], pa.array(sample, pa.int32()),
                     pa.array(n_samples, pa.int32()),
                     ids, pa.array(log_p), pa.array(chance), restored],
                    ["id", *part.schema.names[5:], "sample", "n_samples", "ids", "log_p", "log_inclusion", "restored"])
                first = last
    return run


def sample_segmentations(documents: DataFrame, model_path: str, k: int | Column = 2, id_col: str = "doc_id",
                         text_col: str = "text", seed: int = 11, keep: Sequence[str] = ()) -> DataFrame:
    """``k`` different random segmentations of every text; a column gives each row
    its own number, 1 at least.

    Returns ``id_col``, the columns ``keep``, ``sample`` (from 0, highest perturbed value first), ``n_samples`` (how many the row has), the
    vocabulary ``ids``, their log probability ``log_p`` and ``log_inclusion``, the
    log of the chance to be among the ``k``, by which a result is weighted down, and
    ``restored``, whether the ids decode to the text (one with the vocabulary's own
    mark for a space comes back with a space).
    A text with fewer segmentations gives fewer rows; a null or empty one gives
    one without ids. Rows with equal ids and texts give equal results.
    """
    documents.sparkSession.sparkContext.addFile(model_path)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("size"),
                            F.xxhash64(F.lit(seed), F.col(id_col).cast("string")).alias("key"),
                            (k if isinstance(k, Column) else F.lit(k)).cast("int").alias("k"), *keep)
    kept = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in keep)
    id_type = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_samples(model_path.rsplit("/", 1)[-1]), (
        f"id {id_type}, {kept}sample int, n_samples int, ids array<int>, log_p double, log_inclusion double, restored boolean")).withColumnRenamed("id", id_col)


def decode_segmentations(segmented: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Adds the text that the vocabulary ids of ``ids_col`` spell; null stays null."""
    segmented.sparkSession.sparkContext.addFile(model_path)
    name, at = model_path.rsplit("/", 1)[-1], segmented.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column(at))], [*batch.schema.names, text_col])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in segmented.schema.fields)
    return segmented.mapInArrow(run, f"{types}, `{text_col}` string")
