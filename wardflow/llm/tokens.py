"""Token counts of whole texts under a byte-pair vocabulary.

A piece of text starts as a linked list of characters. All adjacent pairs that
the vocabulary can merge wait in a heap; the pair of the best rank is merged
first, the leftmost among equals, and its new neighbours join the heap. The
count is the number of characters (of bytes for a character outside the
vocabulary) less the number of merges; no token is ever written out.

Texts are cut where no vocabulary entry can reach across, so the cuts change
no count, and each task remembers the counts of pieces it has met.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
#: Pieces that a task remembers at most; it then starts afresh.
REMEMBERED = 1_000_000
#: Characters of a text that are looked at together.
STRETCH = 1 << 20

_counters: dict[str, PieceCounter] = {}


class PieceCounter:
    """Counts tokens by the ranks of a vocabulary's merges."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces):
            raise ValueError("only byte-pair models with byte fallback that take texts as they are can be counted")
        normal = model.SentencePiece.NORMAL
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.rank = {p.piece: -p.score for p in model.pieces if p.type == normal}
        if any(c not in self.rank for piece in self.rank for c in piece):
            raise ValueError("every character of the vocabulary's entries must be an entry")
        self.cut = re.compile(uncrossed(self.rank))
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        total, known, at = 0, self.known, 0
        text = self.prefix + text.replace(" ", SPACE) if text else ""
        for piece in self.cut.finditer(text) if len(text) > STRETCH else self.cut.findall(text):
            piece = piece if isinstance(piece, str) else piece[0]
            n = known.get(piece)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = self.merge(piece)
                if len(piece) <= 64:
                    known[piece] = n
            total += n
        return total

    def merge(self, piece: str) -> int:
        rank = self.rank
        parts: list[str | None] = list(piece)
        n = len(parts)
        count = sum(1 if c in rank else len(c.encode()) for c in parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = []
        for i in range(n - 1):
            both = parts[i] + parts[i + 1]
            if both in rank:
                waiting.append((rank[both], i, both))
        heapq.heapify(waiting)
        while waiting:
            _, i, both = heapq.heappop(waiting)
            if parts[i] is None or (j := after[i]) >= n or len(parts[i]) + len(parts[j]) != len(both) \
                    or not both.startswith(parts[i]):
                continue  # one of the two was merged meanwhile
            parts[i], parts[j] = both, None
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (more := both + parts[k]) in rank:
                    heapq.heappush(waiting, (rank[more], i, more))
            if (h := before[i]) >= 0 and (more := parts[h] + both) in rank:
                heapq.heappush(waiting, (rank[more], h, more))
        return count


def uncrossed(entries) -> str:
    """Pattern of the pieces that no entry joins.

    Spaces begin a piece. Letters and other characters part, except at the few
    characters that some entry joins to letters. A character of no longer entry
    is a piece of its own.
    """
    if any(b == SPACE != a for e in entries for a, b in zip(e, e[1:])):
        return r"(?s:.+)"
    letter = re.compile(r"[^\W\d_]")
    merged = {c for e in entries if len(e) > 1 for c in e if not letter.match(c)} - {SPACE}
    joining = {c for e in entries for a, b in zip(e, e[1:]) if SPACE not in (a, b)
               and bool(letter.match(a)) != bool(letter.match(b)) for c in (a, b) if not letter.match(c)}
    one_of = lambda chars: "[" + re.escape("".join(sorted(chars))) + "]" if chars else "(?!)"
    run = rf"(?:[^\W\d_]++|{one_of(merged - joining)}++)"
    more = rf"(?:{one_of(joining)}++{run}?)*+"
    return rf"{SPACE}++{run}?{more}|{run}{more}|{one_of(joining)}++{run}?{more}|(?s:.)"


def _counts(model_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_name not in _counters:
            _counters[model_name] = PieceCounter(SparkFiles.get(model_name))
        counter = _counters[model_name]
        for batch in batches:
            texts = batch.column(1)
            counts = [counter.count(text.as_py() or "") for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])
    return run


def token_counts(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` of every row.

    ``model_path`` names a SentencePiece byte-pair model; Spark hands the file to
    the executors. Counts are those of the library without begin and end
    tokens. Null and empty texts have 0 bytes and tokens.
    """
    documents.sparkSession.sparkContext.addFile(model_path)
    kept = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = documents.schema[id_col].dataType.simpleString()
    return (kept.mapInArrow(_counts(model_path.rsplit("/", 1)[-1]), f"id {id_type}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))
