"""Credentials in texts, told from examples by who holds them.

A key that stands in the manual is copied by many; a live one belongs to a
single owner. All candidate strings of the corpus are hashed and counted by
the distinct repositories and owners in whose texts they occur. Spans of known
form are always reported. Other long random-looking strings are reported only
while few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import checkpoint_dir

#: Kinds in the order in which spans with the same start are listed. Each has a
#: pattern and a test of what it matched; ``v`` is the secret itself.
ASSIGN = r"""(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGN, "length(v) >= 6"),
    "access": (r"AKIA[A-Z0-9]+", "length(v) >= 20"),
    "hex": (r"[0-9a-f]{24,}+", "true"),
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+",
               "v rlike '[A-Za-z]' and v rlike '[0-9].*[0-9].*[0-9]' and size(array_distinct(split(v, ''))) >= 10"),
}
BASE = ["assign", "access", "hex"]


def _matches(text: Column, kind: str) -> Column:
    """Every match with its length and that of the text since the one before."""
    pattern, test = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = (lambda m: F.regexp_extract(m, pattern, 1)) if kind == "assign" else (lambda m: m)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rank = F.lit(list(KINDS).index(kind))
    described = F.transform(found, lambda m, i: F.struct(
        rank.alias("kind"), i.alias("i"), F.get(gaps, i).alias("gap"), F.length(m).alias("length"), secret(m).alias("v")))
    return F.when(text.rlike(pattern), described).otherwise(F.array().cast(
        "array<struct<kind:int,i:int,gap:int,length:int,v:string>>"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each ``hash``. Rows without an owner
    count as one owner."""
    held = candidates.select("hash", "repository", "owner").distinct()
    repositories = held.groupBy("hash").agg(F.count("*").alias("n_repositories"))
    owners = held.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("n_owners"))
    return repositories.join(owners, "hash")


def find_credentials(documents: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id",
                     text_col: str = "text", max_owners: int = 2) -> DataFrame:
    """``(id_col, found)`` of every row, also of those without a credential.

    ``found`` lists ``kind``, ``start``, ``end`` (characters, end exclusive),
    ``hash`` (SHA-256 of the secret), ``n_repositories``, ``n_owners`` and
    ``live`` (at most ``max_owners`` hold it), by start and kind. Matches of one
    kind never overlap. A null text has none. Rows that repeat an id stay apart.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.col("_text")
    scanned = documents.select(F.col(id_col).alias("_id"), repository.cast("string").alias("repository"),
                               owner.cast("string").alias("owner"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    scanned = (scanned.withColumns({f"_{k}": _matches(text, k) for k in KINDS})
               .select("_id", "repository", "owner", F.monotonically_increasing_id().alias("_row"),
                       F.concat(*[f"_{k}" for k in KINDS]).alias("matches")).checkpoint())
    names = F.array(*[F.lit(k) for k in KINDS])
    before = Window.partitionBy("_row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    passed = F.lit(False)
    for i, (_, test) in enumerate(KINDS.values()):
        passed = passed | ((F.col("kind") == i) & F.expr(test))
    spans = (scanned.select("_row", "repository", "owner", F.explode("matches").alias("m"))
             .select("_row", "repository", "owner", "m.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
             .withColumn("start", F.col("end") - F.col("length"))
             .filter(passed).withColumn("hash", F.sha2("v", 256)).drop("v", "gap", "length", "i"))
    # a random-looking string is left out only where a span of known form covers that very place
    covered_to = F.max(F.when(F.col("kind") < len(BASE), F.col("end"))).over(Window.partitionBy("_row").orderBy("start"))
    spans = (spans.withColumn("covered_to", F.coalesce(covered_to, F.lit(0)))
             .filter((F.col("kind") < len(BASE)) | (F.col("covered_to") < F.col("end"))).drop("covered_to").checkpoint())
    reported = (spans.join(ownership(spans), "hash").withColumn("live", F.col("n_owners") <= max_owners)
                .filter((F.col("kind") < len(BASE)) | F.col("live")))
    listed = reported.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "hash", "n_repositories", "n_owners", "live"))).alias("found"))
    named = F.transform("found", lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"], s["end"], s["hash"], s["n_repositories"], s["n_owners"], s["live"]))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,hash:string,n_repositories:bigint,n_owners:bigint,live:boolean>>")
    return (scanned.select("_row", "_id").join(listed, "_row", "left")
            .select(F.col("_id").alias(id_col), F.coalesce(named, empty).alias("found")))
