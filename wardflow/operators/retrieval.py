"""Guideline index and hybrid retrieval.

Index: documents are cut into overlapping word windows, tokenised, and
stored as sparse TF-IDF postings ``(chunk_id, term, weight)`` with chunk
norms.

Retrieval runs once per distinct query profile (a request's cleaned code
families; every other input of the score is a job parameter), then joins
back to the requests. A chunk's score is
``0.4 * cosine + 0.3 * keyword + 0.3 * tag``, and every chunk competes.
Profiles and chunks are described by the same features (vocabulary terms, query
words and tag prefixes), so scores are products of two sparse matrices. They are
computed for one block of profiles and one block of chunks at a time. Only a
block's best ``k`` chunks per profile are kept, and the final ranking is exact.
Blocks of profiles are large, since the features of all chunks are sent once for each.

A query word is looked for in the corpus's distinct tokens: a character-gram index
of these is joined on each word's leading gram and the substring is checked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import FAMILY_CONDITIONS

# Stop words removed from index tokens.
STOP_WORDS = ("a an the and or but in on at to for of with by from is are was were be been has have had do does "
              "did will would could should may might not no this that these those it its as if than so all each "
              "any which who their they them we our you your he she").split()

# Words every query vector contains besides the profile's own.
FIXED_QUERY_WORDS = "readmission discharge prevention follow medication"

# Families used when a request lists none.
DEFAULT_FAMILIES = ["readmission", "general"]

CHUNKING_STRATEGY = "word_window_150_overlap_30"
RETRIEVAL_STRATEGY = "hybrid_tfidf_keyword_tag"

W_COSINE, W_KEYWORD, W_TAG = 0.4, 0.3, 0.3

# Size of the blocks that retrieval sends to a task, about.
PROFILES_PER_BLOCK, CHUNKS_PER_BLOCK = 20_000, 4000

# Profiles of a block that are scored at a time: bounds the score matrices.
PROFILES_AT_ONCE = 500


def _words(c):
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(c, r"\s+"), lambda w: w != F.lit(""))


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ---------------------------------------------------------------- index

def chunk_documents(docs: DataFrame, size: int = 150, overlap: int = 30) -> DataFrame:
    """Overlapping word windows of each document.

    Windows start every ``size - overlap`` words and the one reaching the
    last word is the last: ``1 + ceil(max(n - size, 0) / stride)`` chunks.
    ``chunk_id`` is ``<doc_name>_chunk<NN>`` (at least two digits).
    """
    stride = size - overlap
    words = docs.select("doc_name", "icd_tags", _words(F.coalesce(F.col("text"), F.lit(""))).alias("w"))
    n = F.size("w")
    n_chunks = F.lit(1) + F.ceil(F.greatest(n - F.lit(size), F.lit(0)) / F.lit(float(stride))).cast("int")
    exploded = words.select("doc_name", "icd_tags", "w",
                            F.explode(F.sequence(F.lit(1), n_chunks)).alias("chunk_no"))
    start = (F.col("chunk_no") - 1) * F.lit(stride) + 1
    return exploded.select(
        F.concat(F.col("doc_name"), F.lit("_chunk"), F.format_string("%02d", F.col("chunk_no"))).alias("chunk_id"),
        "doc_name", F.col("chunk_no").cast("int").alias("chunk_no"),
        F.array_join(F.slice("w", start, F.lit(size)), " ").alias("chunk_text"), "icd_tags")


def tokenize(chunks: DataFrame, stop_words=None) -> DataFrame:
    """Lower-case ASCII words of three or more letters, minus stop words, in text order."""
    stop = F.array(*[F.lit(s) for s in (stop_words or STOP_WORDS)])
    text = F.lower(F.regexp_replace(F.coalesce(F.col("chunk_text"), F.lit("")), r"[^A-Za-z\s]", " "))
    toks = F.filter(_words(text), lambda t: (F.length(t) > 2) & ~F.array_contains(stop, t))
    return chunks.select("chunk_id", toks.alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("int"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term in each chunk."""
    return (tokens.select("chunk_id", "n_tokens", F.explode("tokens").alias("term"))
            .groupBy("chunk_id", "term").agg(F.count(F.lit(1)).alias("tf_count"), F.first("n_tokens").alias("n_tokens")))


def build_vocabulary(tokens: DataFrame, min_count: int = 2, n_chunks: int | None = None) -> DataFrame:
    """Terms with at least ``min_count`` occurrences; df and
    ``idf = ln((N + 1) / (df + 1)) + 1`` with N = all chunks (counted when
    not given)."""
    n = tokens.count() if n_chunks is None else n_chunks
    per_term = (term_counts(tokens).groupBy("term")
                .agg(F.sum("tf_count").alias("n_occurrences"), F.count(F.lit(1)).alias("df"))
                .filter(F.col("n_occurrences") >= F.lit(min_count)))
    return per_term.select("term", F.col("n_occurrences").cast("long").alias("n_occurrences"),
                           F.col("df").cast("long").alias("df"),
                           (F.log(F.lit(n + 1.0) / (F.col("df") + F.lit(1.0))) + F.lit(1.0)).alias("idf"))


def tfidf_postings(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Weight ``count / n_tokens * idf`` of every vocabulary term in every chunk
    holding it (n_tokens includes out-of-vocabulary tokens), with the
    chunk's vector norm."""
    tc = term_counts(tokens).join(vocab.select("term", "idf"), on="term", how="inner")
    weighted = tc.withColumn("weight", F.col("tf_count") / F.col("n_tokens") * F.col("idf"))
    w = Window.partitionBy("chunk_id")
    return weighted.select("chunk_id", "term", F.col("tf_count").cast("long").alias("tf_count"), "weight",
                           F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w)).alias("chunk_norm"))


# ---------------------------------------------------------------- queries

def expand_code_families(requests: DataFrame) -> DataFrame:
    """Clean family list and condition names of each request.

    Pieces of the comma list are trimmed, empty ones dropped, duplicates
    removed keeping first appearance; none left gives the default families.
    Each family maps by its first three characters to a condition name;
    unmapped families pass through.
    """
    pieces = F.filter(F.transform(F.split(F.coalesce(F.col("icd_families"), F.lit("")), ","), _strip),
                      lambda x: x != F.lit(""))
    fams = F.array_distinct(pieces)
    fams = F.when(F.size(fams) == 0, F.array(*[F.lit(x) for x in DEFAULT_FAMILIES])).otherwise(fams)
    mapping = F.create_map(*[x for k, v in FAMILY_CONDITIONS.items() for x in (F.lit(k), F.lit(v))])
    with_f = requests.withColumn("icd_families", fams)
    terms = F.array_distinct(F.transform("icd_families",
                                         lambda f: F.coalesce(F.try_element_at(mapping, F.substring(f, 1, 3)), f)))
    return with_f.withColumn("condition_terms", terms)


def profiles(expanded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct query profiles and the request → profile map.

    A profile is keyed by its family list; condition terms follow from it.
    """
    keyed = expanded.withColumn("profile", F.to_json("icd_families"))
    distinct = keyed.groupBy("profile").agg(F.first("icd_families").alias("icd_families"),
                                            F.first("condition_terms").alias("condition_terms"))
    return distinct, keyed.select("request_id", "profile")


def _lower_words(arr_col):
    """Lower-cased white-space split words of every element of a string array."""
    return F.flatten(F.transform(arr_col, lambda s: _words(F.lower(s))))


def query_word_counts(profile_df: DataFrame, feature_names=()) -> DataFrame:
    """Counts of profile-specific query words (feature names with '_' as
    space, and condition terms), per profile and word."""
    feats = F.array(*[F.lit(f.replace("_", " ")) for f in feature_names]) if feature_names else F.array().cast("array<string>")
    words = F.concat(_lower_words(feats), _lower_words(F.col("condition_terms")))
    return (profile_df.select("profile", F.explode(words).alias("term"))
            .groupBy("profile", "term").agg(F.count(F.lit(1)).alias("c")))


def fixed_word_list() -> list:
    """(word, count) pairs of the fixed query phrase."""
    rows = {}
    for w in FIXED_QUERY_WORDS.lower().split():
        rows[w] = rows.get(w, 0) + 1
    return sorted(rows.items())


def query_vectors(spark, profile_df: DataFrame, vocab: DataFrame, feature_names=()) -> DataFrame:
    """TF-IDF query vector per profile: ``c / sum(c) * idf`` over vocabulary terms.

    Also returns per-profile ``qsum`` (sum of in-vocabulary counts) and
    ``qnorm`` (vector norm) columns on every row.
    """
    spec = query_word_counts(profile_df, feature_names)
    # The fixed phrase is the same few words for every profile.
    fixed = F.array(*[F.struct(F.lit(w).alias("term"), F.lit(c).cast("long").alias("c")) for w, c in fixed_word_list()])
    fixed_per_profile = profile_df.select("profile", F.explode(fixed).alias("f")).select("profile", "f.term", "f.c")
    counts = (spec.unionByName(fixed_per_profile).groupBy("profile", "term").agg(F.sum("c").alias("c"))
              .join(vocab.select("term", "idf"), on="term", how="inner"))
    w = Window.partitionBy("profile")
    qsum = F.sum("c").over(w)
    vec = counts.select("profile", "term", "c", "idf", qsum.alias("qsum"))
    vec = vec.withColumn("weight", F.col("c") / F.col("qsum") * F.col("idf"))
    return vec.withColumn("qnorm", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w)))


def keyword_words(profile_df: DataFrame, feature_names=()) -> DataFrame:
    """Distinct lower-cased words of feature names (underscores kept) and
    condition terms, with their count per profile."""
    feats = F.array(*[F.lit(f) for f in feature_names]) if feature_names else F.array().cast("array<string>")
    words = F.array_distinct(F.concat(_lower_words(feats), _lower_words(F.col("condition_terms"))))
    return profile_df.select("profile", F.explode(words).alias("word"), F.size(words).alias("n_words"))


def _grams(text_col, max_len: int = 3):
    """Distinct substrings of length 1..max_len starting at every position."""
    def gram_at(g):
        return lambda i: F.substring(text_col, i, F.lit(g))

    parts = []
    for g in range(1, max_len + 1):
        parts.append(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text_col) - F.lit(g - 1), F.lit(1))),
                                 gram_at(g)))
    return F.array_distinct(F.filter(F.flatten(F.array(*parts)), lambda s: s != F.lit("")))


def keyword_scores(profile_df: DataFrame, chunks: DataFrame, feature_names=()) -> DataFrame:
    """Share of a profile's query words found as substrings of the lower-cased
    chunk text; only pairs with a positive share.

    A query word holds no white space, so it occurs in a text exactly when it
    occurs inside one of the text's white-space separated tokens. Matching
    therefore runs on the corpus's distinct tokens: each distinct token is
    indexed by its leading character grams once, query words are joined to
    the tokens on their first (up to three) characters and checked with a
    substring test, and the matching tokens are joined to the chunks that
    contain them.
    """
    words = keyword_words(profile_df, feature_names)
    # all of a chunk's words are in one task, so its pairs with profiles are counted where they arise
    hits = keyword_hits(words, chunks).repartition("chunk_id")
    return (hits.join(F.broadcast(words), on="word", how="inner")
            .groupBy("profile", "chunk_id")
            .agg((F.count(F.lit(1)) / F.greatest(F.first("n_words"), F.lit(1))).alias("kw_score")))


def keyword_hits(words: DataFrame, chunks: DataFrame) -> DataFrame:
    """``(word, chunk_id)`` for every query word that a chunk's lower-cased text holds."""
    lowered = chunks.select("chunk_id", F.lower(F.coalesce(F.col("chunk_text"), F.lit(""))).alias("lt"))
    chunk_tokens = lowered.select("chunk_id", F.explode(F.array_distinct(_words(F.col("lt")))).alias("token"))
    tokens = chunk_tokens.select("token").distinct()
    grams = tokens.select("token", F.explode(_grams(F.col("token"))).alias("gram"))
    distinct_words = words.select("word").distinct().withColumn("gram", F.substring("word", 1, 3))
    matched = (distinct_words.join(grams, on="gram", how="inner")
               .filter(F.instr(F.col("token"), F.col("word")) > 0).select("word", "token"))
    return matched.join(chunk_tokens, on="token", how="inner").select("word", "chunk_id").distinct()


def chunk_tags(chunks: DataFrame) -> DataFrame:
    """Chunk tags split on ',' untrimmed, and whether one equals 'general'."""
    tags = F.when(F.col("icd_tags").isNull(), F.array().cast("array<string>")).otherwise(F.split("icd_tags", ","))
    return chunks.select("chunk_id", tags.alias("tags")).withColumn(
        "is_general", F.array_contains("tags", "general"))


def tag_prefixes(chunks: DataFrame) -> DataFrame:
    """``(chunk_id, pfx)``: the leading 1 to 3 characters of the tags of chunks that
    aren't 'general'."""
    return (chunk_tags(chunks).filter(~F.col("is_general")).select("chunk_id", F.explode("tags").alias("tag"))
            .select("chunk_id", F.explode(_tag_prefixes(F.col("tag"))).alias("pfx")).distinct())


def tag_scores(profile_df: DataFrame, chunks: DataFrame) -> DataFrame:
    """Tag score of profile/chunk pairs: 0.5 for a 'general' chunk, otherwise
    the share of families whose first three characters begin a chunk tag.

    Non-general pairs come from a join of tag prefixes on family prefixes;
    general chunks score 0.5 for every profile and are returned with
    ``profile`` null, to be applied to all profiles by the caller.
    """
    families = (profile_df.select("profile", F.size("icd_families").alias("n_fam"), F.explode("icd_families").alias("family"))
                .groupBy("profile", "n_fam", F.substring("family", 1, 3).alias("pfx")).count())
    # all of a chunk's prefixes are in one task, so its pairs with profiles are counted where they arise
    return (tag_prefixes(chunks).repartition("chunk_id").join(F.broadcast(families), on="pfx", how="inner")
            .groupBy("profile", "chunk_id")
            .agg((F.sum("count") / F.greatest(F.first("n_fam"), F.lit(1))).alias("icd_score")))


def requests_by_profile(req_map: DataFrame) -> DataFrame:
    """Request ids packed by profile, up to some thousands in a row: 8 bytes a request,
    so that listings of requests and chunks can be made where the chunks are."""
    part = F.pmod(F.xxhash64("request_id"), F.lit(-(-req_map.count() // 4096) or 1))
    return req_map.groupBy("profile", part.alias("part")).agg(F.collect_list("request_id").alias("request_ids")).drop("part")


def hybrid_retrieve(spark, profile_df: DataFrame, chunks: DataFrame, vocab: DataFrame, postings: DataFrame,
                    k: int = 3, feature_names=()) -> DataFrame:
    """Top k chunks per profile by the weighted hybrid score, ties by
    document name then chunk number; ranks 1..k."""
    terms = query_vectors(spark, profile_df, vocab, feature_names)
    words = keyword_words(profile_df, feature_names)
    families = profile_df.select("profile", F.explode("icd_families").alias("family"), F.size("icd_families").alias("n"))
    # what each profile asks for, and what its score for that kind is divided by
    asked = (terms.select("profile", F.lit("term").alias("kind"), F.col("term").alias("feature"), F.col("weight").alias("value"), F.col("qnorm").alias("scale"))
             .unionByName(words.select("profile", F.lit("word").alias("kind"), F.col("word").alias("feature"), F.lit(1.0).alias("value"),
                                       F.col("n_words").cast("double").alias("scale")))
             .unionByName(families.groupBy("profile", F.lit("tag").alias("kind"), F.substring("family", 1, 3).alias("feature"))
                          .agg(F.count(F.lit(1)).cast("double").alias("value"), F.first("n").cast("double").alias("scale"))))
    # what each chunk holds of it; every chunk has a row of its own besides
    norms = postings.select("chunk_id", "chunk_norm").distinct()
    held = (chunks.join(chunk_tags(chunks).select("chunk_id", "is_general"), "chunk_id").join(norms, "chunk_id", "left")
            .select("chunk_id", F.lit("chunk").alias("kind"), F.lit(None).cast("string").alias("feature"), F.coalesce("chunk_norm", F.lit(0.0)).alias("value"),
                    "doc_name", "chunk_no", "is_general"))
    features = (postings.join(terms.select("term").distinct(), "term").select("chunk_id", F.lit("term").alias("kind"), F.col("term").alias("feature"), F.col("weight").alias("value"))
                .unionByName(keyword_hits(words, chunks).select("chunk_id", F.lit("word").alias("kind"), F.col("word").alias("feature"), F.lit(1.0).alias("value")))
                .unionByName(tag_prefixes(chunks).select("chunk_id", F.lit("tag").alias("kind"), F.col("pfx").alias("feature"), F.lit(1.0).alias("value"))))
    held = held.unionByName(features, allowMissingColumns=True)

    def blocks(rows: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """``rows`` in blocks of their own, once for each block of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("profiles", "chunks"))

    n_profiles, n_chunks = -(-profile_df.count() // PROFILES_PER_BLOCK) or 1, -(-chunks.count() // CHUNKS_PER_BLOCK) or 1
    best = (blocks(asked, "profile", "profiles", n_profiles, "chunks", n_chunks)
            .cogroup(blocks(held, "chunk_id", "chunks", n_chunks, "profiles", n_profiles))
            .applyInPandas(_best_of_block(k),
                           "profile string, chunk_id string, doc_name string, chunk_no int, combined double, tfidf_score double, "
                           "kw_score double, icd_score double"))
    # Rounded, so that mathematically equal scores (copied documents) tie exactly whatever the summation order.
    order = Window.partitionBy("profile").orderBy(F.round("combined", 12).desc(), F.col("doc_name").asc(), F.col("chunk_no").asc())
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("profile", F.col("rank").cast("int").alias("rank"), "chunk_id", "doc_name", "chunk_no",
                         "combined", "tfidf_score", "kw_score", "icd_score")


def _best_of_block(k: int):
    """Finds the k best chunks of a block for each profile of another, ties as in the ranking."""
    def best_chunks(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["profile", "chunk_id", "doc_name", "chunk_no", "combined", "tfidf_score", "kw_score", "icd_score"]
        chunks = held[held["kind"] == "chunk"].drop_duplicates("chunk_id").sort_values(["doc_name", "chunk_no"])
        if asked.empty or chunks.empty:
            return pd.DataFrame(columns=columns)
        ids, kinds = pd.Index(chunks["chunk_id"]), {}
        for kind in ("term", "word", "tag"):
            rows = held[held["kind"] == kind]
            codes, features = pd.factorize(rows["feature"])
            kinds[kind] = features, codes, ids.get_indexer(rows["chunk_id"]), rows["value"].to_numpy(float)
        part = pd.factorize(asked["profile"])[0] // PROFILES_AT_ONCE
        return pd.concat([best_of(some, chunks, kinds, columns) for _, some in asked.groupby(part)])

    def best_of(asked: pd.DataFrame, chunks: pd.DataFrame, kinds: dict, columns: list) -> pd.DataFrame:
        profiles = pd.Index(asked["profile"].unique())

        def products(kind: str) -> tuple[np.ndarray, np.ndarray]:
            left, (known, codes, at, values) = asked[asked["kind"] == kind], kinds[kind]
            features = pd.Index(left["feature"].unique())
            a, b, scale = np.zeros((len(profiles), len(features))), np.zeros((len(features), len(chunks))), np.zeros(len(profiles))
            a[profiles.get_indexer(left["profile"]), features.get_indexer(left["feature"])] = left["value"]
            row = features.get_indexer(known)[codes]
            b[row[row >= 0], at[row >= 0]] = values[row >= 0]
            scale[profiles.get_indexer(left["profile"])] = left["scale"]
            return a @ b, scale[:, None]

        dot, norm = products("term")
        norm = norm * chunks["value"].to_numpy(float)
        cosine = np.where(norm < 1e-10, 0.0, dot / np.maximum(norm, 1e-10))
        keyword, tag = (found / np.maximum(n, 1.0) for found, n in (products("word"), products("tag")))
        tag[:, chunks["is_general"].to_numpy(bool)] = 0.5
        combined = W_COSINE * cosine + W_KEYWORD * keyword + W_TAG * tag
        left, rows = np.round(combined, 12), np.arange(len(profiles))
        best = []
        for _ in range(min(k, len(chunks))):
            at = left.argmax(axis=1)  # the first of equals
            chosen = chunks.iloc[at]
            best.append(pd.DataFrame(dict(zip(columns, (
                profiles, chosen["chunk_id"].to_numpy(), chosen["doc_name"].to_numpy(), chosen["chunk_no"].to_numpy(int),
                combined[rows, at], cosine[rows, at], keyword[rows, at], tag[rows, at])))))
            left[rows, at] = -np.inf
        return pd.concat(best)

    return best_chunks


def _tag_prefixes(tag_col):
    """Leading 1..3 characters of a tag (non-empty)."""
    lengths = F.sequence(F.lit(1), F.greatest(F.least(F.length(tag_col), F.lit(3)), F.lit(1)))
    return F.filter(F.transform(lengths, lambda g: F.substring(tag_col, 1, g)), lambda x: x != F.lit(""))


def family_coverage(families: DataFrame, hits: DataFrame, chunks: DataFrame, key: str = "request_id") -> DataFrame:
    """Per family: requests listing it, and how many of them got a hit whose
    chunk carries a tag beginning with the family's first three characters
    (the tag-score rule; 'general' chunks do not cover a family).

    ``families`` has ``key`` and ``icd_families``; ``hits`` has ``key`` and
    ``chunk_id``. Tags of hit chunks are expanded to their 1..3-character
    prefixes and equi-joined on (key, prefix).
    """
    fams = (families.select(key, F.explode(F.array_distinct("icd_families")).alias("family"))
            .withColumn("pfx", F.substring("family", 1, 3)))
    tags = chunk_tags(chunks).select("chunk_id", F.explode("tags").alias("tag"))
    hit_pfx = (hits.select(key, "chunk_id").join(tags, on="chunk_id", how="inner")
               .select(key, F.explode(_tag_prefixes(F.col("tag"))).alias("pfx")).distinct())
    covered = fams.join(hit_pfx, on=[key, "pfx"], how="left_semi").groupBy("family").agg(
        F.count(F.lit(1)).alias("n_covered"))
    listed = fams.groupBy("family").agg(F.count(F.lit(1)).alias("n_requests"))
    return (listed.join(covered, on="family", how="left")
            .select("family", F.col("n_requests").cast("long"),
                    F.coalesce(F.col("n_covered"), F.lit(0)).cast("long").alias("n_covered"),
                    (F.coalesce(F.col("n_covered"), F.lit(0)) / F.col("n_requests")).alias("coverage_share")))


def hit_documents(hits: DataFrame, key: str = "request_id") -> DataFrame:
    """Distinct document names of each key's hits in rank order."""
    ordered = hits.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", "doc_name"))).alias("h"))
    return ordered.select(key, F.array_distinct(F.transform("h", lambda x: x["doc_name"])).alias("hit_docs"))


def resolve_responses(requests: DataFrame, responses: DataFrame, hits: DataFrame) -> DataFrame:
    """Citations and fallback flag from a supplied response or the retrieved
    documents: the text after the first 'CITATIONS:' when present, else the
    hits' distinct document names joined by ', '; no response text means
    fallback."""
    docs = hit_documents(hits)
    j = (requests.select("request_id")
         .join(responses.select("request_id", "response_text"), on="request_id", how="left")
         .join(docs, on="request_id", how="left"))
    doc_text = F.array_join(F.coalesce("hit_docs", F.array().cast("array<string>")), ", ")
    has_text = F.col("response_text").isNotNull()
    has_cit = has_text & F.col("response_text").contains("CITATIONS:")
    after = F.regexp_extract("response_text", r"(?s)CITATIONS:\s*(.*)", 1)
    return j.select("request_id", (~has_text).alias("fallback_used"),
                    F.when(has_cit, after).otherwise(doc_text).alias("citations"))


def check_citations(responses: DataFrame, documents: DataFrame, hits: DataFrame) -> DataFrame:
    """How many documents each response cites, how many of them don't exist and how
    many exist but weren't retrieved for its request.

    Cited names stand after the first 'CITATIONS:', separated by commas; names
    compare exactly and count once. Responses without text are left out.
    """
    listed = F.regexp_extract("response_text", r"(?s)CITATIONS:(.*)", 1)
    names = F.array_distinct(F.filter(F.transform(F.split(listed, ","), _strip), lambda n: n != ""))
    cited = responses.filter("response_text is not null").select("request_id", names.alias("names"))
    each = (cited.select("request_id", F.explode("names").alias("doc_name"))
            .join(documents.select("doc_name").distinct().withColumn("exists", F.lit(True)), "doc_name", "left")
            .join(hits.select("request_id", "doc_name").distinct().withColumn("retrieved", F.lit(True)), ["request_id", "doc_name"], "left"))
    faults = each.groupBy("request_id").agg(F.count_if(F.col("exists").isNull()).alias("n_unknown"),
                                            F.count_if(F.col("exists") & F.col("retrieved").isNull()).alias("n_not_retrieved"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    status = (F.when(F.size("names") == 0, "uncited").when(n("n_unknown") + n("n_not_retrieved") > 0, "unsupported")
              .otherwise("supported"))
    return cited.join(faults, "request_id", "left").select(
        "request_id", F.size("names").cast("long").alias("n_cited"), n("n_unknown").alias("n_unknown"),
        n("n_not_retrieved").alias("n_not_retrieved"), status.alias("status"))
