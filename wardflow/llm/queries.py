"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.archives import read_archives, write_archives
from wardflow.llm.codes import encode_vectors, fit_codebooks
from wardflow.llm.contamination import find_contamination
from wardflow.llm.credentials import BASE, find_credentials
from wardflow.llm.licenses import find_licenses, notice_templates
from wardflow.llm.mixing import training_positions, word_count
from wardflow.llm.near_duplicates import near_duplicates
from wardflow.llm.neighbours import nearest_neighbours
from wardflow.llm.pii import replace_personal_data
from wardflow.llm.quality import judge_quality
from wardflow.llm.segmentation import sample_segmentations
from wardflow.llm.tokens import token_counts

#: Key of the surrogates; a deployment passes its own.
SURROGATE_KEY = "wardflow"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def curriculum(documents: DataFrame) -> DataFrame:
    """One weight schedule per source of ``documents``.

    By source name, null last, overall weights are 3, 1, 2 and so on. The heavy
    ones fade over training, the others come in later, each by half of its weight.
    """
    # one row per source from here on
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    weight = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), place + 1)
    tilt = F.when(place == 0, 0.5).otherwise(-0.5)
    return documents.select("source").distinct().select(
        "source", F.array(weight * (1 + tilt), weight, weight * (1 - tilt)).alias("schedule"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources reads."""
    documents = _table(spark, root, "documents")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = training_positions(sizes, curriculum(documents), F.col("words"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", "document.source", "positions")


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to."""
    return near_duplicates(_table(spark, root, "documents"), width=2)


def surrogate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return replace_personal_data(documents, SURROGATE_KEY, count_col="n_entities")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents meet the quality rules of their language and source."""
    judged = judge_quality(_table(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    return read_archives(*write_archives(_table(spark, root, "pages")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4,096."""
    return (token_counts(_table(spark, root, "documents"), vocabulary())
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document. A source is an owner, and its documents in
    one language are a repository."""
    found = find_credentials(_table(spark, root, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda spans: F.size(spans).cast("long")
    return found.select(
        "doc_id", *[count(of(k)).alias(f"n_{k}") for k in BASE], F.sha2(listed(of(*BASE)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), count(F.filter("found", lambda s: s["live"])).alias("n_live"),
        count(F.filter("found", lambda s: ~s["live"])).alias("n_copied"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(_table(spark, root, "documents"), notice_templates(spark))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two different random segmentations of every document."""
    return sample_segmentations(_table(spark, root, "documents"), vocabulary())


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with its label."""
    vectors = _table(spark, root, "embeddings")
    codebooks = fit_codebooks(vectors)
    codes = encode_vectors(vectors, codebooks, keep=("vec_id", "label")).checkpoint()
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
