"""From raw documents to training samples, in five stages.

Low-quality texts go first, then all but one of each class of near-equal texts.
Personal data is replaced in what is left. The rest is repeated and ordered to
the weights of its sources, and each copy is cut into vocabulary pieces at
random.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.mixing import training_positions, word_count
from wardflow.llm.near_duplicates import near_duplicates
from wardflow.llm.pii import replace_personal_data
from wardflow.llm.quality import judge_quality
from wardflow.llm.queries import SURROGATE_KEY, curriculum, vocabulary
from wardflow.llm.segmentation import sample_segmentations
from wardflow.session import checkpoint_dir


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` less those whose verdict is not to be kept."""
    return docs.join(verdicts.filter("not kept and doc_id is not null").select("doc_id").distinct(), "doc_id", "left_anti"
                     ).select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, judge_quality(docs))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, near_duplicates(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return replace_personal_data(docs, SURROGATE_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix reads it, in training order."""
    mixed = training_positions(docs, curriculum(docs), word_count(F.col("text")), ordered=False)
    return (mixed.select("document", F.explode("positions").alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("document.*"))


def segment(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document cut into vocabulary pieces, each copy in its own way.

    ``docs`` is read from Parquet files in training order; ``position`` numbers its
    rows in that order, from 0.
    """
    docs = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # one row per file
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    files = docs.groupBy("file").agg(F.count("*").alias("n")).select("file", before.alias("before"))
    copies = Window.partitionBy("doc_id", F.xxhash64("text"))
    docs = (docs.join(files, "file").withColumn("position", F.col("before") + F.col("row"))
            .withColumn("copy", F.row_number().over(copies.orderBy("position")) - 1)
            .withColumn("k", F.count("*").over(copies)))
    # a text with fewer ways to be cut than copies repeats them
    cuts = sample_segmentations(docs, vocabulary(), F.col("k"), keep=("position", "copy"))
    return cuts.filter("sample = copy % n_samples").drop("copy", "sample", "n_samples")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("segmentation", segment),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored beside the
    checkpoints and read again by the next stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
