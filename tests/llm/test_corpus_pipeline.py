"""The corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from wardflow.llm.queries import vocabulary as model  # noqa: E402
from wardflow.llm.segmentation import decode_segmentations  # noqa: E402


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    random.seed(8)
    words = ["".join(random.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(random.randint(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(random.choice(words) for _ in range(n))
    # Made-up texts: good ones, a near copy, short ones that the rules reject, and odd rows.
    rows = [(i, text(120), "en", "ab"[i % 3 == 0]) for i in range(60)]
    rows += [(100, rows[5][1] + " more", "en", "a"), (101, "too short", "en", "a"), (102, None, "en", None), (103, "", None, "b"),
             (104, text(100) + " Mrs. Anna Keller", "en", "a")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    (spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
     .repartition(3).write.parquet(f"{folder}/documents.parquet"))
    return folder


def test_samples_are_numbered_in_training_order_and_copies_differ(spark, root):
    out = decode_segmentations(corpus_pipeline.run(spark, root), model()).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(len(out)))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    ids = {r["doc_id"] for r in out}
    assert not ids & {100, 101, 102, 103} and len(ids) > 30
    assert all(r["text"] == texts[r["doc_id"]] for r in out if r["doc_id"] != 104)
    assert not any("Keller" in r["text"] for r in out)
    cuts = {(r["doc_id"], tuple(r["ids"])) for r in out}
    assert len(cuts) == len(out) > len(ids)


def test_empty_documents_pass_all_stages(spark, root, tmp_path):
    spark.read.parquet(f"{root}/documents.parquet").filter(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
