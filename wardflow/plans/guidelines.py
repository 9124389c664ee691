"""Jobs over the guideline documents and summary requests: the TF-IDF index
and its manifest, query profiles, the three retrieval scores, hybrid top-k
retrieval, citations, prompts and cited summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import HIGH_RISK_PREFIXES
from ..operators import evaluate as evl
from ..operators import retrieval as rt
from ..operators.audit import fingerprint
from ..operators.serving import first_arrivals
from ..session import work_dir
from ..sources import sinks, store
from ..sources.tables import read_table
from . import modeling
from .context import reliable
from .ingest import published_canonical


# Documents that one task cuts into chunks, and chunks whose terms it counts, about.
# Texts are compressed too well for the size of their files to tell the work.
DOCUMENTS_PER_TASK, CHUNKS_PER_TASK = 500, 2000


def _docs(spark, root):
    return read_table(spark, root, "guideline_docs")


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """150-word windows with 30 words of overlap, inheriting document tags."""
    return rt.chunk_documents(_docs(spark, root))


def tokenize_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Index tokens of every chunk."""
    return rt.tokenize(rt.chunk_documents(_docs(spark, root)))


def index_tables(spark: SparkSession, root: str):
    """Chunks, vocabulary and postings of the published index. It is built first
    if the documents have changed since, else none of them is read."""
    folder = _index_folder(spark, root)
    return tuple(spark.read.parquet(f"{folder}/{t}") for t in ("chunks", "vocabulary", "postings"))


def _index_folder(spark: SparkSession, root: str) -> str:
    key = store.input_key(spark, root, "guideline_docs")
    return store.snapshot(spark, "guideline_index", key, lambda: publish_index(spark, root))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms occurring at least twice, with document frequency and IDF."""
    return index_tables(spark, root)[1]


def tfidf_postings(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight per chunk and term, with chunk norms."""
    return index_tables(spark, root)[2]


def summary_requests(spark: SparkSession, root: str) -> DataFrame:
    """rag_summary requests, one per request id (first arrival)."""
    reqs = read_table(spark, root, "prediction_requests").filter(F.col("endpoint") == "rag_summary")
    return first_arrivals(reqs)


def expand_code_families(spark: SparkSession, root: str) -> DataFrame:
    """Clean family lists and condition names per summary request."""
    return rt.expand_code_families(summary_requests(spark, root)).select(
        "request_id", "icd_families", "condition_terms")


def _profiles(spark, root):
    expanded = rt.expand_code_families(summary_requests(spark, root))
    prof, req_map = rt.profiles(expanded)
    return reliable(prof), reliable(req_map)


def query_vectors(spark: SparkSession, root: str, feature_names=()) -> DataFrame:
    """TF-IDF query vector of every summary request."""
    prof, req_map = _profiles(spark, root)
    vocab = index_tables(spark, root)[1]
    qv = rt.query_vectors(spark, prof, vocab, feature_names)
    return req_map.join(qv, on="profile", how="inner").select("request_id", "term", "weight")


def keyword_scores(spark: SparkSession, root: str, feature_names=()) -> DataFrame:
    """Keyword presence share per request and chunk (positive only)."""
    prof, req_map = _profiles(spark, root)
    chunks = index_tables(spark, root)[0]
    kw = rt.keyword_scores(prof, chunks, feature_names)
    return (kw.join(F.broadcast(rt.requests_by_profile(req_map)), on="profile", how="inner")
            .select(F.explode("request_ids").alias("request_id"), "chunk_id", "kw_score"))


def tag_scores(spark: SparkSession, root: str) -> DataFrame:
    """Tag match score per request and chunk (positive only)."""
    prof, req_map = _profiles(spark, root)
    chunks = index_tables(spark, root)[0]
    matched = rt.tag_scores(prof, chunks).select("profile", "chunk_id", "icd_score")
    general = (rt.chunk_tags(chunks).filter(F.col("is_general")).select("chunk_id")
               .withColumn("icd_score", F.lit(0.5)))
    requests = F.broadcast(rt.requests_by_profile(req_map))
    per_profile = matched.join(requests, on="profile", how="inner")
    # A 'general' chunk scores 0.5 for every request, so this listing is by
    # definition requests x general chunks; retrieval itself never builds it.
    gen = general.repartition(4 * spark.sparkContext.defaultParallelism).crossJoin(requests)
    return per_profile.select("request_ids", "chunk_id", "icd_score").unionByName(gen.select("request_ids", "chunk_id", "icd_score")).select(
        F.explode("request_ids").alias("request_id"), "chunk_id", "icd_score")


def retrieve_for_requests(spark: SparkSession, root: str, k: int = 3, feature_names=()):
    prof, req_map = _profiles(spark, root)
    chunks, vocab, postings = index_tables(spark, root)
    hits = rt.hybrid_retrieve(spark, prof, chunks, vocab, postings, k, feature_names)
    return req_map.join(hits, on="profile", how="inner").drop("profile")


def hybrid_retrieve(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top three chunks per summary request by the hybrid score."""
    return retrieve_for_requests(spark, root, k).select(
        "request_id", "rank", "chunk_id", "doc_name", "combined", "tfidf_score", "kw_score", "icd_score")


def hybrid_retrieve_features(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top three chunks per summary request when the query words also hold
    the served model's five global top features (underscores as spaces for
    the TF-IDF part, kept for keyword matching), so passages about the
    model's main risk factors rank higher."""
    meta, prep = modeling.model_bundle(spark, root)[:2]
    readable = prep.readable_names()
    features = tuple(readable.get(f, f) for f in meta["models"][modeling.SERVED]["top_features"])
    return retrieve_for_requests(spark, root, k, features).select(
        "request_id", "rank", "chunk_id", "doc_name", "combined", "tfidf_score", "kw_score", "icd_score")


def retrieval_coverage_by_family(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per ICD family listed by summary requests: how many requests list it
    and what share of them got a top-k passage tagged for that family, to
    show where the guideline corpus has gaps."""
    prof, req_map = _profiles(spark, root)
    chunks = index_tables(spark, root)[0]
    hits = reliable(retrieve_for_requests(spark, root, k))
    families = req_map.join(prof.select("profile", "icd_families"), on="profile", how="inner")
    return rt.family_coverage(families, hits, chunks)


def resolve_responses(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Citations and fallback flag per summary request.

    Retrieved documents are only read for requests with a response row that
    does not carry its own citations (or with no response at all), so the
    retrieval runs only for the query profiles of those requests.
    """
    reqs = summary_requests(spark, root)
    responses = read_table(spark, root, "llm_responses")
    prof, req_map = _profiles(spark, root)
    chunks, vocab, postings = index_tables(spark, root)
    all_cited = (responses.groupBy("request_id")
                 .agg(F.bool_and(F.coalesce(F.col("response_text").contains("CITATIONS:"), F.lit(False))).alias("c"))
                 .filter(F.col("c")).select("request_id"))
    need = req_map.join(all_cited, on="request_id", how="left_anti")
    need_prof = prof.join(need.select("profile"), on="profile", how="left_semi")
    hits = rt.hybrid_retrieve(spark, need_prof, chunks, vocab, postings, k)
    return rt.resolve_responses(reqs, responses, need.join(hits, on="profile", how="inner").drop("profile"))


def index_version(source_hash: str) -> str:
    """Version of an index: the beginning of its documents' content hash."""
    return source_hash[:12]


def publish_index(spark: SparkSession, root: str, created_by: str = "wardflow") -> str:
    """Build the index tables (chunks, vocabulary with IDF, postings with norms) as
    the current snapshot of these documents, and append its manifest row with the
    corpus content hash to the log of indexes. Returns the snapshot's folder."""
    out = store.new_snapshot(spark, "guideline_index", store.input_key(spark, root, "guideline_docs"))

    def publish(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    docs = _docs(spark, root)
    n_docs = docs.count()
    chunks = publish("chunks", rt.chunk_documents(docs.repartition(-(-n_docs // DOCUMENTS_PER_TASK) or 1)))
    n_chunks = chunks.count()
    tokens = reliable(rt.tokenize(chunks).repartition(-(-n_chunks // CHUNKS_PER_TASK) or 1, "chunk_id"))
    vocab = publish("vocabulary", rt.build_vocabulary(tokens, n_chunks=n_chunks))
    postings = publish("postings", rt.tfidf_postings(tokens, vocab))
    row = (n_docs, n_chunks, vocab.count(), postings.count(), fingerprint(docs).first()["content_hash"],
           rt.CHUNKING_STRATEGY, rt.RETRIEVAL_STRATEGY)
    manifest = publish("manifest", spark.createDataFrame(
        [row], "n_documents long, n_chunks long, n_terms long, n_postings long, source_hash string, "
               "chunking_strategy string, retrieval_strategy string"))
    log = manifest.select(F.lit(index_version(row[4])).alias("index_version"), "source_hash",
                          "n_documents", "n_chunks", "chunking_strategy", "retrieval_strategy")
    sinks.append_log(sinks.with_audit_columns(log, created_by), work_dir(spark, "governance", "rag_index_metadata"))
    store.commit_snapshot(spark, out)
    return out


def build_guideline_index(spark: SparkSession, root: str, created_by: str = "wardflow") -> DataFrame:
    """Build and publish the index anew; returns its manifest."""
    return spark.read.parquet(f"{publish_index(spark, root, created_by)}/manifest").drop("source_hash")


def plan_discharge_guidance(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` guideline passages that fit the diagnoses of each visit that the
    served model flags.

    Visits and diagnoses come from the published canonical tables and passages from
    the published index; either is rebuilt only after its input has changed. Visits
    with the same high-risk families share one search.
    """
    from .scoring import SERVED_MODEL
    tables = published_canonical(spark, root)
    # a stored score also counts for a visit that was set aside
    visits = tables["visit"].unionByName(tables["rejected/visit"].drop("reject_reason"))
    scores = read_table(spark, root, "risk_scores")
    flagged = reliable(evl.assign_risk_tier(evl.scored_set(scores, visits, SERVED_MODEL)).filter("flagged"))
    prefixes = F.array(*[F.lit(p) for p in sorted(HIGH_RISK_PREFIXES)])
    families = (tables["condition"].join(flagged.select("hadm_id").distinct(), "hadm_id", "left_semi")
                .select("hadm_id", F.explode(F.filter(prefixes, lambda p: F.col("icd_code").startswith(p))).alias("family"))
                .groupBy("hadm_id").agg(F.sort_array(F.collect_set("family")).alias("families")))
    asked = rt.expand_code_families(flagged.join(families, "hadm_id", "left").select(
        F.col("hadm_id").alias("request_id"), F.array_join("families", ",").alias("icd_families")))
    prof, visit_map = rt.profiles(reliable(asked))
    prof = reliable(prof)
    hits = rt.hybrid_retrieve(spark, prof, *index_tables(spark, root), k)
    found = hits.join(prof.select("profile", F.col("icd_families").alias("families")), "profile")
    return (flagged.join(visit_map.withColumnRenamed("request_id", "hadm_id"), "hadm_id").join(found, "profile")
            .select("hadm_id", "subject_id", "predicted_risk", "families", "rank", "chunk_id", "doc_name", "combined"))


def request_context(spark: SparkSession, root: str) -> DataFrame:
    """Per summary request: stay and prior visits of its visit, the risk that the
    served model gives it, what drives that risk, and the model's version. A visit
    without a feature row has neither risk nor drivers."""
    reqs = reliable(rt.expand_code_families(summary_requests(spark, root)))
    served, info = modeling.served_visits(spark, root, reqs)
    # the feature table that was scored has every visit, so the event log isn't read again
    ctx = served.select("hadm_id", "stay.los_days", "stay.n_prior_admissions", "predicted_risk", "top_drivers")
    return reqs.join(ctx, on="hadm_id", how="left").withColumn("model_version", F.lit(info["model_version"]))


def assemble_prompts(spark: SparkSession, root: str, k: int = 3, feature_names=(),
                     hits: DataFrame | None = None, context: DataFrame | None = None) -> DataFrame:
    """Prompt text per summary request: risk and its drivers, conditions, stay,
    prior visits and the numbered retrieved passages in rank order. ``hits`` are the
    retrieved chunks and ``context`` is the ``request_context`` when the caller
    already has them."""
    ctx = context if context is not None else request_context(spark, root)
    hits = hits if hits is not None else retrieve_for_requests(spark, root, k, feature_names)
    chunks = index_tables(spark, root)[0].select("chunk_id", "chunk_text")
    passages = (hits.join(chunks, on="chunk_id", how="inner")
                .groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("rank", "doc_name", "chunk_text"))).alias("p")))
    numbered = F.array_join(F.transform("p", lambda x: F.format_string("[%d] (%s) %s", x["rank"], x["doc_name"],
                                                                        x["chunk_text"])), "\n")
    risk_pct = F.floor(F.col("predicted_risk") * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)
    text = F.concat_ws("\n",
                       F.format_string("Readmission risk: %s%%", F.coalesce(risk_pct.cast("string"), F.lit("unknown"))),
                       F.concat(F.lit("Top factors: "), F.coalesce("top_drivers", F.lit("unknown"))),
                       F.concat(F.lit("Conditions: "), F.array_join("condition_terms", ", ")),
                       F.format_string("Length of stay: %s days",
                                       F.coalesce((F.floor(F.col("los_days") * 10 + 0.5) / 10).cast("string"), F.lit("unknown"))),
                       F.format_string("Prior admissions: %s", F.coalesce(F.col("n_prior_admissions").cast("string"), F.lit("unknown"))),
                       F.lit("Guideline passages:"), F.coalesce(numbered, F.lit("")))
    return ctx.join(passages, on="request_id", how="left").select("request_id", "hadm_id", text.alias("prompt_text"))


def cited_summaries(spark: SparkSession, root: str, k: int = 3, hits: DataFrame | None = None,
                    context: DataFrame | None = None) -> DataFrame:
    """Template summary per request naming the distinct documents of the top
    two hits, citations of the top k, scores, versions and trace id. The index
    version is that of an index built from the same documents.
    ``hits`` and ``context`` are as for ``assemble_prompts``."""
    ctx = context if context is not None else request_context(spark, root)
    hits = hits if hits is not None else retrieve_for_requests(spark, root, k)
    per = hits.groupBy("request_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "chunk_id", "doc_name", "combined", "tfidf_score", "kw_score", "icd_score"))).alias("h"))
    top2 = F.array_distinct(F.transform(F.slice("h", 1, 2), lambda x: x["doc_name"]))
    cites = F.array_distinct(F.transform("h", lambda x: x["doc_name"]))
    risk_pct = F.floor(F.col("predicted_risk") * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)
    text = F.concat(
        F.lit("Discharge planning summary. Estimated 30-day readmission risk: "),
        F.coalesce(F.concat(risk_pct.cast("string"), F.lit("%")), F.lit("unknown")),
        F.lit(". Conditions: "), F.array_join("condition_terms", ", "),
        F.lit(". Relevant guidance: "), F.coalesce(F.array_join(top2, ", "), F.lit("none retrieved")),
        F.lit(". Review medications, arrange follow-up, educate on warning signs and confirm the care plan."))
    version = F.lit(index_version(spark.read.parquet(f"{_index_folder(spark, root)}/manifest").first()["source_hash"]))
    return ctx.join(per, on="request_id", how="left").select(
        "request_id", "hadm_id", text.alias("summary_text"),
        F.coalesce(cites, F.array().cast("array<string>")).alias("citations"), F.col("h").alias("retrieval_debug"),
        F.sha2(F.concat_ws(":", F.lit("summary"), F.col("request_id").cast("string")), 256).alias("trace_id"),
        "model_version", version.alias("index_version"))


def serve_summary_requests(spark: SparkSession, root: str, k: int = 3, created_by: str = "wardflow",
                           run_id: str | None = None) -> DataFrame:
    """Answer every summary request: retrieved passages, supplied response or
    template fallback, citations, and one call-log row per request.

    The log keeps the rows of each ``run_id`` once: repeating a run replaces its
    own. By default the run is named for the state of its requests."""
    run_id = run_id or store.input_key(spark, root, "prediction_requests")
    # Retrieval and scoring run once; summaries, prompts and citations read their checkpoints.
    hits, context = reliable(retrieve_for_requests(spark, root, k)), reliable(request_context(spark, root))
    summ = cited_summaries(spark, root, k, hits, context)
    prompts = assemble_prompts(spark, root, k, hits=hits, context=context).select("request_id", "prompt_text")
    resp = read_table(spark, root, "llm_responses")
    resolved = rt.resolve_responses(summary_requests(spark, root), resp, hits)
    j = (summ.withColumnRenamed("citations", "cited_documents")
         .join(resolved.withColumnRenamed("citations", "citation_text"), on="request_id", how="left")
         .join(resp.select("request_id", "llm_model", "response_text"), on="request_id", how="left")
         .join(prompts, on="request_id", how="left"))
    answer = F.when(F.col("fallback_used"), F.col("summary_text")).otherwise(F.col("response_text"))
    out = j.select("trace_id", "request_id", "hadm_id", answer.alias("answer_text"), "cited_documents",
                   "citation_text", "fallback_used",
                   F.when(F.col("fallback_used"), F.lit("template_fallback")).otherwise(F.col("llm_model")).alias("llm_model"),
                   F.sha2(F.col("prompt_text"), 256).alias("request_hash"),
                   F.sha2(answer, 256).alias("response_hash"),
                   F.size(F.coalesce("retrieval_debug", F.array())).cast("int").alias("n_chunks_retrieved"),
                   "model_version", "index_version")
    log = out.select("trace_id", "model_version", "index_version", "llm_model", "request_hash", "response_hash",
                     "n_chunks_retrieved", "fallback_used")
    sinks.log_run(sinks.with_audit_columns(log, created_by), work_dir(spark, "governance", "llm_call_log"), run_id)
    return out


def audit_citations(spark: SparkSession, root: str) -> DataFrame:
    """Whether each generated summary cites a source, and only documents that were
    retrieved for it."""
    responses = read_table(spark, root, "llm_responses").join(summary_requests(spark, root).select("request_id"), "request_id", "left_semi")
    return rt.check_citations(responses, _docs(spark, root), retrieve_for_requests(spark, root))
