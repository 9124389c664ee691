"""Chunking, vocabulary, postings and hybrid retrieval against a brute force."""

import math
import re

from wardflow.functions.columns import FAMILY_CONDITIONS
from wardflow.operators import retrieval as RT
from wardflow.plans import guidelines


def _docs(spark, docs):
    return spark.createDataFrame(docs, "doc_name string, icd_tags string, text string")


def test_chunk_counts_and_ids(spark):
    docs = [(f"d{n}", "general", " ".join(f"w{i}" for i in range(n))) for n in (0, 150, 151, 270, 271)]
    chunks = RT.chunk_documents(_docs(spark, docs)).collect()
    per_doc = {}
    for c in chunks:
        per_doc.setdefault(c["doc_name"], []).append(c)
    assert {d: len(v) for d, v in per_doc.items()} == {"d0": 1, "d150": 1, "d151": 2, "d270": 2, "d271": 3}
    third = [c for c in per_doc["d271"] if c["chunk_no"] == 3][0]
    assert third["chunk_id"] == "d271_chunk03" and third["chunk_text"].split()[0] == "w240"
    assert [c for c in per_doc["d0"]][0]["chunk_text"] == ""


def test_vocabulary_and_weights(spark):
    docs = [("a", "general", "alpha alpha beta"), ("b", "general", "beta gamma"), ("c", "general", "the of 42")]
    chunks = RT.chunk_documents(_docs(spark, docs))
    tokens = RT.tokenize(chunks)
    vocab = RT.build_vocabulary(tokens)
    assert sorted(r["term"] for r in vocab.collect()) == ["alpha", "beta"]
    post = {(r["chunk_id"], r["term"]): r["weight"] for r in RT.tfidf_postings(tokens, vocab).collect()}
    assert abs(post[("a_chunk01", "alpha")] - 1.128765) < 1e-6
    assert abs(post[("a_chunk01", "beta")] - 0.429227) < 1e-6
    assert abs(post[("b_chunk01", "beta")] - 0.643841) < 1e-6
    assert not any(k[0] == "c_chunk01" for k in post)


STOP = set(RT.STOP_WORDS)


def _brute(docs, requests, k=3, feats=()):
    """All-pairs reference: every chunk scored for every request."""
    chunks = []
    for name, tags, text in docs:
        words = text.split()
        n = len(words)
        m = 1 + max(0, math.ceil((n - 150) / 120))
        for c in range(m):
            chunks.append((name, c + 1, " ".join(words[c * 120:c * 120 + 150]), tags))
    toks = {}
    for name, no, text, _ in chunks:
        t = re.sub(r"[^A-Za-z\s]", " ", text).lower().split()
        toks[(name, no)] = [w for w in t if len(w) > 2 and w not in STOP]
    occ, df = {}, {}
    for t in toks.values():
        for w in t:
            occ[w] = occ.get(w, 0) + 1
        for w in set(t):
            df[w] = df.get(w, 0) + 1
    N = len(chunks)
    idf = {w: math.log((N + 1) / (df[w] + 1)) + 1 for w in occ if occ[w] >= 2}
    vec = {}
    for key, t in toks.items():
        v = {w: t.count(w) / len(t) * idf[w] for w in set(t) if w in idf}
        vec[key] = v
    out = {}
    for rid, fam_text in requests:
        pieces = [p.strip() for p in (fam_text or "").split(",")]
        fams = []
        for p in pieces:
            if p and p not in fams:
                fams.append(p)
        if not fams:
            fams = ["readmission", "general"]
        terms = []
        for f in fams:
            t = FAMILY_CONDITIONS.get(f[:3], f)
            if t not in terms:
                terms.append(t)
        qwords = " ".join([f.replace("_", " ") for f in feats] + terms
                          + ["readmission discharge prevention follow medication"]).lower().split()
        counts = {}
        for w in qwords:
            if w in idf:
                counts[w] = counts.get(w, 0) + 1
        s = sum(counts.values())
        q = {w: c / s * idf[w] for w, c in counts.items()} if s else {}
        qn = math.sqrt(sum(x * x for x in q.values()))
        kwords = sorted(set(" ".join(list(feats) + terms).lower().split()))
        scored = []
        for name, no, text, tags in chunks:
            v = vec[(name, no)]
            cn = math.sqrt(sum(x * x for x in v.values()))
            dot = sum(q[w] * v.get(w, 0.0) for w in q)
            cos = 0.0 if qn * cn < 1e-10 else dot / (qn * cn)
            kw = sum(1 for w in kwords if w in text.lower()) / max(len(kwords), 1)
            ctags = tags.split(",") if tags is not None else []
            if "general" in ctags:
                tag = 0.5
            else:
                tag = sum(1 for f in fams if any(t.startswith(f[:3]) for t in ctags)) / max(len(fams), 1)
            scored.append((-(0.4 * cos + 0.3 * kw + 0.3 * tag), name, no))
        scored.sort(key=lambda x: (round(x[0], 12), x[1], x[2]))
        out[rid] = [(name, no) for _, name, no in scored[:k]]
    return out


def test_hybrid_retrieve_matches_all_pairs(spark):
    # Invented guideline-like texts, made up for this test.
    base = ("heart failure patients need diuretic review and weight checks before discharge "
            "follow medication plan prevention of readmission kidney function sepsis screening ")
    docs = [
        ("hf", "I50,428", base * 3),
        ("hf_copy", "I50,428", base * 3),
        ("copd", "J44, 491", "copd inhaler technique pulmonary rehab smoking cessation " * 30),
        ("general", "general", "care transitions discharge checklist medication reconciliation " * 25),
        ("ckd", "N18,585,J44", "chronic kidney disease creatinine potassium dialysis " * 20),
        ("empty", None, ""),
        ("other", "E11", "glucose insulin diet exercise " * 10),
    ]
    requests = [(1, "I50"), (2, "J44,,491 "), (3, None), (4, "E11, i50"), (5, "Z99"), (6, "I50")]
    chunks = RT.chunk_documents(_docs(spark, docs))
    tokens = RT.tokenize(chunks)
    vocab = RT.build_vocabulary(tokens)
    post = RT.tfidf_postings(tokens, vocab)
    reqs = spark.createDataFrame(requests, "request_id long, icd_families string")
    prof, req_map = RT.profiles(RT.expand_code_families(reqs))
    hits = RT.hybrid_retrieve(spark, prof, chunks, vocab, post, 3)
    got = {}
    for r in req_map.join(hits, on="profile").collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["doc_name"], r["chunk_no"]))
    got = {k: [(d, n) for _, d, n in sorted(v)] for k, v in got.items()}
    assert got == _brute(docs, requests)
    # Feature names join the query words: underscores become spaces for the
    # TF-IDF part and stay for keyword matching.
    feats = ("kidney_function", "weight", "n_prior_admissions")
    hits = RT.hybrid_retrieve(spark, prof, chunks, vocab, post, 3, feats)
    got = {}
    for r in req_map.join(hits, on="profile").collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["doc_name"], r["chunk_no"]))
    got = {k: [(d, n) for _, d, n in sorted(v)] for k, v in got.items()}
    assert got == _brute(docs, requests, feats=feats)


def test_resolve_citations(spark):
    reqs = spark.createDataFrame([(1,), (2,), (3,), (4,)], "request_id long")
    # Made-up generator responses for this test.
    resp = spark.createDataFrame([(1, "text\nCITATIONS:  a.txt,\nb.txt"), (2, "no cites"), (3, None)],
                                 "request_id long, response_text string")
    hits = spark.createDataFrame([(k, r, d) for k in (1, 2, 3, 4) for r, d in ((1, "x"), (2, "y"), (3, "x"))],
                                 "request_id long, rank int, doc_name string")
    got = {r["request_id"]: (r["fallback_used"], r["citations"]) for r in RT.resolve_responses(reqs, resp, hits).collect()}
    assert got == {1: (False, "a.txt,\nb.txt"), 2: (False, "x, y"), 3: (True, "x, y"), 4: (True, "x, y")}


def test_keyword_scores_match_substring_brute_force(spark):
    # Invented texts, made up for this test.
    chunks = [
        ("c1", "Heart failure,\tHEARTBEAT monitoring\nand kidneys"),
        ("c2", "copd-exacerbation noted; a b"),
        ("c3", ""),
        ("c4", None),
        ("c5", "no match here"),
        ("c6", "ab cd failure"),
    ]
    profiles = [
        ("p1", ["heart failure", "Kidney"]),
        ("p2", ["COPD", "exacerbation", "b"]),
        ("p3", ["ab cd", "zz"]),
        ("p4", []),
        ("p5", ["a", "ab", "heart  heart"]),
    ]
    cdf = spark.createDataFrame(chunks, "chunk_id string, chunk_text string")
    pdf = spark.createDataFrame(profiles, "profile string, condition_terms array<string>")
    got = {(r["profile"], r["chunk_id"]): r["kw_score"] for r in RT.keyword_scores(pdf, cdf).collect()}
    want = {}
    for p, terms in profiles:
        words = sorted(set(" ".join(terms).lower().split()))
        for cid, text in chunks:
            lt = (text or "").lower()
            n = sum(1 for w in words if w in lt)
            if n:
                want[(p, cid)] = n / max(len(words), 1)
    assert got.keys() == want.keys()
    for key in want:
        assert abs(got[key] - want[key]) < 1e-12


def test_family_coverage_matches_brute_force(spark):
    chunks = [("c1", "I50,428"), ("c2", "general"), ("c3", "J44,,491"), ("c4", None), ("c5", " N18")]
    families = [(1, ["I50", "J44"]), (2, ["I50"]), (3, ["N18", "Z9"]), (4, ["J4"]), (5, ["I50"])]
    hits = [(1, "c1"), (1, "c2"), (2, "c2"), (2, "c4"), (3, "c5"), (4, "c3"), (5, "c1"), (5, "c1")]
    cdf = spark.createDataFrame(chunks, "chunk_id string, icd_tags string")
    fdf = spark.createDataFrame(families, "request_id long, icd_families array<string>")
    hdf = spark.createDataFrame(hits, "request_id long, chunk_id string")
    got = {r["family"]: (r["n_requests"], r["n_covered"]) for r in RT.family_coverage(fdf, hdf, cdf).collect()}
    tags = {c: (t.split(",") if t is not None else []) for c, t in chunks}
    want = {}
    for rid, fams in families:
        mine = [c for r, c in hits if r == rid]
        for f in set(fams):
            covered = any(t and t.startswith(f[:3]) for c in mine for t in tags[c])
            n, k = want.get(f, (0, 0))
            want[f] = (n + 1, k + int(covered))
    assert got == want


def test_blocks_of_profiles_and_chunks_give_the_same_ranking(spark, monkeypatch):
    # Made-up guidelines, some of them copies
    docs = spark.createDataFrame([(f"d{i:02d}", ["I50", "N18,I50", "general", None][i % 4], f"heart failure kidney word{i % 5} care discharge " * (1 + i % 3))
                                  for i in range(30)], "doc_name string, icd_tags string, text string")
    asked = RT.expand_code_families(spark.createDataFrame([(1, "I50"), (2, "N18, I50"), (3, None), (4, "Z99")], "request_id long, icd_families string"))
    profiles, _ = RT.profiles(asked)
    chunks = RT.chunk_documents(docs)
    tokens = RT.tokenize(chunks)
    vocabulary = RT.build_vocabulary(tokens)
    postings = RT.tfidf_postings(tokens, vocabulary)
    ranking = lambda: sorted((r["profile"], r["rank"], r["chunk_id"], round(r["combined"], 9))
                             for r in RT.hybrid_retrieve(spark, profiles, chunks, vocabulary, postings).collect())
    whole = ranking()
    monkeypatch.setattr(RT, "PROFILES_PER_BLOCK", 2)
    monkeypatch.setattr(RT, "CHUNKS_PER_BLOCK", 7)
    assert len(whole) == 12 and ranking() == whole


def test_pairs_of_profiles_and_chunks_are_not_gathered_by_profile_or_word(spark):
    profiles = spark.createDataFrame([("p", ["I50"], ["heart failure"])], "profile string, icd_families array<string>, condition_terms array<string>")
    chunks = spark.createDataFrame([("c", "heart failure", "I50")], "chunk_id string, chunk_text string, icd_tags string")
    for scores in (RT.keyword_scores(profiles, chunks), RT.tag_scores(profiles, chunks)):
        plan = scores._jdf.queryExecution().executedPlan().toString()
        last = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
        assert "hashpartitioning(chunk_id" in last
        assert scores.count() == 1


def test_features_of_chunks_are_sent_once_for_many_profiles(spark, monkeypatch):
    documents = spark.createDataFrame([(f"doc{i}", "I50", f"heart failure follow care {i}") for i in range(12)],
                                      "doc_name string, icd_tags string, text string")
    chunks = RT.chunk_documents(documents)
    tokens = RT.tokenize(chunks)
    vocabulary = RT.build_vocabulary(tokens)
    postings = RT.tfidf_postings(tokens, vocabulary)
    profiles = spark.createDataFrame([(str(i), ["I50"], ["heart failure", f"word{i}"]) for i in range(1200)],
                                     "profile string, icd_families array<string>, condition_terms array<string>")
    hits = RT.hybrid_retrieve(spark, profiles, chunks, vocabulary, postings, k=2)
    # one block of profiles: no chunk is repeated for a second one
    assert "sequence(0, 0" in hits._jdf.queryExecution().analyzed().toString()
    assert "sequence(0, 2" not in hits._jdf.queryExecution().analyzed().toString()
    best = hits.collect()
    assert len(best) == 2400 and {r["profile"] for r in best} == {str(i) for i in range(1200)}
    monkeypatch.setattr(RT, "PROFILES_AT_ONCE", 7)
    assert len(best) == hits.count()


def test_terms_of_a_large_corpus_are_counted_by_several_tasks(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(f"doc{i}", "I50", f"heart failure follow care plan{i % 3}") for i in range(40)],
                          "doc_name string, icd_tags string, text string").coalesce(1).write.parquet(f"{tmp_path}/guideline_docs.parquet")
    parts, keep = [], guidelines.reliable
    monkeypatch.setattr(guidelines, "reliable", lambda rows: parts.append(keep(rows)) or parts[-1])
    monkeypatch.setattr(guidelines, "DOCUMENTS_PER_TASK", 10)
    monkeypatch.setattr(guidelines, "CHUNKS_PER_TASK", 10)
    chunks, vocabulary, postings = guidelines.index_tables(spark, str(tmp_path))
    assert [tokens.rdd.getNumPartitions() for tokens in parts] == [4]
    assert chunks.count() == 40 and postings.count() == 200
    assert {r["term"]: r["df"] for r in vocabulary.collect()} == {
        "heart": 40, "failure": 40, "follow": 40, "care": 40, "plan": 40}
