-- Index manifest: documents, chunks, vocabulary terms and postings, with the strategies.
WITH d AS (
  SELECT doc_name, icd_tags,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w
  FROM guideline_docs
), c AS (
  SELECT *, unnest(range(1, 2 + CAST(ceil(greatest(len(w) - 150, 0) / 120.0) AS INTEGER))) AS i FROM d
), chunks AS (
  SELECT doc_name || '_chunk' || CASE WHEN i < 10 THEN '0' || i::VARCHAR ELSE i::VARCHAR END AS chunk_id,
         doc_name, CAST(i AS INTEGER) AS chunk_no,
         array_to_string(list_slice(w, (i - 1) * 120 + 1, (i - 1) * 120 + 150), ' ') AS chunk_text, icd_tags
  FROM c
), tok AS (
  SELECT chunk_id, toks AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens FROM (
    SELECT chunk_id,
           list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(chunk_text, ''), '[^A-Za-z \t\n\x0B\f\r]', ' ', 'g')),
                                             '[ \t\n\x0B\f\r]+'),
                       lambda t: length(t) > 2 AND NOT list_contains(stop_words, t)) AS toks
    FROM chunks, (SELECT ['a', 'an', 'the', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from', 'is', 'are', 'was', 'were', 'be', 'been', 'has', 'have', 'had', 'do', 'does', 'did', 'will', 'would', 'could', 'should', 'may', 'might', 'not', 'no', 'this', 'that', 'these', 'those', 'it', 'its', 'as', 'if', 'than', 'so', 'all', 'each', 'any', 'which', 'who', 'their', 'they', 'them', 'we', 'our', 'you', 'your', 'he', 'she'] AS stop_words))
), tc AS (
  SELECT chunk_id, term, count(*) AS tf FROM (SELECT chunk_id, unnest(tokens) AS term FROM tok) GROUP BY 1, 2
), vocab AS (
  SELECT term, sum(tf)::BIGINT AS n_occurrences, count(*)::BIGINT AS df,
         ln(((SELECT count(*) FROM tok) + 1.0) / (count(*) + 1.0)) + 1 AS idf
  FROM tc GROUP BY term HAVING sum(tf) >= 2
), post AS (
  SELECT tc.chunk_id, tc.term FROM tc JOIN vocab USING (term)
)
SELECT (SELECT count(*) FROM guideline_docs)::BIGINT AS n_documents, (SELECT count(*) FROM chunks)::BIGINT AS n_chunks,
       (SELECT count(*) FROM vocab)::BIGINT AS n_terms, (SELECT count(*) FROM post)::BIGINT AS n_postings,
       'word_window_150_overlap_30' AS chunking_strategy, 'hybrid_tfidf_keyword_tag' AS retrieval_strategy
