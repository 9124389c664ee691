-- Top three chunks per summary request by 0.4 cosine + 0.3 keyword + 0.3 tag,
-- every chunk scored for every request; ties by document name, chunk number.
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
), req AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM prediction_requests WHERE endpoint = 'rag_summary') WHERE rn = 1
), p AS (
  SELECT request_id, list_filter(list_transform(string_split(coalesce(icd_families, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> '') AS pieces FROM req
), f AS (
  SELECT request_id,
         CASE WHEN len(list_filter(pieces, lambda x, i: NOT list_contains(list_slice(pieces, 1, i - 1), x))) = 0 THEN ['readmission', 'general']
              ELSE list_filter(pieces, lambda x, i: NOT list_contains(list_slice(pieces, 1, i - 1), x)) END AS fams
  FROM p
), m AS (
  SELECT request_id, fams, list_transform(fams, lambda f: CASE substr(f, 1, 3) WHEN 'I50' THEN 'heart failure' WHEN '428' THEN 'heart failure' WHEN 'J44' THEN 'COPD' WHEN '491' THEN 'COPD' WHEN '492' THEN 'COPD' WHEN '496' THEN 'COPD' WHEN 'N18' THEN 'chronic kidney disease' WHEN '585' THEN 'chronic kidney disease' WHEN 'A41' THEN 'sepsis' WHEN '038' THEN 'sepsis' WHEN 'I21' THEN 'acute myocardial infarction' WHEN '410' THEN 'acute myocardial infarction' ELSE f END) AS terms FROM f
), fam AS (
  SELECT request_id, fams AS icd_families, list_filter(terms, lambda x, i: NOT list_contains(list_slice(terms, 1, i - 1), x)) AS condition_terms FROM m
), qw AS (
  SELECT request_id, unnest(list_filter(regexp_split_to_array(
           lower(array_to_string(list_concat(condition_terms, ['readmission discharge prevention follow medication']), ' ')),
           '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term
  FROM fam
), qc AS (
  SELECT request_id, term, count(*) AS c FROM qw JOIN vocab USING (term) GROUP BY 1, 2
), qv AS (
  SELECT request_id, term, c / sum(c) OVER (PARTITION BY request_id) * idf AS weight FROM qc JOIN vocab USING (term)
), words AS (
  SELECT request_id, ws, len(ws) AS n_words FROM (
    SELECT request_id, list_distinct(list_filter(regexp_split_to_array(lower(array_to_string(condition_terms, ' ')),
                                                                       '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS ws
    FROM fam)
), kw AS (
  SELECT request_id, chunk_id, count(*) / greatest(any_value(n_words), 1) AS kw_score
  FROM (SELECT request_id, n_words, unnest(ws) AS word FROM words) w
  JOIN chunks c ON contains(lower(coalesce(c.chunk_text, '')), w.word)
  GROUP BY request_id, chunk_id
), ctags AS (
  SELECT chunk_id, CASE WHEN icd_tags IS NULL THEN []::VARCHAR[] ELSE string_split(icd_tags, ',') END AS tags FROM chunks
), tg AS (
  SELECT request_id, chunk_id,
         CASE WHEN list_contains(tags, 'general') THEN 0.5
              ELSE len(list_filter(icd_families, lambda fm: len(list_filter(tags, lambda t: starts_with(t, substr(fm, 1, 3)))) > 0))
                   / greatest(len(icd_families), 1) END AS icd_score
  FROM fam, ctags
), post AS (
  SELECT tc.chunk_id, tc.term, tc.tf / tok.n_tokens * vocab.idf AS weight FROM tc JOIN vocab USING (term) JOIN tok USING (chunk_id)
), cnorm AS (
  SELECT chunk_id, sqrt(sum(weight * weight)) AS chunk_norm FROM post GROUP BY chunk_id
), qnorm AS (
  SELECT request_id, sqrt(sum(weight * weight)) AS qn FROM qv GROUP BY request_id
), dot AS (
  SELECT qv.request_id, post.chunk_id, sum(qv.weight * post.weight) AS d FROM qv JOIN post USING (term) GROUP BY 1, 2
), scored AS (
  SELECT fam.request_id, c.chunk_id, c.doc_name, c.chunk_no,
         CASE WHEN qnorm.qn IS NULL OR cnorm.chunk_norm IS NULL OR qnorm.qn * cnorm.chunk_norm < 1e-10 THEN 0.0
              ELSE coalesce(dot.d, 0.0) / (qnorm.qn * cnorm.chunk_norm) END AS tfidf_score,
         coalesce(kw.kw_score, 0.0) AS kw_score, coalesce(tg.icd_score, 0.0) AS icd_score
  FROM fam CROSS JOIN chunks c
  LEFT JOIN qnorm ON qnorm.request_id = fam.request_id
  LEFT JOIN cnorm ON cnorm.chunk_id = c.chunk_id
  LEFT JOIN dot ON dot.request_id = fam.request_id AND dot.chunk_id = c.chunk_id
  LEFT JOIN kw ON kw.request_id = fam.request_id AND kw.chunk_id = c.chunk_id
  LEFT JOIN tg ON tg.request_id = fam.request_id AND tg.chunk_id = c.chunk_id
), ranked AS (
  SELECT *, 0.4 * tfidf_score + 0.3 * kw_score + 0.3 * icd_score AS combined,
         row_number() OVER (PARTITION BY request_id
                            ORDER BY round(0.4 * tfidf_score + 0.3 * kw_score + 0.3 * icd_score, 12) DESC,
                                     doc_name, chunk_no) AS rank
  FROM scored
), hits AS (
  SELECT * FROM ranked WHERE rank <= 3
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, chunk_id, doc_name, combined, tfidf_score, kw_score, icd_score FROM hits
