-- 150-word windows every 120 words; the window reaching the last word is the last.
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
)
SELECT chunk_id, doc_name, chunk_no, chunk_text, icd_tags FROM chunks
