WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS MATERIALIZED (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS MATERIALIZED (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place <= n_words - 49
), copied AS (
    SELECT doc_id, place, passage FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM numbered LEFT JOIN copied USING (doc_id, place)
), shared AS (
    SELECT doc_id, place, 50::BIGINT AS length, passage
    FROM windows
    WINDOW alike AS (PARTITION BY passage)
    QUALIFY min(doc_id) OVER alike < max(doc_id) OVER alike
    UNION ALL
    SELECT a.doc_id, a.place, 2 * a.length, md5(a.passage || b.passage)
    FROM shared a JOIN shared b ON a.doc_id = b.doc_id AND a.place + a.length = b.place
    WINDOW both_alike AS (PARTITION BY a.passage, b.passage)
    QUALIFY min(a.doc_id) OVER both_alike < max(a.doc_id) OVER both_alike
), longest AS (
    SELECT doc_id, max(length) AS length FROM shared GROUP BY doc_id
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    coalesce(max(length), 0) AS longest_repeat
FROM documents LEFT JOIN judged USING (doc_id) LEFT JOIN longest USING (doc_id)
GROUP BY doc_id
