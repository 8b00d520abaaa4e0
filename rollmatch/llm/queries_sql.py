"""Brute-force DuckDB reference implementations of the corpus queries, for small tables."""

TEXT_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT own, other FROM shared JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.own = reached.other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

# Finds every matching pair. The bucketed search may miss one in a thousand right at the threshold.
EXACT_EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS own, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.own = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE own = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run
      FROM documents)
"""

# Reads word ``occurrences``. Words at edit distance 1 share the prefix and suffix around the edit.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE
words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
),
gaps AS MATERIALIZED (
    SELECT word, left(word, place) AS head, substr(word, place + 2) AS tail
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
near(word, other) AS MATERIALIZED (
    SELECT a.word, b.word FROM gaps a JOIN gaps b USING (head, tail) WHERE a.word != b.word
    UNION
    SELECT unnest([a.word, b.word]), unnest([b.word, a.word])
    FROM gaps a JOIN words b ON b.word = head || tail
),
forms AS MATERIALIZED (
    SELECT a.word, if(b.n >= 10 * a.n, other, NULL) AS form, if(form IS NULL, NULL, b.n) AS form_n,
           a.n, count(other) OVER (PARTITION BY a.word) AS n_near
    FROM words a LEFT JOIN near USING (word) LEFT JOIN words b ON b.word = other
    QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.n DESC, other) = 1
),
chains(word, root, further) AS (
    SELECT word, word, form FROM forms
    UNION ALL
    SELECT chains.word, further, form FROM chains JOIN forms ON forms.word = further
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE further IS NULL
"""

# Reads labelled ``vectors`` of equal dimension and uses every hundredth id as an anchor.
HARD_NEGATIVES_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM vectors
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
           list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""
