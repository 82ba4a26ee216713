"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERM_PATTERN_SQL = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"


def _build_components_sql(threshold_percent: int) -> str:
    return f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS set
    FROM texts),
shingles AS MATERIALIZED (SELECT doc_id, len(set) AS size, unnest(set) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= {threshold_percent} * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(set) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


JACCARD_JOIN = _build_components_sql(80)

MINHASH_DEDUP = f"SELECT * EXCLUDE (n_links), doc_id = component_id AS kept FROM ({_build_components_sql(85)})"

TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS alike,
           list_dot_product(a.vector, r.vector)::BIGINT AS score
    FROM vectors a JOIN vectors r ON a.vec_id <> r.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    SELECT * FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

LEXICAL_SEARCH = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_TERM_PATTERN_SQL})) AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 75 + 25 * n * n_docs // n_terms AS m FROM lengths, totals),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_docs),
asked AS (SELECT item_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_TERM_PATTERN_SQL})) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
