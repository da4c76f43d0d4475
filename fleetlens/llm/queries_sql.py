"""Straightforward DuckDB reference implementations of the `queries` expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

from fleetlens.llm import license_notices


def _terms_sql(separators: str, text: str = "text") -> str:
    """Build SQL that lowercases A-Z and tokenizes `text` on the `separators` character class."""
    lowered = (
        f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowered}, '[^{separators}]+')"


def _words_and_numbers_sql(text: str = "text") -> str:
    return _terms_sql(r"\x00-\x2F\x3A-\x60\x7B-\x7F", text)


def _components_cte(nodes: str, node_id: str) -> str:
    """Build the `components` CTE, mapping each node to the minimum ID in its connected component.

    Expects a `links` (a, b) relation that lists every edge in both directions.
    """
    return f"""
reach({node_id}, other) AS (
    SELECT {node_id}, {node_id} FROM {nodes}
    UNION
    SELECT {node_id}, b FROM reach JOIN links ON a = other),
components AS (SELECT {node_id}, min(other) AS component_id FROM reach GROUP BY ALL)"""


EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a != b AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
{_components_cte("embeddings", "vec_id")}
SELECT vec_id, count(b) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links ON a = vec_id GROUP BY vec_id, component_id
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM split)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)),
{_components_cte("documents", "doc_id")}
SELECT * FROM sizes JOIN components USING (doc_id)
"""

# Every five hex digits (20 bits) map to four Base32 characters.
ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
             min(page_id) OVER (PARTITION BY payload) AS first_id
      FROM pages)
"""

BENCHMARK_MATCHES = f"""
WITH
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_words_and_numbers_sql()}) AS term FROM documents)
    GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_docs),
asked AS (SELECT DISTINCT item_id, unnest({_words_and_numbers_sql()}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(weight * (
               1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))
           ))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

SOURCE_AUDIT = f"""
WITH
docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           {_terms_sql(r"\x00-\x60\x7B-\x7F")} AS terms
    FROM documents),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, total, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT *, (1 + 1000000000 * (n + 2) // sum(n + 2) OVER own)::BIGINT AS p,
           (1 + 1000000000 * (total + 2) // sum(total + 2) OVER own)::BIGINT AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

_phrase_rows = ", ".join(map(str, license_notices.PHRASES.items()))
_notice_rows = ", ".join(str(tuple(notice)) for notice in license_notices.NOTICES)

DOCUMENT_LICENSES = f"""
WITH
split AS (SELECT doc_id, {_words_and_numbers_sql()} AS words FROM documents),
places AS (
    SELECT *, string_agg(word || ' ', '') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
          FROM split)),
phrases(phrase, label) AS (VALUES {_phrase_rows}),
mentions AS (
    SELECT doc_id, place, label FROM places JOIN phrases ON starts_with(ahead, phrase || ' ')),
notices(label, telling, text) AS (VALUES {_notice_rows}),
templates AS (
    SELECT label, text, {_words_and_numbers_sql("telling")} AS telling_words,
           len(list_distinct(words)) AS size, (2 ** ceil(log2(len(words))))::BIGINT AS stride,
           unnest(words) AS word
    FROM (SELECT *, {_words_and_numbers_sql()} AS words FROM notices)),
matches AS (
    SELECT doc_id, stride, place // stride - back AS block, label, list(DISTINCT word) AS shared,
           len(shared) / size AS containment
    FROM places JOIN templates USING (word), (VALUES (0), (1)) steps(back) WHERE block >= 0
    GROUP BY doc_id, stride, block, label, text, size, telling_words
    HAVING 100 * len(shared) >= 80 * size AND (len(telling_words) = 0 OR bool_or(
        starts_with(ahead, array_to_string(telling_words, ' ') || ' ')
        AND place + len(telling_words) <= (place // stride - back + 2) * stride))),
findings AS (
    SELECT *, NULL AS containment FROM mentions
    UNION ALL
    SELECT doc_id, NULL, label, containment FROM matches own WHERE NOT EXISTS (
        FROM matches rival
        WHERE (rival.doc_id, rival.stride, rival.block) = (own.doc_id, own.stride, own.block)
          AND list_has_all(rival.shared, own.shared)
          AND (rival.containment, len(rival.shared)) > (own.containment, len(own.shared))))
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place >= 0), '')
           AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(containment), 0) AS score
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN findings USING (doc_id)
GROUP BY ALL
"""
