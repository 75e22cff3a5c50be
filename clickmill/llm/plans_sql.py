"""DuckDB reference queries for the exact corpus plans, written for clarity rather than scalability."""

import string

from clickmill.llm.plans import URL_RULES

_SPACE = r"\x20\x09-\x0D"


def _lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


URL_VERDICTS = f"""
WITH rules(domain, start, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
split AS (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
located AS (SELECT row_number() OVER () AS n, page_id, {_lower("part.host")} AS host, part.path AS path FROM split)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_lower("text")}, '[^{_SPACE}]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.size + b.size - n)),
reached AS (FROM links UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY 1) USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

_LINE_KEY = _lower(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")

REPEATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, {_LINE_KEY} AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)),
keepers AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40 GROUP BY 1 HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper, doc_id) = doc_id AS stays FROM lines LEFT JOIN keepers USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY 1
"""
