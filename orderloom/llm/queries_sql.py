"""DuckDB reference SQL for :mod:`orderloom.llm.queries`, using brute-force pairwise comparison."""

# The base32 alphabet, ordered by value.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Connected components: map each ID in the symmetric edge list links(a, b) to its smallest
# reachable ID.
_COMPONENTS_CTE = """
reached(a, b) AS (
    SELECT a, a FROM links
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b),
components AS (SELECT a, min(b) AS smallest FROM reached GROUP BY a)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
LEFT JOIN components ON a = doc_id"""

SIMILAR_VECTOR_GROUPS = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other USING (label)
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.98),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON components.a = vec_id"""

ARCHIVE_RECORDS = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('{_BASE32}', ('0b' || substr(bits, first, 5))::INT + 1, 1)
        FOR first IN range(1, 161, 5)], '') AS payload_digest,
    IF(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads"""
