"""DuckDB reference SQL that computes the expected results of selected corpus queries in tests."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 3 AS n_records
FROM payloads
"""

LISTED_URL_RULES = """
WITH parsed AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, start, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, domain || start AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
