"""Reference DuckDB SQL for two of the corpus queries, over views named after the input tables."""

from txrisk.llm.url_filter import BLOCKED_HOST_KEYWORDS

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS_SQL = f"""
WITH sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), words AS (
    SELECT unnest({list(BLOCKED_HOST_KEYWORDS)}) AS word
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fits AS (
    SELECT *,
        (SELECT arg_max({{'rule': site || prefix, 'verdict': verdict}}, length(site || prefix))
            FROM sites WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        ) AS fit,
        (SELECT arg_max(word, (length(word), word))
            FROM words WHERE list_contains(regexp_split_to_array(host, '[^a-z0-9]'), word)
        ) AS bad_word
    FROM urls
)
SELECT page_id, host, path, fit.rule AS rule,
    coalesce(fit.verdict, if(bad_word IS NULL, 'allow', 'block')) AS verdict,
    if(fit.rule IS NULL, '*^' || bad_word || '^*', NULL) AS pattern
FROM fits
"""
