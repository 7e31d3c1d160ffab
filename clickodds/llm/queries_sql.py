"""Naive DuckDB reference implementations of the predefined queries that SQL can express."""

EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""

TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS words
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY words)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY place) <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

URL_VERDICTS_SQL = r"""
WITH sites(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(pattern, regex) AS (
    SELECT '||' || label || '^', '^([^/?#]*\.)?' || label || '([^a-z0-9]|$)'
    FROM unnest(['ads', 'adserver', 'tracker', 'adult', 'spam']) AS labels(label)
    UNION ALL
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['casino', 'free-bets', 'porn', 'xxx', 'cheap-pills']) AS words(word)
    UNION ALL
    VALUES ('/wp-admin/', '/wp-admin/'), ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'),
           ('^add-to-cart=', '(^|[^a-z0-9])add-to-cart='), ('.exe|', '\.exe$'), ('.apk|', '\.apk$')
), parts AS (
    SELECT page_id, unnest(regexp_extract(
        coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['host', 'path', 'rest']))
    FROM pages
), urls AS (
    SELECT page_id, path, lower(host || path || rest) AS address,
           translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
), judged AS (
    SELECT page_id, host, path,
           (SELECT arg_max(sites, length(domain || prefix)) FROM sites
            WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS site,
           (SELECT min(pattern) FROM patterns WHERE regexp_matches(address, regex)) AS unwanted
    FROM urls
)
SELECT page_id, host, path, site.domain || site.prefix AS rule,
       coalesce(site.verdict, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, unwanted, NULL) AS pattern
FROM judged
"""

SECRET_SPANS_SQL = r"""
WITH kinds(kind_order, kind, pattern, min_length) AS (
    VALUES (0, 'assign', '(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]'
                         || '|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']? *[:=] *["'']?'
                         || '([A-Za-z0-9+/_.=-]+)', 12),
           (1, 'access', '(AKIA[A-Z0-9]+)', 18),
           (2, 'hex', '([0-9a-f]{16,})', 16),
           (3, 'opaque', '([\w+-]{20,})', 20)
), matches AS (
    SELECT doc_id, split_part(source, '/', 1) AS owner, kind_order, kind, pattern, min_length,
           unnest(found) AS match, generate_subscripts(found, 1) AS place,
           unnest(regexp_split_to_array(text, pattern)[:len(found)]) AS gap
    FROM (SELECT *, regexp_extract_all(text, pattern) AS found FROM documents, kinds)
), candidates AS (
    SELECT doc_id, owner, kind_order, kind, regexp_extract(match, pattern, 1) AS secret,
           sum(length(gap || match)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop,
           stop - length(match) AS start, stop - length(secret) AS secret_start
    FROM matches
    QUALIFY length(secret) >= min_length
        AND (kind <> 'opaque' OR regexp_matches(secret, '\d')
             AND secret NOT IN (lower(secret), upper(secret)))
), secrets AS (
    SELECT doc_id, kind_order, kind, start, concat_ws(':', kind, start, stop) AS span,
           count(DISTINCT [owner]) OVER (PARTITION BY secret) < 3 AS live,
           max(if(kind = 'opaque', 0, stop)) OVER (PARTITION BY doc_id ORDER BY secret_start)
               AS covered
    FROM candidates
    QUALIFY kind <> 'opaque' OR live AND stop > covered
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(span ORDER BY start, kind_order) FILTER (kind <> 'opaque'), ''))
           AS base_sha256,
       coalesce(string_agg(span ORDER BY start, kind_order), '') AS spans,
       coalesce(string_agg(span ORDER BY start, kind_order) FILTER (live), '') AS live_spans,
       count(*) FILTER (NOT live) AS n_examples
FROM documents LEFT JOIN secrets USING (doc_id)
GROUP BY doc_id
"""
