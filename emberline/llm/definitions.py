"""Reference DuckDB SQL for the corpus queries, used to validate results independently. No job uses it."""

PAGE_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, first, 5))::INT + 1, 1)
            FOR first IN range(1, 160, 5)], '') AS payload_digest,
    IF(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
"""

BASE_MEASUREMENTS_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT place,
        unnest([{first: first, phrase: words[first:first + 7]} FOR first IN range(1, len(words) - 6)]) AS found
    FROM parts
), repeated AS (
    SELECT place, found.first FROM phrases QUALIFY count(*) OVER (PARTITION BY place, found.phrase) > 1
), covered AS (
    SELECT place, count(DISTINCT first + shift) AS covered_words FROM repeated, range(8) shifts(shift) GROUP BY place
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (place)
"""

FILTER_AUDIT_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, text FROM documents)
), judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        concat(
            IF(len(words) < 50, 'A', ''),
            IF(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            IF(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
            IF(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
            IF(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM split
), orders AS (
    SELECT a || b || c || d || e AS filter_order
    FROM unnest(split('ABCDE', '')) t1(a), unnest(split('ABCDE', '')) t2(b), unnest(split('ABCDE', '')) t3(c),
        unnest(split('ABCDE', '')) t4(d), unnest(split('ABCDE', '')) t5(e)
    WHERE len(list_distinct([a, b, c, d, e])) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, filter_order[:step - 1], '') != failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
), counts AS (
    SELECT part, filter_order, step::INT AS step,
        sum(IF(is_gone OR fails, 0, n))::BIGINT AS kept,
        sum(IF(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
        sum(IF(fails AND is_gone, n, 0))::BIGINT AS redundant,
        sum(IF(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(IF(fails AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
        sum(IF(fails AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""

LISTED_URL_RULES_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT row_number() OVER () AS place, page_id,
        split_part(split_part(IF(url LIKE '%://%', url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS address,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(host) + 1:] AS path
    FROM (SELECT page_id, url FROM pages)
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""
