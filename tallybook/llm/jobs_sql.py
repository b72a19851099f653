"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

LINE_DEDUP_REPORT = r"""
WITH line AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM line),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY 1 HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (keeper IS NULL OR doc_id = keeper), ''))
           AS kept_sha256
FROM keyed LEFT JOIN shared USING (line_key) GROUP BY 1"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
piece AS (
    SELECT *, concat(array_to_string(units[:low], '')) AS p, concat(array_to_string(units[low + 1:high], '')) AS m,
           concat(array_to_string(units[high + 1:], '')) AS s
    FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(p)) AS prefix_chars,
       if(form = 'plain', NULL, length(m)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', p, '<S>', s, '<M>', m)
                        WHEN 'spm' THEN concat('<S>', s, '<P>', p, '<M>', m) ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM piece"""
