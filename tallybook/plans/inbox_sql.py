"""DuckDB reference queries for the inbox jobs, over the `inbox_files` and `time_files` tables."""

from tallybook.plans.documents_sql import (
    INVOICE_DOCUMENTS,
    PAYMENT_QR_PAYLOADS,
    RECENT_INVOICE_DOCUMENTS,
)
from tallybook.plans.ledger_sql import DUPLICATE_INVOICE_NUMBERS
from tallybook.plans.receivables_sql import UNPAID_INVOICES
from tallybook.plans.shared_sql import CLIENT_CTE, MONTHLY_CTE, parse_date_sql
from tallybook.plans.timesheets_sql import BILL_TIME_LOG

_TEXT_WITHOUT_BOM = r"regexp_replace(file_text, '^\x{FEFF}', '')"
_ORDER_BY_LATEST = "ORDER BY received_at DESC, file_name DESC, record_no DESC"

# Only properly quoted fields can span lines. A line that does not start a well-formed record is its own record.
_FIELD_PATTERN = r'(?:(?:"[^"]*")+|(?:"[^"\n]*")*(?:[^",\n][^,\n]*)?)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*"
_CSV_FILES = """(
    SELECT file_kind, file_name, file_text FROM inbox_files WHERE file_kind IN ('invoices', 'clients', 'history')
    UNION ALL SELECT 'time', file_name, file_text FROM time_files)"""

_CSV_RECORDS = rf"""
    WITH split AS (
        SELECT file_kind, file_name,
               [regexp_replace(r, '\r?\n?$', '')
                FOR r IN regexp_extract_all({_TEXT_WITHOUT_BOM}, '{_RECORD_PATTERN}\r?(?:\n|$)|[^\n]+') IF regexp_matches(r, '[^\r\n]')]
                   AS records
        FROM {_CSV_FILES}),
    record AS (
        SELECT * EXCLUDE (records), generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
        FROM split),
    parsed AS (
        SELECT *, NOT regexp_full_match(record, '{_RECORD_PATTERN}') AS is_open,
               [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1)] AS fields
        FROM record)
    SELECT *, CASE WHEN is_header_open THEN 'header' WHEN is_open THEN 'stray_quote'
                   WHEN len(fields) <> len(header) THEN 'field_count' END AS flaw
    FROM (SELECT *, first(fields) OVER file AS header, first(is_open) OVER file AS is_header_open
          FROM parsed WINDOW file AS (PARTITION BY file_kind, file_name ORDER BY record_no))"""


def _parse_csv_sql(kind: str, **headers: str) -> str:
    """Build a query for one CSV file kind: each record's structural error (`flaw`) and the named fields as strings."""
    columns = ", ".join(
        f"fields[list_position(header, '{header}')] AS {name}"
        for name, header in headers.items()
    )
    return f"""
    SELECT file_name, record_no, flaw, {columns} FROM ({_CSV_RECORDS}) WHERE file_kind = '{kind}' AND record_no > 0"""


_RAW_INVOICES = _parse_csv_sql(
    "invoices",
    n="číslo",
    i="vystavení",
    d="splatnost",
    k="odběratel",
    t="popis",
    a="částka",
)
LOAD_INVOICE_FILES = f"""
SELECT file_name, record_no, if(problem IS NULL, n, NULL)::BIGINT AS invoice_no,
       if(problem IS NULL, i, NULL)::DATE AS issued_on, if(problem IS NULL, d, NULL)::DATE AS due_on,
       if(problem IS NULL, k, NULL) AS client_key, if(problem IS NULL, t, NULL) AS description,
       if(problem IS NULL, a, NULL)::DECIMAL(18, 2) AS amount, problem
FROM (SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
                     WHEN NOT regexp_full_match(n, '[0-9]{{1,18}}') THEN 'invoice_no'
                     WHEN i IS NOT NULL AND {parse_date_sql("i")} IS NULL THEN 'issued_on'
                     WHEN d IS NOT NULL AND {parse_date_sql("d")} IS NULL THEN 'due_on'
                     WHEN NOT regexp_full_match(a, '-?[0-9]{{1,16}}([.][0-9]{{1,2}})?') THEN 'amount' END AS problem
      FROM ({_RAW_INVOICES}))"""

_RAW_CLIENTS = _parse_csv_sql(
    "clients", k="odběratel", n="název", c="ič", v="dič", a="sídlo"
)
LOAD_CLIENT_FILES = f"""
SELECT file_name, record_no, if(flaw IS NULL, k, NULL) AS client_key, if(flaw IS NULL, n, NULL) AS client_name,
       if(flaw IS NULL, c, NULL) AS company_id, if(flaw IS NULL, v, NULL) AS vat_id,
       if(flaw IS NULL, a, NULL) AS address, flaw AS problem
FROM ({_RAW_CLIENTS})"""

LOAD_HISTORY_FILES = f"""
SELECT file_name, record_no, if(problem IS NULL, k, NULL) AS client_key,
       if(problem IS NULL, s, NULL)::DATE AS started_on, problem
FROM (SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
                     WHEN s IS NOT NULL AND {parse_date_sql("s")} IS NULL THEN 'started_on' END AS problem
      FROM ({_parse_csv_sql("history", k="odběratel", s="začátek")}))"""

# DuckDB accepts trailing commas, which are invalid JSON, so reject them explicitly.
LOAD_PAID_LISTS = r"""
WITH list AS (
    SELECT file_name,
           CASE WHEN json_type(try_cast(file_text AS JSON)) = 'ARRAY' AND NOT regexp_matches(file_text, ',\s*\]')
                THEN json_extract_string(try_cast(file_text AS JSON), '$[*]') END AS items
    FROM inbox_files WHERE file_kind = 'paid'),
judged AS (
    SELECT *, coalesce(len([n FOR n IN items IF regexp_full_match(n, '[0-9]{1,18}')]) < len(items), true) AS malformed
    FROM list)
SELECT DISTINCT file_name, unnest(if(malformed, [NULL], items))::BIGINT AS invoice_no, malformed FROM judged"""

LOAD_STATEMENT_FILES = rf"""
SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT file_name, regexp_split_to_array(regexp_replace({_TEXT_WITHOUT_BOM}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
      FROM inbox_files WHERE file_kind = 'statement' AND {_TEXT_WITHOUT_BOM} <> '')"""

LOAD_ISSUER_CONFIGS = f"""
WITH member AS (
    SELECT file_name, p ->> 'jméno' AS n, p ->> 'ič' AS c, p ->> 'sídlo' AS s, p ->> 'účet' AS a,
           p ->> 'banka' AS b, p ->> 'výchozí_měna' AS m, nullif(p ->> 'důchod', '') AS r
    FROM (SELECT file_name, try_cast(file_text AS JSON) -> 'podnikatel' AS p
          FROM inbox_files WHERE file_kind = 'config'))
SELECT file_name, if(is_valid, n, NULL) AS issuer_name, if(is_valid, c, NULL) AS issuer_company_id,
       if(is_valid, s, NULL) AS issuer_address, if(is_valid, a, NULL) AS account, if(is_valid, b, NULL) AS bank,
       if(is_valid, m, NULL) AS currency, if(is_valid, r, NULL)::DATE AS retires_on, is_valid
FROM (SELECT *, (n || c || s || a || b || m) IS NOT NULL AND (r IS NULL OR {parse_date_sql("r")} IS NOT NULL) AS is_valid
      FROM member)"""

_TIME_PATTERN = "' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
TIME_BILLING_FROM_FILES = f"""
WITH judged AS (
    SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
                   WHEN e IS NULL OR NOT regexp_full_match(e, '[0-9]{{1,18}}') THEN 'entry_id'
                   WHEN s IS NOT NULL AND {parse_date_sql("s[:10]")} IS NULL OR NOT regexp_full_match(s[11:], {_TIME_PATTERN})
                        THEN 'started_at'
                   WHEN NOT regexp_full_match(r, '-?[0-9]{{1,9}}') THEN 'hourly_rate' END AS problem
    FROM ({_parse_csv_sql("time", e="záznam", k="odběratel", s="zahájení", d="hms", r="sazba")})
    JOIN time_files USING (file_name)),
typed AS (
    SELECT file_name, record_no, if(problem IS NULL, e, NULL)::BIGINT AS entry_id,
           if(problem IS NULL, k, NULL) AS client_key, if(problem IS NULL, s, NULL)::TIMESTAMP AS started_at,
           if(problem IS NULL, d, NULL) AS duration, if(problem IS NULL, r, NULL)::BIGINT AS hourly_rate,
           coalesce(problem, if(row_number() OVER (PARTITION BY entry_id {_ORDER_BY_LATEST}) = 1, 'current', 'superseded'))
               AS status
    FROM judged),
time_log AS (FROM typed WHERE status = 'current')
SELECT t.*, seconds, hours, fee, label
FROM typed t LEFT JOIN ({BILL_TIME_LOG}) b ON b.entry_id = if(status = 'current', t.entry_id, NULL)"""

_VALIDATION_CTE = f"""verdict AS (
    SELECT 'invoices' AS file_kind, file_name, record_no, problem FROM ({LOAD_INVOICE_FILES})
    UNION ALL SELECT 'clients', file_name, record_no, problem FROM ({LOAD_CLIENT_FILES})
    UNION ALL SELECT 'history', file_name, record_no, problem FROM ({LOAD_HISTORY_FILES})
    UNION ALL SELECT 'time', file_name, record_no, if(entry_id IS NULL, status, NULL)
              FROM ({TIME_BILLING_FROM_FILES}))"""

CSV_LINE_ACCOUNT = rf"""
WITH {_VALIDATION_CTE},
record AS (
    SELECT *, [l FOR l IN regexp_split_to_array(record, '\r?\n') IF l <> ''] AS own FROM ({_CSV_RECORDS}))
SELECT file_kind, file_name, sum(len(own))::BIGINT AS lines,
       count(*) FILTER (record_no > 0 AND problem IS NULL) AS accepted_records,
       coalesce(sum(len(own)) FILTER (record_no > 0 AND problem IS NULL), 0)::BIGINT AS accepted_lines,
       count(problem) AS rejected_records,
       coalesce(sum(len(own)) FILTER (problem IS NOT NULL), 0)::BIGINT AS rejected_lines,
       count(*) FILTER (problem = 'stray_quote') AS stray_quotes,
       sum(len([l FOR l IN own[2:]
                IF len(header) > 1 AND len(regexp_extract_all(',' || l, ',("[^"]*")*[^,]*')) = len(header)]))::BIGINT
           AS record_like_lines,
       0::BIGINT AS unaccounted_lines
FROM record LEFT JOIN verdict USING (file_kind, file_name, record_no) GROUP BY 1, 2 HAVING lines > 1"""

# Expected columns for each file kind, in order, as `header:name:type`.
_EXPECTED_COLUMNS = """(VALUES
    ('invoices', 'číslo:invoice_no:number vystavení:issued_on:date splatnost:due_on:date odběratel:client_key:text '
                 || 'popis:description:text částka:amount:amount'),
    ('clients', 'odběratel:client_key:text název:client_name:text ič:company_id:text dič:vat_id:text '
                || 'sídlo:address:text'),
    ('history', 'odběratel:client_key:text začátek:started_on:date'),
    ('time', 'záznam:entry_id:number odběratel:client_key:text zahájení:started_at:time hms:duration:text '
             || 'sazba:hourly_rate:rate')) layout(file_kind, columns)"""
_NORMALIZE_HEADER = "regexp_replace(translate(lower({}), 'áčďéěíňóřšťúůýž', 'acdeeinorstuuyz'), '[^a-z]', '', 'g')"

CSV_COLUMN_ACCOUNT = f"""
WITH cell AS (
    SELECT file_kind, file_name, header, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field
    FROM ({_CSV_RECORDS}) WHERE record_no > 0 AND flaw IS NULL),
counted AS (
    SELECT file_kind, file_name, header, position, count(*) AS records, count(field) AS filled_values
    FROM cell GROUP BY ALL),
named AS (
    SELECT *, header[position] AS column_name, [split_part(c, ':', 1) FOR c IN string_split(columns, ' ')] AS expected
    FROM counted JOIN {_EXPECTED_COLUMNS} USING (file_kind)),
judged AS (
    SELECT *, [e FOR e IN expected IF NOT list_contains(header, e)] AS absent,
           CASE WHEN column_name IS NULL OR NOT list_contains(expected, column_name) THEN 'ignored'
                WHEN list_position(header, column_name) = position THEN 'read' ELSE 'repeated' END AS status
    FROM named)
SELECT file_kind, file_name, records, column_name, position, status, filled_values,
       [a FOR a IN absent
        IF status = 'ignored'
           AND 5 * levenshtein({_NORMALIZE_HEADER.format("column_name")}, {_NORMALIZE_HEADER.format("a")}) <= length(a)][1] AS probably
FROM judged
UNION ALL
SELECT file_kind, file_name, records, unnest(absent), NULL, 'absent', 0, NULL FROM judged WHERE position = 1"""

_SPACE_PATTERN = r"[ \x{A0}\x{202F}]"
_AMOUNT_PATTERN = rf"^(-?(?:\d{{1,3}}(?:{_SPACE_PATTERN}\d{{3}})+|\d+)(?:[.,]\d\d?)?)(?:,-)?(?:{_SPACE_PATTERN}?Kč)?$"
_TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d\d?)-(\d\d?)(?:[T ]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?)?$"
)
_ISO_DATE_EXPR = "(m.y || '-' || lpad(m.mo, 2, '0') || '-' || lpad(m.d, 2, '0'))"

MEND_REJECTED_RECORDS = rf"""
WITH {_VALIDATION_CTE},
arrival AS (
    SELECT file_kind, file_name, received_at FROM inbox_files
    UNION ALL SELECT 'time', file_name, received_at FROM time_files),
delivered AS (
    SELECT *, {{'at': received_at, 'file': file_name, 'record': record_no}} AS delivery,
           regexp_extract_all(',' || record, ',((?:"[^"]*")*[^,]*)', 1) AS raw, len(raw) - len(header) AS surplus
    FROM ({_CSV_RECORDS}) JOIN verdict USING (file_kind, file_name, record_no)
    JOIN arrival USING (file_kind, file_name)),
tried AS (
    SELECT *, array_to_string(raw[place:place + surplus], ',') AS joined
    FROM (SELECT *, unnest(range(1, len(header) + 1)) AS place FROM delivered WHERE surplus >= 0 AND flaw <> 'header')),
cut AS (
    SELECT file_kind, delivery, header, 0 AS place, if(surplus > 0, 'trailing_commas', NULL) AS fix, raw,
           false AS is_guess
    FROM delivered WHERE problem NOT IN ('header', 'stray_quote') AND surplus >= 0
                     AND len([f FOR f IN raw[len(header) + 1:] IF f NOT IN ('', '""')]) = 0
    UNION ALL
    SELECT file_kind, delivery, header, place, if(is_open, 'stray_quote', 'unquoted_comma'),
           raw[:place - 1] || [joined || if(is_open, '"', '')] || raw[place + surplus + 1:],
           NOT is_open AND regexp_matches(joined, ',[^ ]') AND coalesce(header[place], '') NOT IN ('částka', 'sazba')
    FROM tried WHERE if(is_open, regexp_full_match(joined || '"', '("[^"]*")+'), joined NOT LIKE '"%'
                        AND regexp_replace(replace(joined, ', ', ' '), '\d,(\d\d?|-)([^0-9,]|$)', '', 'g')
                            NOT LIKE '%,%')),
field AS (
    SELECT *, split(spec, ':') AS about, raw[list_position(header, about[1])] AS quoted,
           nullif(if(quoted LIKE '"%"', replace(quoted[2:-2], '""', '"'), quoted), '') AS written,
           regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare,
           regexp_extract(regexp_replace(bare, '^(\d\d?)\. ?(\d\d?)\. ?(\d{{4}})', '\3-\2-\1'), '{_TIMESTAMP_PATTERN}',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS m,
           replace(regexp_replace(regexp_extract(replace(bare, '−', '-'), '{_AMOUNT_PATTERN}', 1), '{_SPACE_PATTERN}', '', 'g'),
                   ',', '.') AS figure
    FROM (SELECT *, unnest(split(columns, ' ')) AS spec, generate_subscripts(split(columns, ' '), 1) AS ordinal
          FROM cut JOIN {_EXPECTED_COLUMNS} USING (file_kind)
          WHERE len([f FOR f IN raw IF regexp_full_match(f, '("[^"]*")*"[^"]*')]) = 0)),
tidied AS (
    SELECT *, CASE about[3] WHEN 'text' THEN written
              WHEN 'number' THEN nullif(regexp_extract(bare, '^(?:FA-?|č\. ?)?(\d{{1,18}})(?:\.0)?$', 1), '')
              WHEN 'amount' THEN if(regexp_full_match(figure, '-?\d{{1,16}}(\.\d+)?'), figure, NULL)
              WHEN 'rate' THEN if(regexp_full_match(figure, '-?\d{{1,9}}'), figure, NULL)
              WHEN 'date' THEN if(trim(m.h || m.mi || m.s, '0') = '', ({parse_date_sql(_ISO_DATE_EXPR)})::VARCHAR, NULL)
              ELSE ({parse_date_sql(_ISO_DATE_EXPR)})::VARCHAR || ' ' || lpad(nullif(m.h, ''), 2, '0') || ':' || m.mi || ':'
                   || lpad(m.s, 2, '0') END AS tidy
    FROM field),
reading AS (
    SELECT file_kind, delivery,
           list(CASE WHEN about[3] IN ('number', 'rate') THEN try_cast(tidy AS BIGINT)::VARCHAR
                     WHEN about[3] = 'amount' THEN try_cast(tidy AS DECIMAL(18, 2))::VARCHAR ELSE tidy END
                ORDER BY ordinal) AS texts,
           concat_ws(',', fix, string_agg(about[2], ',' ORDER BY ordinal) FILTER (tidy IS DISTINCT FROM written))
               AS fixes, bool_or(is_guess) AS is_guess
    FROM tidied GROUP BY file_kind, delivery, place, fix
    HAVING bool_and(tidy IS NOT NULL OR coalesce(bare, '') = '' AND about[2] <> 'entry_id')),
mended AS (
    SELECT file_kind, delivery, any_value(texts) AS texts, min(fixes) FILTER (NOT is_guess) AS fixes FROM reading
    GROUP BY 1, 2 HAVING count(DISTINCT texts) = 1 AND NOT bool_and(is_guess)),
latest AS (
    SELECT file_kind, if(file_kind = 'clients', key, try_cast(key AS BIGINT)::VARCHAR) AS key, max(delivery) AS last
    FROM (SELECT file_kind, delivery, texts[1] AS key FROM mended
          UNION ALL
          SELECT file_kind, delivery, fields[list_position(header, split_part(columns, ':', 1))]
          FROM delivered JOIN {_EXPECTED_COLUMNS} USING (file_kind) WHERE problem IS NULL)
    WHERE file_kind <> 'history' GROUP BY 1, 2)
SELECT d.file_kind, file_name, record_no, problem,
       CASE WHEN texts IS NOT NULL THEN if(d.delivery < last, 'superseded', 'mended')
            WHEN EXISTS (FROM reading r WHERE r.file_kind = d.file_kind AND r.delivery = d.delivery) THEN 'ambiguous'
            ELSE 'unmendable' END AS verdict,
       fixes, record,
       array_to_string([if(regexp_matches(t, '[",\r\n]'), '"' || replace(t, '"', '""') || '"', coalesce(t, ''))
                        FOR t IN texts], ',') AS mended_record
FROM delivered d LEFT JOIN mended USING (file_kind, delivery)
LEFT JOIN latest l ON l.file_kind = d.file_kind AND l.key = texts[1] WHERE problem IS NOT NULL"""

# CTEs that expose the parsed inbox files under the names of the corresponding source tables.
_DELIVERED_TABLES_CTE = f"""
invoices AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS row_id, invoice_no, issued_on, due_on, client_key,
           description, amount, NULL::TIMESTAMP AS recorded_at
    FROM ({LOAD_INVOICE_FILES}) WHERE problem IS NULL),
client_register AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS client_row, * EXCLUDE (file_name, record_no, problem)
    FROM ({LOAD_CLIENT_FILES}) WHERE problem IS NULL),
client_history AS (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS history_row, client_key, started_on
    FROM ({LOAD_HISTORY_FILES}) WHERE problem IS NULL),
paid_overrides AS (SELECT invoice_no FROM ({LOAD_PAID_LISTS}) WHERE NOT malformed),
statement_lines AS (SELECT *, NULL::TIMESTAMP AS received_at FROM ({LOAD_STATEMENT_FILES})),
issuer_profile AS (
    SELECT c.* EXCLUDE (file_name, is_valid) FROM ({LOAD_ISSUER_CONFIGS}) c JOIN inbox_files USING (file_name)
    WHERE is_valid ORDER BY received_at DESC, file_name DESC LIMIT 1)"""

REVENUE_REPORT_FROM_FILES = (
    f"WITH {_DELIVERED_TABLES_CTE}, {MONTHLY_CTE} SELECT * FROM monthly"
)

UNPAID_REPORT_FROM_FILES = f"WITH {_DELIVERED_TABLES_CTE} SELECT * FROM ({UNPAID_INVOICES}) ORDER BY issued_on NULLS LAST"

DOCUMENTS_FROM_FILES = f"""
WITH {_DELIVERED_TABLES_CTE} SELECT * FROM ({RECENT_INVOICE_DOCUMENTS}) WHERE EXISTS (FROM issuer_profile)"""

# All columns of `pdfs_from_files` except `status`, which depends on the font and the storage layer.
PDF_CONTENTS_FROM_FILES = f"""
WITH {_DELIVERED_TABLES_CTE}
SELECT invoice_no, document_name || '.pdf' AS pdf_name, body, payload AS qr_payload,
       invoice_no IN (SELECT invoice_no FROM ({DUPLICATE_INVOICE_NUMBERS})) AS number_repeated
FROM ({RECENT_INVOICE_DOCUMENTS}) JOIN ({PAYMENT_QR_PAYLOADS}) USING (invoice_no) WHERE EXISTS (FROM issuer_profile)"""

IMPORT_BOOKS = f"""
WITH {_DELIVERED_TABLES_CTE}
SELECT 'invoices' AS table_name, count(*) AS row_count FROM invoices
UNION ALL SELECT 'client_register', count(*) FROM client_register
UNION ALL SELECT 'client_history', count(*) FROM client_history
UNION ALL SELECT 'paid_overrides', count(*) FROM paid_overrides
UNION ALL SELECT 'statement_lines', count(*) FROM statement_lines
UNION ALL SELECT 'time_log', count(*) FROM ({TIME_BILLING_FROM_FILES}) WHERE status = 'current'
UNION ALL SELECT 'issuer_profile', count(*) FROM issuer_profile"""

LAST_INVOICE_VERSIONS = f"""
SELECT invoice_no, issued_on, due_on, client_key, description, amount, file_name AS source_file,
       count(*) OVER (PARTITION BY invoice_no) AS version_count
FROM ({LOAD_INVOICE_FILES}) JOIN inbox_files USING (file_name) WHERE invoice_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_no {_ORDER_BY_LATEST}) = 1"""

MERGE_INVOICE_CORRECTIONS = f"""
WITH change AS ({LAST_INVOICE_VERSIONS})
SELECT * EXCLUDE (version_count),
       if(EXISTS (FROM invoices i WHERE i.invoice_no = change.invoice_no), 'updated', 'inserted') AS outcome
FROM change
UNION ALL
SELECT * EXCLUDE (row_id, recorded_at), NULL, 'kept' FROM invoices ANTI JOIN change USING (invoice_no)"""

MERGE_CLIENT_UPDATES = f"""
WITH {CLIENT_CTE}, prior AS (SELECT * EXCLUDE (client_row) FROM client WHERE client_key IS NOT NULL),
change AS (
    SELECT client_key, client_name, company_id, vat_id, address
    FROM ({LOAD_CLIENT_FILES}) JOIN inbox_files USING (file_name) WHERE client_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_key {_ORDER_BY_LATEST}) = 1),
different AS (FROM change EXCEPT FROM prior)
SELECT *, if(client_key IN (SELECT client_key FROM prior), 'updated', 'inserted') AS outcome FROM different
UNION ALL
SELECT *, 'unchanged' FROM prior ANTI JOIN different USING (client_key)"""

REISSUE_CHANGED_DOCUMENTS = f"""
WITH merged AS (
    SELECT 0 AS client_row, * EXCLUDE (outcome) FROM ({MERGE_CLIENT_UPDATES})
    UNION ALL
    SELECT * FROM client_register WHERE client_key IS NULL)
SELECT * FROM (WITH client_register AS (FROM merged) FROM ({INVOICE_DOCUMENTS}))
EXCEPT
SELECT * FROM ({INVOICE_DOCUMENTS})"""
