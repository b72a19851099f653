"""DuckDB reference queries for the document jobs."""

from tallybook import defaults
from tallybook.plans.ledger_sql import BUILD_LEDGER, RECENT_INVOICES
from tallybook.plans.shared_sql import INVOICE_CTE, PRINTED_ROW_CTE
from tallybook.schemas import CLIENT_DETAILS, INVOICE_FIELDS


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _split_marked_lines_sql(text: str) -> str:
    return f"array_to_string([{_trim_sql('piece')} FOR piece IN string_split({text}, '///')], chr(10))"


_TEXT_FIELDS_CTE = f"""{PRINTED_ROW_CTE}, measured AS (
    SELECT *, string_split(description, ' ') AS words, strpos(description, ':') AS colon,
           year(started_on) AS s, year(issued_on) AS i, year(retires_on) AS r,
           (retires_on - issued_on) / 30.416::DOUBLE AS m, floor(m / 12)::INT AS y, floor(m - 12 * y)::INT AS k
    FROM printed_row LEFT JOIN issuer_profile ON true),
worded AS (
    SELECT *,
           coalesce(if(contains(client_name, '///'), {_split_marked_lines_sql("client_name")}, client_name), '') AS name_text,
           CASE WHEN description IS NULL THEN ''
                WHEN contains(description, '///') THEN {_split_marked_lines_sql("description")}
                WHEN length(description) <= 60 THEN description
                WHEN colon > 0 THEN concat({_trim_sql("left(description, colon - 1)")}, ':', chr(10),
                                           {_trim_sql("substr(description, colon + 1)")})
                ELSE concat(array_to_string(words[:len(words) // 2], ' '), chr(10),
                            array_to_string(words[len(words) // 2 + 1:], ' ')) END AS description_text,
           coalesce(strftime(issued_on, '%d. %m. %Y'), '') AS issued_text,
           coalesce(strftime(due_on, '%d. %m. %Y'), '') AS due_text,
           repeat('=', 11 + length(invoice_no::VARCHAR)) AS underline,
           concat(invoice_no, '_', client_key) AS document_name,
           CASE WHEN i - s = 0 THEN 'letos' WHEN i - s = 1 THEN 'loni' WHEN i - s = 2 THEN 'předloni'
                WHEN i - s > 2 THEN 'před ' || (i - s) || ' lety' END AS tenure,
           y || ' let' || CASE WHEN k = 0 THEN '' WHEN k = 1 THEN ' a 1 měsíc'
                               WHEN k <= 4 THEN ' a ' || k || ' měsíce' ELSE ' a ' || k || ' měsíců' END AS countdown,
           CASE WHEN s <= i THEN s || ' ' || repeat('▓', i - s + 1) || repeat('▒', greatest(0, r - i)) || ' ' || r
                END AS bar,
           coalesce('Děkuji a těším se na další spolupráci.' || chr(10) || 'Začali jsme s ní ' || tenure
                    || ', do důchodu mi zbývá ' || countdown || ':' || chr(10) || bar, '') AS note
    FROM measured)"""

DOCUMENT_TEXT_FIELDS = f"""
WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, name_text, description_text, issued_text, due_text, underline FROM worded"""
SPLIT_MARKED_LINES = f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, name_text FROM worded"
WRAP_DESCRIPTIONS = (
    f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, description_text FROM worded"
)
FORMAT_DATES = (
    f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, issued_text, due_text FROM worded"
)
DOCUMENT_HEADINGS = (
    f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, document_name, underline FROM worded"
)
THANK_YOU_NOTES = f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, note FROM worded"
CLIENT_TENURE = f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, tenure FROM worded"
RETIREMENT_COUNTDOWN = (
    f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, countdown FROM worded"
)
TENURE_BARS = f"WITH {_TEXT_FIELDS_CTE} SELECT invoice_no, bar FROM worded"

INVOICE_DOCUMENTS = f"""
WITH {_TEXT_FIELDS_CTE}
SELECT invoice_no, i::INT AS issue_year, document_name,
       concat_ws(chr(10),
           'FAKTURA Č. ' || invoice_no, underline, '',
           'DATUM VYSTAVENÍ', issued_text, '',
           'DODAVATEL', issuer_name, issuer_address, 'IČ: ' || issuer_company_id, '(Není plátce DPH.)', '',
           'ODBĚRATEL', name_text, concat(address), concat('IČ: ', company_id), concat('DIČ: ', vat_id), '',
           'DODANÉ SLUŽBY', concat(description_text, ' ---> ', amount, ' ', currency), '',
           concat('█ Celkem k úhradě: ', amount, ' ', currency),
           concat('█ Číslo účtu: ', account, ' (', bank, ')'),
           '█ Variabilní symbol: ' || invoice_no,
           '█ Datum splatnosti: ' || due_text, '',
           note) AS body
FROM worded"""

WRITE_INVOICE_DOCUMENTS = f"""
SELECT issue_year, count(*) AS documents, sum(length(body))::BIGINT AS characters
FROM ({INVOICE_DOCUMENTS}) GROUP BY 1"""

RECENT_INVOICE_DOCUMENTS = (
    f"SELECT * FROM ({INVOICE_DOCUMENTS}) WHERE invoice_no IN ({RECENT_INVOICES})"
)

INVOICE_DOCUMENT_BY_NUMBER = (
    f"SELECT * FROM ({INVOICE_DOCUMENTS}) WHERE invoice_no = {defaults.INVOICE_NO}"
)

PAYMENT_REQUESTS = f"""
WITH {INVOICE_CTE}
SELECT invoice_no AS variable_symbol, (SELECT account FROM issuer_profile) AS account, amount FROM invoice"""

PAYMENT_QR_PAYLOADS = f"""
WITH {INVOICE_CTE}, domestic AS (
    SELECT part.bank || lpad(part.prefix, 6, '0') || lpad(part.number, 10, '0') AS digits
    FROM (SELECT regexp_extract(account, '^(?:([0-9]{{1,6}})-)?([0-9]{{1,10}})/([0-9]{{4}})$',
                                ['prefix', 'number', 'bank']) AS part
          FROM issuer_profile)
    WHERE part.bank <> ''),
international AS (
    SELECT printf('CZ%02d%s', (98 - (digits || '123500')::HUGEINT % 97)::INT, digits) AS iban FROM domestic)
SELECT invoice_no,
       CASE WHEN amount > 0 AND invoice_no BETWEEN 0 AND 9999999999
            THEN 'SPD*1.0*ACC:' || (FROM international) || '*AM:' || amount || '*X-VS:' || invoice_no END AS payload
FROM invoice"""

MULTI_ITEM_INVOICES = """
SELECT invoice_no, client_key, issued_on, min(due_on) AS due_on, count(*) AS item_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total,
       string_agg(concat(description, ' ---> ', amount, ' ', (SELECT currency FROM issuer_profile)), chr(10)
                  ORDER BY row_id) AS items_text
FROM invoices WHERE invoice_no IS NOT NULL GROUP BY 1, 2, 3"""

_DIFFERING = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in (*INVOICE_FIELDS[1:], *CLIENT_DETAILS, "started_on")
)
ISSUING_WARNINGS = f"""
WITH ledger AS (FROM ({BUILD_LEDGER}) WHERE invoice_no IS NOT NULL),
printed AS (
    FROM ledger QUALIFY 1 = row_number() OVER (
        PARTITION BY invoice_no ORDER BY client_key NULLS LAST, row_id, client_row, history_row)),
repeated AS (
    SELECT invoice_no, count(*) AS ledger_rows, concat_ws(',', {_DIFFERING}) AS differing
    FROM ledger GROUP BY 1 HAVING count(*) > 1)
SELECT invoice_no, ledger_rows, row_id, client_row, history_row,
       (SELECT coalesce(sum(i.amount), 0)::DECIMAL(28, 2) FROM invoices i
        WHERE i.invoice_no = p.invoice_no AND i.row_id <> p.row_id) AS unprinted_amount,
       differing
FROM printed p JOIN repeated USING (invoice_no)"""
