"""Extract fields from bank statement lines. The patterns work for CSV, HTML and plain-text formats."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, replace

from tallybook.functions.dates import ISO_DATE
from tallybook.functions.text import first_match
from tallybook.schemas import AMOUNT_TYPE

SIGNED_AMOUNT = "[+-][0-9]{1,12},[0-9]{2}"
BANK_CODE = "[A-Z]{8}"
PAYMENT_REF = "VS:([0-9]+)"
# The lookbehind keeps matching linear on long runs of digits without changing the result.
ACCOUNT = "(?<![0-9])[0-9]++/[0-9]{4}"


def booked_on(line: Column | str) -> Column:
    """Extract the first YYYY-MM-DD date, or null if it is missing or invalid."""
    return first_match(line, f"0000-[0-9]{{2}}-[0-9]{{2}}|({ISO_DATE})", 1).try_cast(
        "date"
    )


def extract_signed_amount(line: Column | str) -> Column:
    """Extract the first signed amount with a decimal comma, or null."""
    return replace(first_match(line, SIGNED_AMOUNT), lit(","), lit(".")).try_cast(
        AMOUNT_TYPE
    )


def bank_code(line: Column | str) -> Column:
    """Extract the bank's transaction identifier (the first eight consecutive uppercase letters), or null."""
    return first_match(line, BANK_CODE)


def payment_ref(line: Column | str) -> Column:
    """Extract the digits of the first variable symbol (payment reference), preserving leading zeros, or null."""
    return first_match(line, PAYMENT_REF, 1)


def extract_invoice_number(line: Column | str) -> Column:
    """Extract the first variable symbol as an invoice number, or null."""
    return payment_ref(line).try_cast("long")


def other_account(line: Column | str) -> Column:
    """Extract the counterparty account (the first `number/bank code` match), or null."""
    return first_match(line, ACCOUNT)


def extract_digit_runs(
    line: Column | str, min_length: int = 1, signed: bool = False
) -> Column:
    """Extract all maximal runs of at least `min_length` ASCII digits, including any leading minus if `signed`."""
    return regexp_extract_all(
        line, lit(f"{'-?' if signed else ''}[0-9]{{{min_length},}}"), 0
    )
