"""Readers for the bookkeeper's JSON files: paid invoice lists and the issuer configuration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallybook.functions.dates import strict_date
from tallybook.functions.text import is_full_match
from tallybook.operators.relational import with_computed
from tallybook.schemas import TABLE_SCHEMAS
from tallybook.sources.inbox import Inbox

# Configuration keys that describe the issuer.
ISSUER_JSON_KEY = "podnikatel"
ISSUER_DETAILS = {
    "jméno": "issuer_name",
    "ič": "issuer_company_id",
    "sídlo": "issuer_address",
    "účet": "account",
    "banka": "bank",
    "výchozí_měna": "currency",
}
RETIREMENT_JSON_KEY = "důchod"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_PAID_NUMBER_PATTERN = (
    rf'(?:0|[1-9][0-9]{{0,17}}|"(?:[0-9]|\\u003[0-9]){{1,18}}"){_WHITESPACE_PATTERN}'
)
_PAID_LIST_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_PAID_NUMBER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_PAID_NUMBER_PATTERN})*+)?\]{_WHITESPACE_PATTERN}"


def read_paid_lists(inbox: Inbox) -> DataFrame:
    """Return the distinct invoice numbers in each list. A malformed list yields only one row, with a `problem`."""
    is_valid = col("sound")
    text = col("file_text")
    files = with_computed(
        inbox.whole_files("paid"), sound=is_full_match(text, _PAID_LIST_PATTERN)
    )
    invoice_numbers = array_distinct(
        from_json(text, "array<string>").try_cast("array<long>")
    )
    return files.withColumns(
        {"problem": when(~is_valid, "list_of_numbers"), "record": when(~is_valid, text)}
    ).select(
        "file_name",
        explode(when(is_valid, invoice_numbers).otherwise(array(lit(None)))).alias(
            "invoice_no"
        ),
        "problem",
        "record",
    )


def read_issuer_configs(inbox: Inbox) -> DataFrame:
    """Return each configuration's issuer details, or a `problem` naming the first missing or malformed field."""
    issuer_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*ISSUER_DETAILS, RETIREMENT_JSON_KEY)
        ]
    )
    # Spark stops parsing after the first JSON value. Wrap it in an array with a second element to detect trailing text.
    parsed_json = from_json(
        concat(lit("["), "file_text", lit(",null]")),
        ArrayType(StructType([StructField(ISSUER_JSON_KEY, issuer_schema)])),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    files = with_computed(inbox.whole_files("config"), values=parsed_json)

    issuer = when(size("values") == 2, get("values", 0))[ISSUER_JSON_KEY]
    details = {name: issuer[json_key] for json_key, name in ISSUER_DETAILS.items()}
    retires_on = strict_date(issuer[RETIREMENT_JSON_KEY])
    problem = coalesce(
        when(issuer.isNull(), "configuration"),
        *(when(value.isNull(), name) for name, value in details.items()),
        when((issuer[RETIREMENT_JSON_KEY] != "") & retires_on.isNull(), "retires_on"),
    )
    is_valid = col("problem").isNull()
    return files.withColumn("problem", problem).select(
        "file_name",
        *(
            when(is_valid, value).alias(name)
            for name, value in {**details, "retires_on": retires_on}.items()
        ),
        "problem",
        "received_at",
        col("file_text").alias("record"),
    )


def get_latest_issuer(valid_configs: DataFrame) -> DataFrame:
    """Return the issuer from the most recently received of the given valid configurations (at most one row)."""
    latest_first = valid_configs.orderBy(desc("received_at"), desc("file_name"))
    return latest_first.limit(1).select(*TABLE_SCHEMAS["issuer_profile"].names)
