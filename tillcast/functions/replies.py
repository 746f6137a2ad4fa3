"""Column functions for parsing numbers and labels from raw LLM replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _extract_first_digits(reply: Column) -> Column:
    return F.regexp_extract(reply, "[0-9]+", 0)


def reply_units(reply: Column) -> Column:
    """Parse the first sequence of ASCII digits as a bigint. Return null if there is none or it overflows."""
    return F.nullif(_extract_first_digits(reply), F.lit("")).try_cast("bigint")


def classify_reply(reply: Column) -> Column:
    """Classify a forecast reply as 'ok', 'failed', 'no_number' or 'overflow'."""
    return (
        F.when(reply.isNull(), "failed")
        .when(reply_units(reply).isNotNull(), "ok")
        .when(_extract_first_digits(reply) == "", "no_number")
        .otherwise("overflow")
    )


def parse_json_entries(reply: Column) -> Column:
    """Parse a reply into ordered (key, value) entries. Return null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To reject trailing text, the reply is
    wrapped in an array with its own digest as the second element. Trailing text prevents the parser
    from finding the digest in that position, and a reply cannot contain its own digest.
    """
    text = F.btrim(reply, F.lit(" \t\n\r\f\v"))
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit('{"parts":['), text, F.lit(',{"digest":"'), digest, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        "parts array<map<string,string>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_entries(result: Column) -> Column:
        is_valid = result["unparsed"].isNull() & (
            F.get(result["parts"], 1)["digest"] == digest
        )
        return F.when(is_valid, F.map_entries(F.get(result["parts"], 0)))

    return F.transform(F.array(parsed), extract_entries)[0]


def get_last_entry(entries: Column, key: Column) -> Column:
    """Return the last entry that matches ``key`` exactly, or null if there is none."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )
