"""JSON login messages: parsing, text rules and encoding.

JSON login values carry three text fields.  Parsing is permissive: a JSON
number becomes its literal text, extra fields are ignored, missing ones are
NULL, and a value that is not a JSON object yields NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOGIN = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("browser_info", T.StringType()),
])
# A message is parsed inside two envelopes, as a value and as the only item of a list.  Text that closes one of them
# early and opens something else does not fit the other, so both end only if the message is complete and alone.
_ENVELOPE = T.StructType([T.StructField("v", _LOGIN), T.StructField("end", T.BooleanType())])
_LIST_ENVELOPE = T.StructType([T.StructField("v", T.ArrayType(_LOGIN)), T.StructField("end", T.BooleanType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A number in one of the three fields; in quotes it keeps its literal text.
_BARE_NUMBER = (r'("(?:user_id|timestamp|browser_info)"\s*:\s*)'
                r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])")

# Date at the start of a written timestamp: ends the text or is followed by 'T' or a space.
WRITTEN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:\z|[T ])"
# A full instant: date 'T' time, optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
# Expected user id text, and the forms that carry a numeric id.
USER_ID_PATTERN = r"^user[0-9]+\z"
NUMERIC_USER_PATTERN = r"^(?:user)?([0-9]+)\z"


def payload_text(value: Column) -> Column:
    """Message bytes as text, without validation (UTF-8 is assumed)."""
    return value.cast("string")


def parse_login_json(value: Column) -> Column:
    """Struct of user_id, timestamp, browser_info text plus the JSON-object flag ``is_object``."""
    quoted = F.regexp_replace(payload_text(value), _BARE_NUMBER, '$1"$2"')
    envelope = F.from_json(F.concat(F.lit('{"v":'), quoted, F.lit(',"end":true}')), _ENVELOPE, _STRICT)
    listed = F.from_json(F.concat(F.lit('{"v":['), quoted, F.lit('],"end":true}')), _LIST_ENVELOPE, _STRICT)
    parsed = envelope["v"]
    alone = F.coalesce(envelope["end"] & listed["end"] & (F.size(listed["v"]) == 1), F.lit(False))
    is_object = parsed.isNotNull() & alone
    return F.struct(
        F.when(is_object, parsed["user_id"]).alias("user_id"),
        F.when(is_object, parsed["timestamp"]).alias("timestamp"),
        F.when(is_object, parsed["browser_info"]).alias("browser_info"),
        is_object.alias("is_object"),
    )


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def written_month(ts_text: Column) -> Column:
    """'yyyy-MM' as written at the start of a timestamp, when it starts with a valid date."""
    t = strip_space(ts_text)
    valid = t.rlike(WRITTEN_DATE_PATTERN) & F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.substring(t, 1, 7))


def written_instant(ts_text: Column) -> Column:
    """The instant a full ISO-8601 timestamp denotes (offset applied), else NULL."""
    return F.when(ts_text.rlike(INSTANT_PATTERN), F.try_to_timestamp(ts_text))


def normalize_browser(text: Column) -> Column:
    return F.lower(strip_space(text))


def numeric_user_id(text: Column) -> Column:
    """n for 'user<n>' or '<n>' (white space trimmed), else NULL."""
    digits = F.regexp_extract(strip_space(text), NUMERIC_USER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def json_string_literal(text: Column) -> Column:
    """A JSON string literal with ASCII-only output.

    Quotes, backslashes and control characters are escaped; every non-ASCII
    character is written as ``\\uXXXX`` (UTF-16 code units, lower-case hex).
    Plain printable ASCII, the common case, skips the per-character path.
    """
    plain = text.rlike(r"^[\x20\x21\x23-\x5B\x5D-\x7E]*\z")
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(....)"), 1)
    escaped = F.array_join(F.transform(units, _escape_unit), "")
    return F.concat(F.lit('"'), F.when(plain, text).otherwise(escaped), F.lit('"'))


def _escape_unit(u: Column) -> Column:
    code = F.conv(u, 16, 10).cast("int")
    ch = F.decode(F.unhex(F.substring(u, 3, 2)), "US-ASCII")
    return (F.when(code == 0x22, F.lit('\\"'))
            .when(code == 0x5C, F.lit("\\\\"))
            .when(code == 0x08, F.lit("\\b"))
            .when(code == 0x0C, F.lit("\\f"))
            .when(code == 0x0A, F.lit("\\n"))
            .when(code == 0x0D, F.lit("\\r"))
            .when(code == 0x09, F.lit("\\t"))
            .when(code < 0x20, F.concat(F.lit("\\u"), F.lower(u)))
            .when(code < 0x80, ch)
            .otherwise(F.concat(F.lit("\\u"), F.lower(u))))
