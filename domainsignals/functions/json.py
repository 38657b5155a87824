"""Reading lookup-service response bodies.

A body counts as valid only when the whole text, ignoring surrounding white space, is
one JSON object under strict rules: double-quoted names, no single quotes, no NaN, no
leading zeros, no raw control characters and nothing after the closing brace.

Spark's JSON expressions ignore text after the first value, so the check parses the body
as the first element of an array whose second element is a sentinel object. Trailing text
either breaks the array or ends it before the sentinel, and both make the body invalid.
Only valid bodies are read further, with the built-in JSON path functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A closing array element that no body can end with by accident; Spark writes it back in
# exactly this compact form.
_SENTINEL = '{"\\u0000end-of-body":0}'

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body) -> Column:
    """True when ``body`` is exactly one strict JSON object; false otherwise (never null)."""
    body = _as_col(body)
    parts = F.from_json(F.concat(F.lit("["), body, F.lit("," + _SENTINEL + "]")),
                        "array<string>", STRICT_JSON_OPTIONS)
    ok = (body.rlike(r"^[ \t\r\n]*\{") & parts.isNotNull() & (F.size(parts) == 2)
          & (F.try_element_at(parts, F.lit(2)) == F.lit(_SENTINEL)))
    return F.coalesce(ok, F.lit(False))


def normalize_body(body) -> Column:
    """The body itself when it is a valid JSON object, else ``'{}'``."""
    body = _as_col(body)
    return F.when(is_json_object(body), body).otherwise(F.lit("{}"))


def result_text(body, valid: Column | None = None) -> Column:
    """The ``result`` member as text: strings unquoted, numbers in shortest form, nested
    values as compact JSON; NULL for an invalid body or an absent or null member."""
    body = _as_col(body)
    valid = is_json_object(body) if valid is None else valid
    text = F.get_json_object(body, "$.result")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), "$.result", "variant"))
    number = text.rlike(r"(?s)^(?=[-\d\[{]).*\d[eE]") & (kind != "STRING")  # a string in that form stays as it is
    plain = F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), 0),
                        lambda t: F.when(t.rlike(_EXPONENT), _plain_decimal(t)).otherwise(t))
    return F.when(valid, F.when(number, F.array_join(plain, "")).otherwise(text))


_EXPONENT = r"^(-?)(\d)\.?(\d*)[eE]([+-]?\d+)$"
# A string, a bare value or a punctuation mark of compact JSON.
_TOKEN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^",:\[\]{}]++|[,:\[\]{}]'


def _plain_decimal(text: Column) -> Column:
    """A number such as ``1.0E-4`` written as ``0.0001``."""
    part = lambda i: F.regexp_extract(text, _EXPONENT, i)
    digits = F.regexp_replace(F.concat(part(2), part(3)), r"(?<=.)0+$", "")
    point = part(4).try_cast("int") + 1
    size = F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
             .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))))
    return F.concat(part(1), plain)


def result_number(text: Column) -> Column:
    """A result text read as a double; NULL when it is not a finite decimal number."""
    d = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def result_int(text: Column) -> Column:
    """A result text read as a number and truncated toward zero; NULL outside INT range."""
    return result_number(text).try_cast("int")


def member_count(body, valid: Column | None = None) -> Column:
    """Number of members of a valid JSON object body; NULL for an invalid body."""
    body = _as_col(body)
    valid = is_json_object(body) if valid is None else valid
    return F.when(valid, F.size(F.json_object_keys(body)))


def lookup_outcome(has_row: Column, body) -> Column:
    """Classify one lookup: ``ok``, ``no_row``, ``invalid``, ``empty`` or ``no_result``."""
    body = _as_col(body)
    valid = is_json_object(body)
    return (F.when(~has_row, F.lit("no_row"))
            .when(~valid, F.lit("invalid"))
            .when(member_count(body, valid) == 0, F.lit("empty"))
            .when(result_text(body, valid).isNull(), F.lit("no_result"))
            .otherwise(F.lit("ok")))
