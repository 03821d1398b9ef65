"""Strict parsing of numeric fields from a column of JSON objects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.functions.sql import (
    array_of,
    with_columns,
    with_column_no_inline,
    project,
    quoted,
)

PARSED_COLUMNS = ("field_texts", "field_numbers", "field_wholes", "body_keys")

# Matches a JSON number literal.
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches a key's value that the parser might round because it is long or has an exponent. A quote
# after a letter or digit can only close a string, so this never matches inside one.
_HIGH_PRECISION_NUMBER_PATTERN = rf'"(?<=\w")([ \t\r\n]*+:[ \t\r\n]*+)(?=[-\d.]{{16}}|[-\d.]++[eE])({_NUMBER_PATTERN})'
# The parser continues after some errors, which only show up in the corrupt-record column.
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damage')"""


def parse_bodies(
    df: DataFrame, column: str, keys: Sequence[str], integer_keys: Sequence[str] = ()
) -> DataFrame:
    """Extract the top-level ``keys`` of each JSON object, using the last value of a duplicate key.

    - ``field_texts`` has each key's value as a string, or null for a missing key or a JSON null.
      The array itself is null if the body is not exactly one well-formed object.
    - ``field_numbers`` has each value parsed as a double, or null if it is not numeric.
    - ``field_wholes`` has the values of ``integer_keys`` that are exact 64-bit integers, and null
      elsewhere.
    - ``body_keys`` lists the object's keys if it may contain a null, to distinguish explicit nulls
      from missing keys.
    """
    body = quoted(column)
    # from_json ignores trailing content, so wrap the body in an array followed by a sentinel holding
    # its hash. The sentinel is parsed as the second item only if the body is one complete value.
    item_fields = ", ".join(f"{quoted(key)}: STRING" for key in (*keys, "seal"))
    schema = f"STRUCT<items: ARRAY<STRUCT<{item_fields}>>, damage: STRING>"
    lossless_body = (
        f"""regexp_replace({body}, r'{_HIGH_PRECISION_NUMBER_PATTERN}', '"$1"$2"')"""
    )
    wrapped = f"""concat('{{"items":[', {lossless_body}, ',{{"seal":"', xxhash64({body}), '"}}]}}')"""
    parsed = with_column_no_inline(
        df, "parsed", f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"
    )

    is_single_object = f"""parsed.damage IS NULL
        AND array_size(parsed.items) = 2
        AND get(parsed.items, 0) IS NOT NULL
        AND get(parsed.items, 1).seal = string(xxhash64({body}))"""
    values = array_of(f"parsed.items[0].{quoted(key)}" for key in keys)
    object_keys = f"IF(contains({body}, 'null'), json_object_keys({body}), NULL)"
    text_df = project(
        parsed,
        *df.columns,
        field_texts=f"IF({is_single_object}, {values}, NULL)",
        body_keys=f"coalesce({object_keys}, array())",
    )

    # Fast path: one regex match over the joined fields avoids per-field matching for most bodies.
    all_numeric = rf"array_join(field_texts, ',') RLIKE r'^{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\z'"
    numeric_texts = rf"transform(field_texts, text -> IF(text RLIKE r'^{_NUMBER_PATTERN}\z', text, NULL))"
    numbers = (
        f"try_cast(IF({all_numeric}, field_texts, {numeric_texts}) AS ARRAY<DOUBLE>)"
    )
    candidates = array_of(
        (
            f"IF(field_numbers[{i}] IS NULL, NULL, field_texts[{i}])"
            if key in integer_keys
            else "string(NULL)"
        )
        for i, key in enumerate(keys)
    )
    numeric_df = with_columns(
        with_columns(text_df, field_numbers=numbers), field_wholes=candidates
    )
    all_integer_literals = "NOT array_join(field_wholes, '') RLIKE '[.eE]'"
    normalized = f"transform(field_wholes, text -> {_normalize_integer_expr('text')})"
    integer_texts = f"IF({all_integer_literals}, field_wholes, {normalized})"
    return with_columns(
        numeric_df, field_wholes=f"try_cast({integer_texts} AS ARRAY<BIGINT>)"
    )


def _normalize_integer_expr(number: str) -> str:
    """Build SQL that rewrites a JSON number as an integer string; null if fractional or too large.

    This operates on the digits, because a double would round 3.0000000000000000001 to 3.
    """
    pattern = r"r'^(-?\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?'"
    int_part, fraction, exponent = (
        f"regexp_extract({number}, {pattern}, {i})" for i in (1, 2, 3)
    )
    significant = f"trim(TRAILING '0' FROM concat({int_part}, {fraction}))"
    power = f"IF({exponent} = '', 0L, try_cast({exponent} AS INT))"
    zeros = f"({power} + length({int_part}) - length({significant}))"
    return f"""CASE
        WHEN {significant} IN ('', '-') THEN '0'
        WHEN {zeros} >= 0 AND {zeros} <= 18 THEN concat({significant}, repeat('0', int({zeros})))
    END"""
