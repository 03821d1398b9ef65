"""SQL expressions that validate and split a CSV line in the ``line_text`` column.

Fields are comma-separated. A double-quoted field may contain commas and doubled quotes.
Backslashes are treated as literals.
"""

from riskmill.functions.numbers import is_finite

# Possessive quantifiers keep matching time linear and stack depth constant for any line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"

# Fast path: most lines have no quotes and skip the quote-aware regular expressions.
_HAS_QUOTE = """contains(line_text, '"')"""
QUOTE_COUNT = f"""IF({_HAS_QUOTE},
    octet_length(line_text) - octet_length(replace(line_text, '"')), 0)"""
HAS_VALID_QUOTING = f"(NOT {_HAS_QUOTE} OR line_text RLIKE r'{_RECORD_PATTERN}')"
_SEPARATOR_COUNT = f"""IF({_HAS_QUOTE},
    octet_length(regexp_replace(line_text, '"[^"]*+"|[^",]++', '')),
    octet_length(line_text) - octet_length(replace(line_text, ',')))"""
FIELDS_EXPR = f"""IF({_HAS_QUOTE},
    transform(
        regexp_extract_all(concat(line_text, ','), r'({_FIELD_PATTERN}),'),
        f -> IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)),
    split(line_text, ','))"""


def line_error_expr(width: str) -> str:
    """Build SQL for a line's parse error given a header of ``width`` fields; null if valid."""
    return f"""CASE
        WHEN NOT {HAS_VALID_QUOTING} THEN 'bad quoting'
        WHEN {_SEPARATOR_COUNT} >= {width} THEN 'too many fields'
    END"""


def field_count_error_expr(width: int) -> str:
    """Build SQL for a field count error; null if a validly quoted record has ``width`` fields."""
    return f"IF({_SEPARATOR_COUNT} = {width - 1}, NULL, 'too many or too few fields')"


def parse_number_expr(expr: str, dtype: str) -> str:
    """Build SQL that parses a field as a finite 'double' or integer ``dtype``; null if invalid."""
    value = f"try_cast({expr} AS {dtype})"
    if dtype == "double":
        return f"IF({expr} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite(value)}, {value}, NULL)"
    return f"IF({expr} RLIKE r'{_INTEGER_PATTERN}', {value}, NULL)"
