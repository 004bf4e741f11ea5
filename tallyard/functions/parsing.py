"""Strict parsers for text from source files.

Spark's parsing is lenient: 'yes' is true, '2026' is a date, and JSON may have trailing garbage.
These expressions accept only the documented formats and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    nullif,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampType,
)

# Regex patterns for dates, times, time zone offsets and numbers.
_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"
_FRACTION = r"\.\d+"
_ZONE = r"Z|[+-]\d{2}:\d{2}"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?"

# Regex patterns for JSON number and string literals.
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_SENTINEL_FIELD = "_seal"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_boolean(text: Column) -> Column:
    """Parse 'true' as true, ignoring case and surrounding whitespace; any other text is false."""
    return text.rlike(r"(?iU)\A\s*true\s*\z")


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a number, rounding half up to the type's scale; return null on overflow."""
    return _null_unless_matches(trim(text), _NUMBER).try_cast(decimal_type)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _null_unless_matches(text, _DAY).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset, defaulting to UTC."""
    local_pattern = f"{_DAY}T{_TIME}(?:{_FRACTION})?"
    zoned_text = _null_unless_matches(text, f"{local_pattern}(?:{_ZONE})")
    return coalesce(
        zoned_text, concat(_null_unless_matches(text, local_pattern), lit("Z"))
    ).try_cast("timestamp")


def parse_csv_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as `data_type`, treating an empty field as null.

    Date and timestamp fields accept a date with an optional UTC time; date fields discard the time.
    """
    text = nullif(text, lit(""))
    if isinstance(data_type, BooleanType):
        return parse_boolean(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, DateType):
        return (
            _null_unless_matches(text, f"{_DAY}(?:[T ]{_TIME})?")
            .substr(1, 10)
            .try_cast("date")
        )
    if isinstance(data_type, TimestampType):
        datetime_text = concat(
            _null_unless_matches(text, f"{_DAY}[T ]{_TIME}(?:{_FRACTION})?"), lit("Z")
        )
        midnight_text = concat(_null_unless_matches(text, _DAY), lit("T00:00:00Z"))
        return coalesce(datetime_text, midnight_text).try_cast("timestamp")
    return text


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct if it is exactly one standard JSON object; otherwise return null.

    `from_json` stops reading at the end of the first object. Parsing the text as the first element of
    an array exposes trailing content, such as a second object on the same line. The array ends with a
    sentinel holding the text's digest, so the input cannot bypass the check by closing the array itself.
    """
    digest = md5(text)
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"'), digest, lit('"}]')
    )
    parsed_array = from_json(
        wrapped_json,
        ArrayType(StructType([*schema]).add(_SENTINEL_FIELD, "string")),
        _STANDARD_JSON,
    )

    def validate_and_unwrap(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)[_SENTINEL_FIELD] == digest),
            get(items, 0).dropFields(_SENTINEL_FIELD),
        )

    # Bind the array to a lambda variable so it is parsed only once despite multiple references.
    return transform(array(parsed_array), validate_and_unwrap)[0]


def quote_json_numbers(text: Column) -> Column:
    """Quote numeric field values in JSON text so they parse as strings with their original formatting.

    Otherwise, Spark reformats non-integer literals as doubles when reading them as strings:
    1.10 becomes 1.1 and 1e3 becomes 1000.0.
    """
    number_pattern = rf"{_JSON_NUMBER}(?=\s*+[,}}])"
    next_number_pattern = rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+{number_pattern}))*+:\s*+)({number_pattern})'
    may_need_quoting = text.rlike(r'"\s*+:\s*+(?:-0|-?\d++[.eE])')
    return when(
        may_need_quoting, regexp_replace(text, next_number_pattern, '$1"$2"')
    ).otherwise(text)


def json_value(variant: Column, sql_type: str) -> Column:
    """Cast a JSON variant to the given SQL type, returning null if the cast fails."""
    return try_variant_get(variant, "$", sql_type)


def json_number(variant: Column, sql_type: str) -> Column:
    """Like `json_value`, but accept only JSON numbers: "7" and true return null."""
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, json_value(variant, sql_type))
