"""Column expressions for splitting CSV text into records and fields.

Spark's CSV reader silently pads short records, accepts unterminated quotes, and applies one header
to all files. A loader that must reject such files needs access to the raw fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A field is quoted only if it starts with a quote; quotes inside it are escaped by doubling. All
# quantifiers are possessive, so matching takes linear time and constant stack for any field length.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'


def split_records(content: Column) -> Column:
    """Split file content into raw records, dropping line terminators and empty lines."""
    record_pattern = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(content, lit(record_pattern)), "")


def ends_in_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside an unterminated quoted field."""
    return text.contains('"') & ~text.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
