"""Strict JSON object parsing and CSV parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from latewatch.functions.columns import as_column

# Possessive quantifiers give linear-time matching and constant stack depth for any field length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+((?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)"
)

_SENTINEL_FIELD = "_seal"


def parse_json_object(text: Column | str, schema: StructType | MapType) -> Column:
    """Parse text that is exactly one complete JSON object; return null for anything else.

    On its own, ``from_json`` keeps the fields of a truncated object and ignores trailing text after
    a complete one. To detect both, the text is parsed as the first of two array elements. The
    second is a sentinel derived from the text's hash, which the parser reaches only if the text is
    a single complete value.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    if isinstance(schema, StructType):
        schema = StructType(list(schema)).add(_SENTINEL_FIELD, "string")
    parsed = F.from_json(wrapped, ArrayType(schema), {"allowSingleQuotes": "false"})
    valid = F.filter(
        F.array(parsed),
        lambda elements: F.get(elements, 1)[_SENTINEL_FIELD] == sentinel,
    )
    return F.get(F.get(valid, 0), 0)


def split_csv_records(content: Column | str) -> Column:
    """Split CSV content into records, header first, skipping empty lines and a byte-order mark."""
    return F.regexp_extract_all(content, F.lit(_CSV_RECORD_PATTERN), 1)


def split_csv_fields(record: Column | str) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    record = as_column(record)
    quoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def csv_unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_header(content: Column | str) -> Column:
    """Return the column names from the CSV header."""
    return F.transform(
        split_csv_fields(F.regexp_extract(content, _CSV_RECORD_PATTERN, 1)), csv_unquote
    )
