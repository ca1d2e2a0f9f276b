"""Strict reader for JSON Lines feeds.

Spark's JSON source coerces any token to a string, converts numbers via a double, and ignores anything
after the first object on a line. In this reader, a line that is not exactly one standard JSON object
with the expected types has a ``problem`` instead of values, and amounts keep their original precision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.operators.frames import all_of, with_pushdown_barrier
from orderloom.schema import ID, MONEY, TEXT, Table, struct_of
from orderloom.sources.lines import (
    MALFORMED_LINE,
    DEFAULT_LAYOUT,
    FileLayout,
    Paths,
    read_lines,
)

STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Spark's parser rejects numbers with more characters than this.
MAX_NUMBER_LENGTH = 1000

# Match a JSON string (including the preceding colon if it is a value), or a number after a colon.
_STRING_PATTERN = r'(?:(:)[ \t\r\n]*+)?"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(:)[ \t\r\n]*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"


def read_jsonl(
    spark: SparkSession, paths: Paths, table: Table, layout: FileLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read a table's JSON Lines files and parse them with :func:`parse_jsonl`."""
    return parse_jsonl(read_lines(spark, paths, layout), table)


def parse_jsonl(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each non-empty ``line_text`` in a batch or stream, adding the table's feed columns and ``problem``.

    Fields are matched by exact name. Unknown keys are ignored, missing keys are null, and a duplicate
    key takes its last value. Monetary amounts may be numbers or strings, and are returned as strings.

    Most lines are parsed directly with the feed schema. Lines where that could mask a type mismatch
    or lose precision take a slower path: numbers are quoted and string values are prefixed with a
    colon, so that every value can be read as a string without losing its original JSON type.
    """
    fast_record = _parse_single_object(
        col("line_text"), table.feed_schema, lambda fields: fields.dropFields("_end")
    )
    tagged_line = regexp_replace(
        "line_text", f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '$1$3"$1$2$4"'
    )
    string_schema = struct_of(**dict.fromkeys(table.columns, TEXT))
    strict_record = _parse_single_object(
        tagged_line, string_schema, lambda tokens: _parse_tokens(tokens, table)
    )
    record = when(_needs_strict_parsing(table), strict_record).otherwise(fast_record)
    parsed_df = with_pushdown_barrier(
        lines.filter(col("line_text") != "").withColumn("record", record), "record"
    )
    return parsed_df.select(
        *lines.columns,
        "record.*",
        when(col("record").isNull(), MALFORMED_LINE).alias("problem"),
    )


def _needs_strict_parsing(table: Table) -> Column:
    """Check whether a line may contain a Unicode-escaped key, an oversized number, or an unexpected token."""
    expected_patterns = {
        TEXT: '"',
        ID: r"-?\d{1,18}\s*[,}]",
        MONEY: r'"|-?[\d.]{1,15}\s*[,}]',
    }
    unexpected_pattern = "|".join(
        rf'{f.name}"\s*+:\s*+(?!null|{expected_patterns.get(f.dataType, expected_patterns[TEXT])})'
        for f in table.schema
    )
    line = col("line_text")
    return (
        line.contains("\\u")
        | (octet_length(line) > MAX_NUMBER_LENGTH)
        | line.rlike(f'"(?:{unexpected_pattern})')
    )


def _parse_single_object(
    line: Column, schema: StructType, convert: Callable[[Column], Column]
) -> Column:
    """Parse the line and apply ``convert`` to its fields. Return null unless it is exactly one JSON object.

    The line is parsed as the first element of an array whose second element is a sentinel holding the
    line's hash. Trailing text either makes the array invalid or displaces the sentinel.
    """
    sentinel = F.hex(xxhash64("line_text"))
    wrapped_json = concat(
        lit('{"pair":['), line, lit(',{"_end":"'), sentinel, lit('"}]}')
    )
    pair_type = ArrayType(StructType([*schema, *struct_of(_end=TEXT)]))
    envelope = from_json(
        wrapped_json, struct_of(pair=pair_type, corrupt=TEXT), STANDARD_JSON
    )

    def extract_record(parsed: Column) -> Column:
        record = get(parsed["pair"], 0)
        trailer = get(parsed["pair"], 1)
        return when(
            parsed["corrupt"].isNull()
            & record.isNotNull()
            & (trailer["_end"] == sentinel),
            convert(record),
        )

    # Transforming a single-element array lets the lambda reuse the result without parsing the line again.
    return get(transform(array(envelope), extract_record), 0)


def _parse_tokens(tokens: Column, table: Table) -> Column:
    """Convert a struct of type-tagged tokens to the feed's types, or return null on any type mismatch."""
    values = {
        field.name: _parse_token(tokens[field.name], field.dataType)
        for field in table.schema
    }
    has_valid_types = all_of(
        tokens[name].isNull() | value.isNotNull() for name, value in values.items()
    )
    return when(
        has_valid_types, struct(*(value.alias(name) for name, value in values.items()))
    )


def _parse_token(token: Column, column_type: DataType) -> Column:
    """Return the value of a type-tagged token, or null if it is incompatible with the column type."""
    if column_type == ID:
        return when(token.rlike(r"^-?\d+$"), token.try_cast(ID))
    text = when(token.startswith(":"), substr(token, lit(2)))
    return text.when(token.rlike(r"^-?\d"), token) if column_type == MONEY else text
