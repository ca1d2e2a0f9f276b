"""Strict reader for CSV feeds with a header row.

Spark's CSV source either fails the whole job or parses permissively: it accepts stray quotes, misses
short rows after column pruning, and cannot report which file has the wrong header. This reader turns
every line into a record, and invalid records have a ``problem`` instead of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_csv,
    lit,
    min_by,
    regexp_count,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.text import MISSING_MARKERS, is_full_match, missing_to_null
from orderloom.operators.frames import any_of, observe_count, with_pushdown_barrier
from orderloom.operators.joins import lookup
from orderloom.operators.running import sum_before, with_running_aggregates
from orderloom.schema import FLAG, ID, INT, POSITION, Table
from orderloom.sources.lines import (
    MALFORMED_LINE,
    DEFAULT_LAYOUT,
    WRONG_HEADER,
    FileLayout,
    Paths,
    read_lines,
)
from orderloom.sources.scratch import materialize, materialize_summary

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop from quoted fields.
DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Required formats for typed fields. A plain cast would also accept "+1", " 1" and "yes".
TYPE_PATTERNS = {ID: r"-?\d+", INT: r"-?\d+", FLAG: "(?i)true|false"}


def read_csv(
    spark: SparkSession,
    paths: Paths,
    table: Table,
    layout: FileLayout = DEFAULT_LAYOUT,
    markers: Sequence[str] = MISSING_MARKERS,
    with_wrong_headers: bool = False,
) -> DataFrame:
    """Read a table's CSV files and parse them with :func:`parse_csv`."""
    lines = read_lines(spark, paths, layout)
    if layout.quoted_line_breaks:
        lines = merge_multiline_records(lines)
    return parse_csv(lines, table, markers, with_wrong_headers)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record that has line breaks in quoted fields, separated by LF.

    A line with an odd number of quotes starts or ends a multiline record, so a running count of those
    lines assigns each line to its record. Unlike Spark's ``multiLine`` option, this keeps files splittable.
    """
    lines = materialize(lines, "lines")
    quote_parity = regexp_count("line_text", lit('"')).bitwiseAND(1)
    counted_df = with_running_aggregates(
        lines, ["file"], [POSITION], odd_before=sum_before(quote_parity)
    ).fillna({"odd_before": 0})
    is_multiline = (quote_parity == 1) | (col("odd_before").bitwiseAND(1) == 1)
    source_columns = [
        name for name in lines.columns if name not in (POSITION, "line_text")
    ]
    sorted_lines = sort_array(collect_list(struct(POSITION, "line_text")))["line_text"]
    merged_df = (
        counted_df.filter(is_multiline)
        .groupBy(*source_columns, shiftright("odd_before", 1))
        .agg(
            F.min(POSITION).alias(POSITION),
            array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    return (
        counted_df.filter(~is_multiline)
        .select(*lines.columns)
        .unionByName(merged_df.select(*lines.columns))
    )


def parse_csv(
    lines: DataFrame,
    table: Table,
    markers: Sequence[str] = MISSING_MARKERS,
    with_wrong_headers: bool = False,
) -> DataFrame:
    """Parse each non-empty, non-header line, adding the table's feed columns and ``problem``.

    ``lines`` must have ``file``, ``src_pos`` and ``line_text``. ``problem`` is ``wrong header`` for every
    row of a file whose first non-empty line is not the table's column list, and ``broken line`` for
    invalid quoting, a wrong field count, or an invalid integer or boolean value.
    ``with_wrong_headers`` also keeps the invalid header line, so it is reported even if no rows follow it.
    """
    lines = lines.filter(col("line_text") != "")
    split_df = _split(_drop_headers(lines, table, with_wrong_headers), table)

    column_count, values = col("width"), []
    is_valid = col("quoted").isNotNull() | (array_size("plain") == column_count)
    for index, field in enumerate(table.feed_schema):
        text = missing_to_null(
            f"coalesce(get(plain, {index}), quoted.{field.name})", markers
        )
        value = text.try_cast(field.dataType)
        if field.dataType in TYPE_PATTERNS:
            is_valid &= text.isNull() | (
                is_full_match(text, TYPE_PATTERNS[field.dataType]) & value.isNotNull()
            )
        if field.name in table.defaults:
            value = when(column_count > index, value).otherwise(
                expr(table.defaults[field.name])
            )
        values.append(value.alias(field.name))

    parsed_df = with_pushdown_barrier(
        split_df.withColumn("record", when(is_valid, struct(*values))), "record"
    )
    problem = when(column_count.isNull(), WRONG_HEADER).when(
        col("record").isNull(), MALFORMED_LINE
    )
    return parsed_df.select(*lines.columns, "record.*", problem.alias("problem"))


def _split(lines: DataFrame, table: Table) -> DataFrame:
    """Split each line into fields: the ``plain`` array if it has no quotes (fast path), otherwise ``quoted``.

    ``quoted`` is a struct, and is null unless the quoting is valid and the field count matches the header.
    """
    line = col("line_text")
    column_count = col("width")
    is_well_formed = any_of(
        (column_count == n)
        & is_full_match(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{n - 1}}}")
        for n in _allowed_column_counts(table)
    )
    string_schema = ", ".join(f"{name} string" for name in table.columns)
    fields = {
        "plain": when(~line.contains('"'), split(line, ",")),
        "quoted": when(
            line.contains('"') & is_well_formed, from_csv(line, string_schema, DIALECT)
        ),
    }
    return with_pushdown_barrier(lines.withColumns(fields), *fields)


def _allowed_column_counts(table: Table) -> list[int]:
    """Return the valid column counts for a header. Trailing columns with defaults may be omitted."""
    column_counts = [len(table.columns)]
    while table.columns[column_counts[-1] - 1] in table.defaults:
        column_counts.append(column_counts[-1] - 1)
    return column_counts


def _drop_headers(
    lines: DataFrame, table: Table, with_wrong_headers: bool
) -> DataFrame:
    """Drop each file's header and add its column count as ``width``, which is null for an invalid header.

    Positions are not comparable across scans, so the header is matched by content. Only files that
    may repeat the header line are rescanned, to restore every occurrence except the first.
    """
    headers, get_repeat_file_count = observe_count(
        _parse_headers(lines, table), col("may_repeat")
    )
    headers = materialize_summary(headers, "headers")
    matches_header = xxhash64("line_text") == col("header_hash")
    data_lines = lookup(lines, headers, "file").filter(~matches_header)
    if not get_repeat_file_count():
        return data_lines.select(*lines.columns, "width")
    header_lines = lookup(lines, headers.filter("may_repeat"), "file").filter(
        matches_header
    )
    ranked_headers = header_lines.withColumn(
        "copy", row_number().over(Window.partitionBy("file").orderBy(POSITION))
    )
    retained_headers = ranked_headers.filter(
        (col("copy") > 1) | (col("width").isNull() & with_wrong_headers)
    )
    return data_lines.unionByName(retained_headers.drop("copy")).select(
        *lines.columns, "width"
    )


def _parse_headers(lines: DataFrame, table: Table) -> DataFrame:
    """Return each file's header hash, its column count, and whether the header line may be repeated."""
    line = col("line_text")
    valid_headers = {
        n: ",".join(table.columns[:n]) for n in _allowed_column_counts(table)
    }
    column_count = coalesce(
        *(when(line == header, n) for n, header in valid_headers.items())
    )
    candidates = lines.select(
        "file",
        POSITION,
        xxhash64(line).alias("header_hash"),
        column_count.alias("width"),
    )
    summary_df = candidates.groupBy("file").agg(
        min_by(struct("header_hash", "width"), POSITION).alias("first"),
        count_if(
            col("header_hash").isin(
                *(xxhash64(lit(text)) for text in valid_headers.values())
            )
        ).alias("copies"),
    )
    may_repeat = col("first.width").isNull() | (col("copies") > 1)
    return summary_df.select("file", "first.*", may_repeat.alias("may_repeat"))
