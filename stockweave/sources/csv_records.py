"""Split CSV files into records, each with its ``file_path``, ``file_name`` and unparsed ``record_text``.

The same rules apply to every file. Lines end at LF, CRLF or CR. Blank lines are skipped, and the
first non-blank line is the header. A field that starts with a quote may span multiple lines,
provided that the closing quote is followed by a comma or the end of a line. Otherwise the quote is
treated as unmatched, and each line is a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stockweave.functions.csv_text import (
    can_continue_quotes,
    ends_inside_quotes,
    is_blank,
)
from stockweave.functions.numeric import flag, zero_if_null, exclusive_running_sum
from stockweave.operators.joins import broadcast_if_small, lookup
from stockweave.operators.running import (
    RunningAggregate,
    last_before,
    sum_before,
    with_running_aggregates,
)
from stockweave.sources.scratch import reliable_checkpoint

# A quote that stays open for more lines than this is treated as unmatched.
MAX_RECORD_LINES = 100_000

_SINGLE_LINE_QUOTED_PATTERN = r'"[^"\r\n]*+(?:""[^"\r\n]*+)*+"'
_MULTILINE_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"(?![^,\r\n])'
_FIELD_PATTERN = (
    rf'(?>{_SINGLE_LINE_QUOTED_PATTERN}|{_MULTILINE_QUOTED_PATTERN}|(?!"))[^,\r\n]*+'
)
_RECORD_PATTERN = (
    rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?![^\r\n])|[^\r\n]++"
)

_FILE_COLUMNS = ["file_path", "file_name"]
_FILE_METADATA = [f"_metadata.{name}" for name in _FILE_COLUMNS]


def single_line_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files in which no line ends inside quotes; these can be split across any number of tasks."""
    # Lines never contain CR or LF, so with those as separator and quote the reader only drops the header.
    records = spark.read.csv(
        paths, "record_text string", header=True, sep="\r", quote="\n"
    )
    return records.select(*_FILE_METADATA, "record_text")


def small_file_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files that each fit in a single task's memory."""
    body = regexp_replace("value", r"\A\uFEFF?+[\x00-\x20]*+[^\r\n]*+", "")
    files = spark.read.text(paths, wholetext=True)
    text = col("text")
    records = files.select(
        *_FILE_METADATA,
        explode(regexp_extract_all(body, lit(_RECORD_PATTERN), 0)).alias("text"),
    )
    exceeds_max_lines = (octet_length(text) > MAX_RECORD_LINES) & (
        size(_split_lines(text)) > MAX_RECORD_LINES
    )
    records = records.withColumn(
        "line",
        explode(when(exceeds_max_lines, _split_lines(text)).otherwise(array(text))),
    )
    return records.filter(~is_blank(col("line"))).select(
        *_FILE_COLUMNS, _strip_line_ending("line").alias("record_text")
    )


def large_file_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files of any size in parallel, offsetting each split's line numbers by the lines that precede it."""
    chunks = spark.read.text(paths, lineSep="\n").select(
        *_FILE_METADATA, "_metadata.file_block_start", "value"
    )
    lines = chunks.withColumn(
        "line", explode(_split_lines(concat("value", lit("\n"))))
    ).drop("value")
    lines = reliable_checkpoint(
        lines.withColumn("place", monotonically_increasing_id())
    )

    file_window = Window.partitionBy("file_path")
    line_offset = exclusive_running_sum(
        col("n_lines"), file_window.orderBy("file_block_start")
    ) - col("first")
    splits = (
        lines.groupBy("file_path", "file_block_start")
        .agg(
            count("*").alias("n_lines"),
            F.min("place").alias("first"),
            F.min(when(~is_blank(col("line")), col("place"))).alias("first_filled"),
        )
        .withColumn("shift", line_offset)
        .withColumn(
            "header", F.min(col("first_filled") + col("shift")).over(file_window)
        )
    )
    numbered_lines = lookup(
        lines,
        broadcast_if_small(reliable_checkpoint(splits)),
        ["file_path", "file_block_start"],
    )
    numbered_lines = numbered_lines.withColumn(
        "number", col("place") + col("shift")
    ).filter("number > header")
    return _reassemble_records(numbered_lines.select(*_FILE_COLUMNS, "number", "line"))


def _split_lines(text: Column) -> Column:
    """Split ``text`` into an array of lines, keeping the line endings."""
    return regexp_extract_all(text, lit(r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++"), 0)


def _strip_line_ending(line: Column | str) -> Column:
    return rtrim(line, lit("\r\n"))


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble records from numbered lines. Only the lines of multiline records are aggregated."""
    lines = lookup(
        lines,
        broadcast_if_small(reliable_checkpoint(_find_multiline_record_lines(lines))),
        ["file_path", "number"],
    )
    sorted_lines = sort_array(collect_list(struct("number", "line")))["line"]
    multiline_df = (
        lines.dropna(subset="record")
        .groupBy(*_FILE_COLUMNS, "record")
        .agg(array_join(sorted_lines, "").alias("line"))
    )
    single_line_df = lines.filter(col("record").isNull() & ~is_blank(col("line")))
    return (
        single_line_df.select(*_FILE_COLUMNS, "line")
        .union(multiline_df.drop("record"))
        .select(*_FILE_COLUMNS, _strip_line_ending("line").alias("record_text"))
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the ``number`` of each line in a multiline record, with the record's first line number as ``record``.

    Each line either sets the in-quotes state to a fixed value, leaves it unchanged, or toggles it.
    The state at any line therefore follows from the last line that set it and the number of toggles since.
    """

    def with_file_running_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df, ["file_path"], [asc("number")], split=True, **aggregates
        )

    line = _strip_line_ending("line")
    line_number = col("number")
    record_start = col("record")
    opens_quote = col("opens")
    can_continue = col("continues")
    n_toggles = col("flips")
    stays_open = when(can_continue, col("stays_open")).otherwise(opens_quote)
    quoted_lines = lines.filter(col("line").contains('"')).select(
        "file_path",
        line_number,
        ends_inside_quotes(line).alias("opens"),
        can_continue_quotes(line).alias("continues"),
        ends_inside_quotes(concat(lit('"'), line)).alias("stays_open"),
    )
    quoted_lines = with_file_running_aggregates(
        quoted_lines, flips=sum_before(flag(opens_quote & ~stays_open))
    )
    quoted_lines = with_file_running_aggregates(
        quoted_lines,
        fixed=last_before(
            when(opens_quote == stays_open, flag(opens_quote) + n_toggles)
        ),
    )
    is_continuation = can_continue & ((zero_if_null("fixed") + n_toggles) % 2 == 1)
    quoted_lines = with_file_running_aggregates(
        quoted_lines,
        record=last_before(when(opens_quote & ~is_continuation, line_number)),
    )
    last_lines = quoted_lines.filter(
        is_continuation & ~stays_open & (line_number - record_start < MAX_RECORD_LINES)
    )
    return last_lines.select(
        "file_path",
        record_start,
        explode(sequence(record_start, line_number)).alias("number"),
    )
