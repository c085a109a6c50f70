"""Read and write comma-delimited CSV files with a header and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from orderloom.functions.csv_fields import has_valid_quoting
from orderloom.operators.ordering import with_running_totals


def read_csv_records(
    spark: SparkSession, path: str, part_lines: int = 10_000
) -> DataFrame:
    """Read raw CSV records from ``path`` as ``file_id``, ``record_no`` and ``record_text``.

    ``file_id`` is the file's URI, so files are ordered by name. A line starts a record when the
    preceding lines contain an even number of quotes. Computing this as a running total lets a
    large file be split across tasks even when it has multiline fields.

    A correctly quoted record is returned as one row regardless of length. An unmatched quote can
    extend a record to the end of the file, so a record with malformed quoting may be split into
    chunks of up to ``part_lines`` lines.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("place_in_piece"),
        col("value").alias("text"),
        regexp_count("value", lit('"')).alias("quotes"),
    )
    lines = _with_file_running_totals(
        lines, quotes_so_far=col("quotes"), line_no=lit(1)
    )
    starts_record = (col("quotes_so_far") - col("quotes")) % 2 == 0
    ends_in_quotes = col("quotes_so_far") % 2 == 1
    lines = _with_file_running_totals(lines, record_no=starts_record.cast("int"))

    # Balance the quotes of multiline fields so each line can be validated independently.
    open_quote, close_quote = (
        when(in_quotes, '"') for in_quotes in (~starts_record, ends_in_quotes)
    )
    is_valid = has_valid_quoting(concat_ws("", open_quote, "text", close_quote))
    chunks = _concat_record_lines(
        lines.withColumn("is_sound", is_valid), floor(col("line_no") / part_lines)
    )
    record_window = Window.partitionBy("file_id", "record_no")
    is_malformed = ~bool_and("is_sound").over(record_window) | (
        F.sum("quotes").over(record_window) % 2 == 1
    )
    should_split = is_malformed & (count("*").over(record_window) > 2)
    chunks = chunks.withColumn("runaway_part", when(should_split, col("line_no")))
    records = _concat_record_lines(chunks, col("runaway_part"))
    record_text = regexp_replace("text", r"\r\z", "")
    return records.select("file_id", "record_no", record_text.alias("record_text"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory, keeping whitespace and distinguishing null from ``""``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _with_file_running_totals(lines: DataFrame, **amounts: Column) -> DataFrame:
    return with_running_totals(lines, ["file_id"], ["place_in_piece"], amounts)


def _concat_record_lines(lines: DataFrame, chunk_key: Column) -> DataFrame:
    """Concatenate lines in order, grouped by record and ``chunk_key``."""
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    return lines.groupBy("file_id", "record_no", chunk_key.alias("part")).agg(
        F.min("line_no").alias("line_no"),
        array_join(sorted_lines, "\n").alias("text"),
        F.sum("quotes").alias("quotes"),
        bool_and("is_sound").alias("is_sound"),
    )
