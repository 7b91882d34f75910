"""Line-level parsing and validation of delivered CSV files.

Spark's CSV reader applies one column order to all files in a scan and coerces malformed records.
Column order varies between deliveries, and a malformed line must be rejected rather than coerced.
Files are therefore read as text and each line is parsed against its own file's header, using only
built-in expressions and a single scan regardless of the number of layouts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.parsing import missing_to_null
from wattloom.operators.joins import join_lookup
from wattloom.schemas import MissingColumnsError
from wattloom.sources import landing, storage
from wattloom.sources.feeds import PARSERS, Feed

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas (RFC 4180).
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_BYTE_ORDER_MARK = r"\A\ufeff"
_REPEATED_HEADER_REASON = "repeats the header"


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a set of files from one feed.

    Attributes:
        lines: the parsed lines that `accepted` and `rejected` derive from. Cache this when using both.
        accepted: `file_id` and the feed's typed columns.
        rejected: `file_id`, `line` and `reason`. A file-level rejection is a single row with `whole_file` set.
    """

    lines: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def _split_csv_line(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed.

    Most lines contain no quotes, so a plain split serves as the fast path.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def with_header_layout(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse each file's `header` and add columns describing its layout.

    Adds `width` (field count), `places` (indexes of the feed's columns) and `file_fault` (header error, if any).
    """
    names = F.col("names")
    required = F.lit(feed.headers)
    missing_or_duplicated = F.filter(
        required,
        lambda header: F.size(F.filter(names, lambda name: name == header)) != 1,
    )
    header_error = (
        F.when(F.isnull("header"), "no header")
        .when(names.isNull(), "broken quoting in the header")
        .when(
            F.size(missing_or_duplicated) > 0,
            F.concat(
                F.lit("absent or repeated columns: "),
                F.array_join(missing_or_duplicated, ", "),
            ),
        )
    )
    return files.withColumn(
        "names", F.transform(_split_csv_line(F.col("header")), _unquote)
    ).select(
        *files.columns,
        F.size(names).alias("width"),
        F.transform(
            required, lambda header: F.array_position(names, header).cast("int") - 1
        ).alias("places"),
        header_error.alias("file_fault"),
    )


def _parse_and_validate(
    lines: DataFrame, feed: Feed, keys: Sequence[str] = ()
) -> ValidationResult:
    """Parse lines into typed columns and validate them. Each line must carry its file's header layout."""

    def nullify_missing(text: Column, index: Column) -> Column:
        return F.when(index < feed.n_verbatim, missing_to_null(text, [""])).otherwise(
            missing_to_null(text)
        )

    raw_values = F.transform("places", lambda index: _unquote(F.get("fields", index)))
    text_by_field = {
        field: F.get("texts", index) for index, field in enumerate(feed.fields)
    }
    typed_df = (
        lines.withColumn("fields", _split_csv_line(F.col("line")))
        .withColumn("texts", F.transform(raw_values, nullify_missing))
        .withColumns(
            {
                field.name: PARSERS[field.sql_type](text)
                for field, text in text_by_field.items()
            }
        )
    )
    reason = F.coalesce(
        "file_fault",
        F.when(F.col("line") == F.col("header"), _REPEATED_HEADER_REASON),
        F.when(F.isnull("fields"), "broken quoting"),
        F.when(F.size("fields") != F.col("width"), "wrong number of fields"),
        *(
            F.when(
                F.isnotnull(text) & F.isnull(field.name),
                f"unreadable value in column {field.header}",
            )
            for field, text in text_by_field.items()
        ),
        *(F.when(F.isnull(key), f"no {key}") for key in keys),
    )
    columns = ["file_id", *(field.name for field in feed.fields)]
    parsed_df = typed_df.withColumn("reason", reason).select(
        *columns,
        F.isnotnull("file_fault").alias("whole_file"),
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        "reason",
    )
    rejected_df = parsed_df.where(F.isnotnull("reason")).select(
        "file_id", "whole_file", "line", "reason"
    )
    return ValidationResult(
        parsed_df, parsed_df.where(F.isnull("reason")).select(columns), rejected_df
    )


def validate_texts(
    files: DataFrame, feed: Feed, keys: Sequence[str] = ()
) -> ValidationResult:
    """Validate files stored one per row, as `file_id` and `csv_text`.

    Each row includes its own header, so no shuffle is needed. A line is also rejected if any of the
    columns in `keys` is null.
    """
    lines = F.array_remove(
        F.split(F.regexp_replace("csv_text", _BYTE_ORDER_MARK, ""), r"\r?\n"), ""
    )
    files_with_header = files.select("file_id", lines.alias("lines")).withColumn(
        "header", F.get("lines", 0)
    )
    body = F.when(
        F.isnull("file_fault"), F.slice("lines", 2, F.size("lines"))
    ).otherwise(F.array("header"))
    return _parse_and_validate(
        with_header_layout(files_with_header, feed).withColumn("line", F.explode(body)),
        feed,
        keys,
    )


def validate_lines(
    lines: DataFrame, headers: DataFrame, feed: Feed, keys: Sequence[str] = ()
) -> ValidationResult:
    """Validate files of any size, given the output of `landing.TextFiles.lines` and `landing.with_headers`.

    Only the files in `headers` are validated. A task cannot tell whether it has a file's first line, so
    every line that equals the header is rejected, and one such rejection per file is then removed.
    """
    files = with_header_layout(headers.select("file_id", "path", "header"), feed)
    result = _parse_and_validate(
        join_lookup(
            lines, files.where(F.isnull("file_fault")), "path", spread_by=["line"]
        ),
        feed,
        keys,
    )
    reason = F.coalesce("file_fault", F.lit(_REPEATED_HEADER_REASON))
    header_lines = files.select(
        "file_id", F.isnotnull("file_fault").alias("whole_file"), "header", reason
    )
    rejected_df = result.rejected.exceptAll(header_lines).union(
        header_lines.where("whole_file")
    )
    return ValidationResult(result.lines, result.accepted, rejected_df)


def validate_files(
    spark: SparkSession, paths: storage.Paths, feed: Feed, multi_line: bool = False
) -> ValidationResult:
    """Validate files, directories or globs in a single scan, without an ingestion ledger.

    An invalid header raises `MissingColumnsError`, since there is no ledger to record the rejected file.
    """
    files = landing.TextFiles.open(spark, paths, multi_line)
    headers = storage.materialize(
        landing.with_headers(files.filled()).dropna(subset="header"), "headers"
    )
    if (
        invalid_file := with_header_layout(headers, feed)
        .dropna(subset="file_fault")
        .first()
    ):
        raise MissingColumnsError(f"{invalid_file.path}: {invalid_file.file_fault}")
    return validate_lines(files.lines(), headers, feed)
