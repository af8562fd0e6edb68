"""Read delivered CSV files with one record per line and a header listing the extract's columns.

Spark's CSV reader is unsuitable for a landing layer: it repairs malformed quoting, silently drops repeated
headers, and fails the whole job on a single bad header. Files are instead read as text lines, which keeps
large files splittable, and each line is validated before it is parsed with the declared schema.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    first,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)

from ledgerloom.functions.labels import first_matching_label
from ledgerloom.model import EXTRACT, EXTRACT_COLUMNS, EXTRACT_WIDTHS
from ledgerloom.operators.frames import literal_table, union_by_name
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.files import Folder
from ledgerloom.runtime.scratch import materialize

HEADER = ",".join(EXTRACT_COLUMNS)
# Suffix for a folder of part files. It ensures Spark reads the folder regardless of the original file name.
PARTS_SUFFIX = ".parts"

# Paths that Spark's readers ignore, and the subset that are only write markers (_SUCCESS and checksum files).
_HIDDEN_PATH = re.compile(r"(^|/)([.]|_[^/=]*(/|$))|[.]_COPYING_(/|$)")
_WRITE_MARKER = re.compile(r"(^|/)(_SUCCESS|[.][^/]*[.]crc)$")

# Treat only a doubled quote as an escape. By default the parser also interprets backslashes and NUL characters.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def _record_pattern(quantifiers: list[str]) -> str:
    """Build a regex for an RFC 4180 record of quoted or unquoted fields; `quantifiers` bounds each field's length."""
    fields = (
        f'(?:"(?:[^"]|""){quantifier}+"|[^",]{quantifier}+)'
        for quantifier in quantifiers
    )
    return rf"\A{','.join(fields)}\z"


_WITHIN_WIDTH_RECORD = _record_pattern(
    [f"{{0,{width}}}" for width in EXTRACT_WIDTHS.values()]
)
_WELL_FORMED_RECORD = _record_pattern(["*"] * len(EXTRACT_COLUMNS))


@dataclass(frozen=True)
class CsvDelivery:
    """A parsed delivery folder. Rows of `outcomes` with a null reason are valid records; the rest are rejections."""

    outcomes: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records, with file_name and the extract's columns."""
        return self.outcomes.filter(col("reason").isNull()).select(
            "file_name", *EXTRACT_COLUMNS
        )

    @property
    def rejections(self) -> DataFrame:
        """Rejections, with file_name, line and reason. The line is null when an entire file is rejected."""
        return self.outcomes.filter(col("reason").isNotNull()).select(
            "file_name", "line", "reason"
        )


def read_delivery(spark: SparkSession, folder: str) -> CsvDelivery:
    """Read every UTF-8 file under `folder`, leaving values untyped and untrimmed. Empty fields are null.

    Every non-empty line of an accepted file is its header, a record or a rejection. Files are scanned once here
    to validate headers, and again when `outcomes` is evaluated. Files that Spark treats as hidden are rejected.
    A large file may arrive in parts, each with the header, in a folder named `file_name=NAME.parts`.
    """
    lines_df = (
        spark.read.text(folder, recursiveFileLookup=True)
        .select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line"),
        )
        .filter(col("line") != "")
    )
    splits_df = materialize(_summarize_splits(lines_df), "splits")
    invalid_df = materialize(
        splits_df.filter(col("is_first") & ~col("has_header")).select("path"),
        "refused-files",
    )
    accepted_df = skew_safe_join(
        lines_df, invalid_df, ["path"], "left_anti", keys_like=splits_df, weight="lines"
    )

    extra_headers = array_repeat(
        lit(HEADER), (col("headers") - col("is_first").cast("int")).cast("int")
    )
    repeated_headers_df = splits_df.filter("has_header").select(
        "path", explode(extra_headers).alias("line")
    )
    parsed_df = union_by_name(
        [
            _parse_and_validate_lines(accepted_df.filter(col("line") != HEADER)),
            repeated_headers_df.withColumn("reason", lit("repeated_header")),
        ]
    )
    bad_header_df = invalid_df.select(
        _file_name(), lit("bad_header").alias("reason")
    ).distinct()
    hidden = [
        (name, "hidden_name")
        for name, _, _ in list_delivery_files(spark, folder)
        if _HIDDEN_PATH.search(name)
    ]
    hidden_df = literal_table(spark, hidden, "file_name string, reason string")
    return CsvDelivery(
        union_by_name(
            [parsed_df.select(_file_name(), "*").drop("path"), bad_header_df, hidden_df]
        )
    )


def list_delivery_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """List the path, size and modification time of each file in the folder, excluding write markers."""
    return [
        file
        for file in Folder(spark, folder).files()
        if not _WRITE_MARKER.search(file[0])
    ]


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Count lines and headers per split, flagging each file's first split and whether the file starts with the header.

    Spark has already stripped any byte-order mark.
    """
    is_header = col("line") == HEADER
    file_window = Window.partitionBy("path").orderBy("split_start")
    return (
        lines_df.withColumn("position", monotonically_increasing_id())
        .groupBy("path", "split_start")
        .agg(
            count("*").alias("lines"),
            count_if(is_header).alias("headers"),
            min_by(is_header, "position").alias("has_header"),
        )
        .withColumns(
            {
                "is_first": row_number().over(file_window) == 1,
                "has_header": first("has_header").over(file_window),
            }
        )
    )


def _parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into columns. Invalid lines keep their raw text and get a rejection reason."""
    line = col("line")
    is_valid = col("reason").isNull()
    reason = first_matching_label(
        {"value_too_long": line.rlike(_WELL_FORMED_RECORD)}, "malformed_record"
    )
    record = when(is_valid, from_csv(line, EXTRACT.schema.simpleString(), _CSV_OPTIONS))
    df = lines_df.withColumn(
        "reason", when(~line.rlike(_WITHIN_WIDTH_RECORD), reason)
    ).withColumn("record", record)
    values = (
        nullif(col("record")[name], lit("")).alias(name) for name in EXTRACT_COLUMNS
    )
    return df.select("path", *values, when(~is_valid, line).alias("line"), "reason")


def _file_name() -> Column:
    """Extract the file name from `path`. For a part file, return the name of the original delivered file."""
    path = _percent_decode(col("path"))
    parts_regex = f"/file_name=([^/]*){re.escape(PARTS_SUFFIX)}/"
    original_name = _percent_decode(regexp_extract(path, parts_regex, 1))
    return (
        when(path.rlike(parts_regex), original_name)
        .otherwise(substring_index(path, "/", -1))
        .alias("file_name")
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
