"""Restore source CSV files from the archive, which stores them as a table of numbered lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from ledgerloom.sources.csv_files import PARTS_SUFFIX

LINES_PER_PART = 250_000

_BOM = "\N{BYTE ORDER MARK}"


def restore_files(
    archive: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write each archived file as `file_name=NAME.parts/part=N/` under `output_dir`, which must not exist yet.

    Large files are split into parts so that no single task writes a whole file. Each part starts with the
    file's header line and is a standalone CSV file, valid if and only if the whole file is.
    """
    lines = archive.select(
        concat("file_name", lit(PARTS_SUFFIX)).alias("file_name"),
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        posexplode(split("line_text", r"[\r\n]")).alias("piece", "line"),
    ).filter(col("line") != "")

    first_lines = lines.groupBy("file_name", "part").agg(
        F.min(struct("line_no", "piece", "line")).alias("head")
    )
    # Readers strip one leading BOM, so double a BOM-only header to keep it from being skipped as an empty line.
    is_bom_only = col("first.line") == _BOM
    header = when(is_bom_only, _BOM * 2).otherwise(col("first.line"))
    part_headers = (
        first_lines.withColumn(
            "first", F.min("head").over(Window.partitionBy("file_name"))
        )
        .filter((col("head") != col("first")) | is_bom_only)
        .select(
            "file_name",
            "part",
            "first.line_no",
            lit(-1).alias("piece"),
            header.alias("line"),
        )
    )
    (
        lines.unionByName(part_headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no", "piece")
        .select("file_name", "part", "line")
        .write.partitionBy("file_name", "part")
        .text(output_dir)
    )
