"""CSV output that round-trips losslessly, as a directory of part files or a single named file.

The dialect is RFC 4180 with LF line endings. Null is an empty field and an empty string is `""`.
Whitespace is preserved, and quotes within a field are escaped by doubling.
"""

import csv
import io
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.filesystem import FileSystem
from scorebook.functions.expressions import column_named
from scorebook.sinks.failures import writing_to

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would cause a NUL character next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep part files small.
MAX_ROWS_PER_PART = 1_000_000


def write_csv_folder(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> None:
    """Write part files in parallel, each with a header, overwriting any export at `path`."""
    write_options = {
        **_CSV_OPTIONS,
        "maxRecordsPerFile": MAX_ROWS_PER_PART,
        **(options or {}),
    }
    with writing_to(path):
        df.write.mode("overwrite").options(**write_options).csv(path)


def write_csv_file(
    df: DataFrame, output_dir: str, name: str, order: Sequence[str] = ()
) -> str:
    """Write one file `name` to `output_dir`, sorted by the `order` columns, and return its path.

    The file is staged in a sibling directory and then renamed over any existing file, so readers
    never see a partial file and a killed run leaves nothing behind in `output_dir`.

    Part files are written in parallel and concatenated by the filesystem. If concatenation is
    unsupported or sorting is required, a single task writes everything; use `write_csv_folder` for
    large outputs in those cases.
    """
    target_path = posixpath.join(output_dir, name)
    with writing_to(target_path):
        fs = FileSystem(df.sparkSession, output_dir)
        with fs.temporary_folder(
            get_staging_prefix(fs.absolute(output_dir))
        ) as staging:
            if order or not fs.can_concatenate(staging):
                staged_path = _write_in_one_task(df, order, fs, staging)
            else:
                staged_path = _write_in_parts(df, fs, staging)
            fs.move(staged_path, target_path)
    return target_path


def _write_in_one_task(
    df: DataFrame, order: Sequence[str], fs: FileSystem, staging: str
) -> str:
    output_df = df.coalesce(1)
    if order:
        output_df = output_df.sortWithinPartitions(*map(column_named, order))
    output_df.write.mode("append").options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        staging
    )
    (part_file,) = _list_part_files(fs, staging)
    return part_file


def _write_in_parts(df: DataFrame, fs: FileSystem, staging: str) -> str:
    df.write.mode("append").options(**_CSV_OPTIONS).csv(staging, header=False)
    header = io.StringIO()
    csv.writer(header, lineterminator=_CSV_OPTIONS["lineSep"]).writerow(df.columns)
    fs.write_text(f"{staging}/header", header.getvalue())
    fs.concatenate(
        [f"{staging}/header", *_list_part_files(fs, staging)], f"{staging}/whole"
    )
    return f"{staging}/whole"


def _list_part_files(fs: FileSystem, directory: str) -> list[str]:
    return [
        f"{directory}/{name}"
        for name in fs.names(directory)
        if name.startswith("part-")
    ]


def get_staging_prefix(output_dir: str) -> str:
    """Return the path prefix of the staging directories for `output_dir`."""
    return f"{output_dir}.staging-"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV written by this module, failing if a header or value doesn't match `schema`."""
    read_options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Spark parses an empty field as this sentinel and then converts it to null. It must never
        # occur in the data: with the default, empty strings would become null as well.
        "nullValue": uuid.uuid4().hex,
        **(options or {}),
    }
    return spark.read.schema(schema).options(**read_options).csv(path)


def read_csv_file(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one large file with `read_csv`, split across tasks unless it has multiline fields."""
    return read_csv(
        spark, path, schema, {"multiLine": str(_has_multiline_field(spark, path))}
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_csv_file`, but read all columns as strings, with names taken from the header."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=_has_multiline_field(spark, path)
    ).csv(path)


def _has_multiline_field(spark: SparkSession, path: str) -> bool:
    """Return whether any field contains a CR or an LF (detected by a line's odd quote count)."""
    lines_df = spark.read.text(path, lineSep=_CSV_OPTIONS["lineSep"])
    line = F.col("value")
    has_unbalanced_quotes = F.regexp_count(line, F.lit('"')) % 2 == 1
    return not lines_df.filter(has_unbalanced_quotes | line.contains("\r")).isEmpty()
