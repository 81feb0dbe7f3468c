"""Load delivered salary files against their table contract and upsert them into salaries."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import to_year_month
from scorebook.operators.changes import ChangeStateStore, ChangeSet
from scorebook.operators.grouping import union_by_name
from scorebook.quality.declarations import TableContract, load_contract
from scorebook.session import call_concurrently
from scorebook.sinks.parquet_tables import commit_tables
from scorebook.sinks.table_group import PartitionOverwrite, TableGroup
from scorebook.sources.csv_text import BAD_HEADER, is_valid_header, parse_lines
from scorebook.sources.extracts import Extract, build_full_extract
from scorebook.sources.tables import (
    NATURAL_KEYS,
    Source,
    conform_to_schema,
    get_declared_schema,
)
from scorebook.workspace import materialize, make_unique_path

SALARY_KEY = NATURAL_KEYS["salaries"]
STORED_COLUMNS = (*SALARY_KEY, "salary")
KEYED_SALARIES = Extract("keyed_salaries", "salaries", STORED_COLUMNS)

# Deduplication order: keep the most recently sent line, breaking ties by later file, then line.
DELIVERY_ORDER = ("sent_at", "file_id", "line_no")

NO_TEXT = "no_text"


def build_delivery_contract(declarations: str | Path | None = None) -> TableContract:
    """Load the contract defining the required columns, types and key of a delivered file."""
    return load_contract("SalaryDelivery", declarations)


def parse_delivered_files(files: DataFrame, contract: TableContract) -> DataFrame:
    """Parse each file's data lines into typed rows, setting `reason` on rejected lines."""
    return parse_lines(files, "csv_text", contract)


def accepted_lines(lines: DataFrame, contract: TableContract) -> DataFrame:
    """Return the file ID, line number and typed values of each accepted line."""
    fields = [name.lower() for name in contract.columns]
    return lines.filter(F.isnull("reason")).select("file_id", "line_no", *fields)


def select_rejected_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the file, line number, raw `text` and `reason` of each rejected line."""
    rejected = lines.filter(F.isnotnull("reason")).withColumnRenamed("line", "text")
    return rejected.select(
        "file_id", "file_name", "line_no", "text", "reason", *extra_columns
    )


def stage_delivered_files(
    spark: SparkSession, source: Source, contract: TableContract
) -> DataFrame:
    """Parse the delivered files once and materialize their lines.

    Only rejected lines retain their raw text. A rejected file becomes a single row with a null
    line number.
    """
    has_valid_header = is_valid_header("csv_text", contract)
    file_error = F.when(F.isnull("line"), NO_TEXT).otherwise(BAD_HEADER)
    rejected_text = F.when(F.isnotnull("reason"), F.col("line"))
    with build_full_extract("salary_files").reading(spark, source) as files:
        lines = parse_delivered_files(
            files.filter(has_valid_header), contract
        ).withColumn("line", rejected_text)
        invalid_files = files.filter(~has_valid_header).withColumnRenamed(
            "csv_text", "line"
        )
        return materialize(
            union_by_name(lines, invalid_files.withColumn("reason", file_error))
        )


def salary_files_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    declarations: str | Path | None = None,
) -> DataFrame:
    """Load delivered salary files into a typed table and quarantine invalid records.

    Writes and returns the `accepted` table. The `quarantine` table gets the raw text and reason
    for each rejected line, and for each rejected file as a single row with a null line number.
    """
    output_dir = output_dir or make_unique_path(spark, "salary-load")
    contract = build_delivery_contract(declarations)
    lines = stage_delivered_files(spark, source, contract)
    accepted = accepted_lines(lines, contract)
    quarantine = select_rejected_lines(lines)
    return commit_tables(spark, output_dir, accepted=accepted, quarantine=quarantine)[
        "accepted"
    ]


def get_latest_delivered_salaries(files: DataFrame) -> ChangeSet:
    """Return the latest accepted line for each salary key in `files`."""
    return _get_latest_accepted_lines(
        parse_delivered_files(files, build_delivery_contract())
    )


def _get_latest_accepted_lines(lines: DataFrame) -> ChangeSet:
    accepted = lines.filter(F.isnull("reason")).select(*STORED_COLUMNS, *DELIVERY_ORDER)
    return ChangeSet(accepted, SALARY_KEY, DELIVERY_ORDER)


def upsert_salaries(salaries: DataFrame, changes: ChangeSet) -> DataFrame:
    """Upsert the output of `get_latest_delivered_salaries` into `salaries`, setting `origin`.

    A change replaces all existing rows for its key ('updated') or adds a new key ('inserted'). All
    other rows, including duplicates and nulls, are unchanged and keep their `origin`.
    """
    existing = salaries.select(*STORED_COLUMNS, "origin")
    existing_keys = changes.candidates(existing).select(
        *SALARY_KEY, F.lit(True).alias("was_stored")
    )
    origin = F.when(F.count("was_stored") > 0, "updated").otherwise("inserted")
    upserted = (
        union_by_name(changes.rows, existing_keys)
        .groupBy(*SALARY_KEY)
        .agg(F.max("salary").alias("salary"), origin.alias("origin"))
        .filter(F.isnotnull("salary"))
    )
    return changes.untouched(existing, other_seasons=False).unionByName(upserted)


def salary_files_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered salary lines into the stored salaries, keeping the latest delivery per key.

    The `salaries` table is initialized from the source with origin 'kept'. `winning_lines` tracks
    the latest delivery per key, so files can be merged in any order. `refused` records each
    rejected file and line once. All three tables are committed atomically, and only partitions
    with new data are overwritten.
    """
    season = F.col("yearid")
    month = to_year_month("sent_at")
    base_dir = output_dir or make_unique_path(spark, "salary-upsert")
    tables = TableGroup(
        spark, base_dir, salaries=season, winning_lines=season, refused=month
    )
    state_store = ChangeStateStore(tables, "winning_lines")
    lines, _ = call_concurrently(
        spark,
        lambda: stage_delivered_files(spark, source, build_delivery_contract()),
        lambda: _copy_source_once(spark, source, tables),
    )
    changes = state_store.news(_get_latest_accepted_lines(lines))
    merged = upsert_salaries(tables.read("salaries", changes.seasons), changes)
    rejected, months = tables.with_stored(
        "refused", select_rejected_lines(lines, "sent_at")
    )
    tables.commit(
        {
            "salaries": PartitionOverwrite(merged, changes.seasons),
            "winning_lines": state_store.updated(changes),
            "refused": PartitionOverwrite(
                rejected.dropDuplicates(["file_id", "line_no"]), months
            ),
        }
    )
    return tables.read("salaries")


def _copy_source_once(spark: SparkSession, source: Source, tables: TableGroup) -> None:
    if not tables.has("salaries"):
        with KEYED_SALARIES.reading(spark, source) as salaries:
            conformed = conform_to_schema(
                salaries, get_declared_schema("salaries", STORED_COLUMNS)
            )
            tables.fill_once("salaries", conformed.withColumn("origin", F.lit("kept")))
