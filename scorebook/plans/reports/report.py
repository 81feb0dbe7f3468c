"""The pipeline shared by all reports: extract, compute once, validate, then publish."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorebook.quality.checks import PASSED, check
from scorebook.quality.declarations import load_contract
from scorebook.session import run_concurrently
from scorebook.sinks.destinations import Destination, Folder
from scorebook.sources.database import fetching
from scorebook.sources.extracts import Extract
from scorebook.sources.tables import Source
from scorebook.workspace import make_unique_path, store

logger = logging.getLogger(__name__)


class Status(StrEnum):
    """Whether a report was published and, if not, why."""

    PUBLISHED = "published"
    SKIPPED = "skipped"
    EMPTY_SOURCE = "empty_source"
    WRONG_COLUMNS = "wrong_columns"
    NULL_VALUES = "null_values"
    WRONG_TYPES = "wrong_types"
    DUPLICATE_KEYS = "duplicate_keys"


_STATUS_BY_CHECK_RESULT = {
    PASSED: Status.PUBLISHED,
    "columns": Status.WRONG_COLUMNS,
    "nulls": Status.NULL_VALUES,
    "types": Status.WRONG_TYPES,
    "keys": Status.DUPLICATE_KEYS,
}


@dataclass(frozen=True)
class Outcome:
    """The result of a report run, with `rows` if it was computed and `path` if it was published."""

    report: str
    status: Status
    rows: DataFrame | None = None
    path: str | None = None

    @property
    def published(self) -> bool:
        return self.status is Status.PUBLISHED


@dataclass(frozen=True)
class Report:
    """A report definition. `name` also identifies its output file and table contract.

    `transform` receives one DataFrame per extract. `headings` maps column names to their published
    headers where the two differ. `order` lists the sort columns of the output file; reports that
    grow with the data are left unsorted.
    """

    name: str
    extracts: tuple[Extract, ...]
    transform: Callable[..., DataFrame]
    headings: Mapping[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()

    def compute(self, spark: SparkSession, source: Source) -> DataFrame:
        """Compute the report's rows without validating them."""
        inputs = run_concurrently(
            spark, lambda extract: extract.read(spark, source), self.extracts
        )
        return self.transform(*inputs)

    def with_headings(self, df: DataFrame) -> DataFrame:
        """Rename columns to the published headers declared in the contract."""
        return df.toDF(*(self.headings.get(name, name) for name in df.columns))

    def run(
        self,
        spark: SparkSession,
        source: Source,
        destination: Destination | str | None = None,
        declarations: str | Path | None = None,
    ) -> Outcome:
        """Compute the report once, validate it, and publish it if it passes.

        A validation failure is logged and nothing is published, so any existing file is preserved.
        An empty extract raises `EmptyExtractError` before the transform runs. A plain path as
        `destination` is treated as a `Folder`.
        """
        contract = load_contract(self.name, declarations)
        read_extract = partial(Extract.read_required, spark=spark, source=source)
        inputs = run_concurrently(spark, read_extract, self.extracts)
        with fetching(" and ".join(map(str, self.extracts))):
            result = store(self.transform(*inputs))

        output_df = self.with_headings(result.rows)
        check_result = check(output_df, contract)
        status = _STATUS_BY_CHECK_RESULT[check_result.check]
        if not check_result.passed:
            logger.error("Not published: %s", check_result)
            return Outcome(self.name, status, result.rows)

        if not isinstance(destination, Destination):
            destination = Folder(str(destination or make_unique_path(spark, "reports")))
        path = destination.write(output_df, self.name, self.order)
        logger.info("Published %s: %s", path, check_result)
        return Outcome(self.name, status, result.rows, path)
