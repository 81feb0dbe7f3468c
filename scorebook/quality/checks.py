"""The four data quality checks run before a write: column names, nulls, types and unique keys."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.errors import CheckFailedError
from scorebook.functions.expressions import sum_columns, column_named
from scorebook.operators.grouping import union_with_label
from scorebook.quality.declarations import TableContract

# The checks, in the order in which their failures are reported.
CHECKS = ("columns", "nulls", "types", "keys")
PASSED = "passed"


@dataclass(frozen=True)
class ValidationResult:
    """A table's first failed check (or `PASSED`) and the offending columns."""

    table: str
    check: str
    violations: int
    columns: Sequence[str]
    row_count: int

    @property
    def passed(self) -> bool:
        return self.check == PASSED

    def __str__(self) -> str:
        if self.passed:
            return f"{self.table} passed all checks with {self.row_count} rows"
        return (
            f"{self.table} failed the {self.check} check: {self.violations} violation(s) "
            f"in {', '.join(self.columns)}"
        )


def check(df: DataFrame, contract: TableContract) -> ValidationResult:
    """Validate `df` against `contract` in a single pass."""
    (row,) = find_first_failure(df, contract).collect()
    return ValidationResult(
        contract.name, row.verdict, row.violations, row.columns, row.row_count
    )


def enforce_contract(df: DataFrame, contract: TableContract) -> None:
    """Raise `CheckFailedError` unless `df` passes all checks."""
    result = check(df, contract)
    if not result.passed:
        raise CheckFailedError(str(result))


def count_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return one row per check: `row_count`, `check_name`, `violations` and offending `columns`.

    Depending on the check, `violations` counts missing or extra columns, null values, columns with
    a type mismatch, or duplicate rows beyond the first for each key.
    """
    return _run_checks(df, contract, contract.key).select(
        "row_count", F.inline("results")
    )


def find_first_failure(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return one row with `verdict`, `violations`, the offending `columns` and `row_count`.

    `verdict` is the first check that `df` fails, or `PASSED`.
    """
    # Only the key check shuffles. It is reported last, so skip it if the schema is already invalid.
    schema_matches = not (
        _find_column_mismatches(df, contract) or _find_type_mismatches(df, contract)
    )
    failures = F.filter("results", lambda result: result["violations"] > 0)
    return (
        _run_checks(df, contract, contract.key if schema_matches else ())
        .select("row_count", F.get(failures, 0).alias("failure"))
        .select(
            F.coalesce("failure.check_name", F.lit(PASSED)).alias("verdict"),
            F.zeroifnull("failure.violations").alias("violations"),
            F.coalesce("failure.columns", F.array()).alias("columns"),
            "row_count",
        )
    )


def validate_tables(
    tables: Mapping[str, DataFrame], contract: TableContract
) -> DataFrame:
    """Run `find_first_failure` on each table and union the results, labeled by `table_name`."""
    result_dfs = {name: find_first_failure(df, contract) for name, df in tables.items()}
    return union_with_label("table_name", result_dfs)


def find_invalid_keys(df: DataFrame, contract: TableContract) -> DataFrame:
    """Return the keys whose rows fail the null or key check. `df` must have the contract's columns.

    `row_key` is the key's values joined by '|', `row_count` is the number of rows with that key,
    and `null_columns` lists the columns that are null in any of those rows.
    """
    key_cols = [column_named(name) for name in contract.key]
    row_key = F.concat_ws(
        "|", *(F.coalesce(c.cast("string"), F.lit("(null)")) for c in key_cols)
    )
    null_cols = (
        F.when(F.bool_or(column_named(name).isNull()), name) for name in df.columns
    )
    return (
        df.groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.concat_ws(", ", *null_cols).alias("null_columns"),
        )
        .filter("row_count > 1 OR null_columns != ''")
        .select(row_key.alias("row_key"), "row_count", "null_columns")
    )


def _find_column_mismatches(df: DataFrame, contract: TableContract) -> list[str]:
    actual = Counter(df.columns)
    expected = Counter(contract.columns.keys())
    return [*(expected - actual).elements(), *(actual - expected).elements()]


def _find_type_mismatches(df: DataFrame, contract: TableContract) -> list[str]:
    return [
        name for name, dtype in df.dtypes if contract.columns.get(name, dtype) != dtype
    ]


def _run_checks(
    df: DataFrame, contract: TableContract, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row with `row_count` and the `results` of all checks, in order."""
    # Alias columns by position, since an invalid table may have duplicate column names.
    names = {f"c{index}": name for index, name in enumerate(df.columns)}
    key_counts_df = (
        df.toDF(*names)
        .groupBy(*(alias for alias, name in names.items() if name in key_cols))
        .agg(
            F.count("*").alias("copies"),
            *(F.count(c).alias(f"filled_{c}") for c in names),
        )
    )
    row_count = F.zeroifnull(F.sum("copies"))
    null_counts = {
        alias: row_count - F.zeroifnull(F.sum(f"filled_{alias}")) for alias in names
    }
    column_mismatches = _find_column_mismatches(df, contract)
    type_mismatches = _find_type_mismatches(df, contract)
    violations_by_check = {
        "columns": (F.lit(len(column_mismatches)), column_mismatches),
        "nulls": (
            sum_columns(null_counts.values()),
            [F.when(null_counts[c] > 0, names[c]) for c in names],
        ),
        "types": (F.lit(len(type_mismatches)), type_mismatches),
        "keys": (F.greatest(row_count - F.count("*"), F.lit(0)), key_cols),
    }
    results = F.array(
        *(_build_check_result(name, *violations_by_check[name]) for name in CHECKS)
    )
    return key_counts_df.agg(row_count.alias("row_count"), results.alias("results"))


def _build_check_result(
    name: str, violations: Column, columns: Sequence[Column | str]
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        violations.cast("bigint").alias("violations"),
        F.array_compact(F.array(*map(F.lit, columns)).cast("array<string>")).alias(
            "columns"
        ),
    )
