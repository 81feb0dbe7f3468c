"""Tests for table contracts and their column, null, type and key checks."""

import json

import pytest

from scorebook.errors import CheckFailedError, DeclarationError
from scorebook.quality.checks import (
    check,
    count_violations,
    enforce_contract,
    find_first_failure,
)
from scorebook.quality.declarations import TableContract, load_contract
from tests.support import assert_rows_equal, get_physical_plan

SCORES_CONTRACT = TableContract(
    "Scores", {"Team No.": "int", "Win/Loss": "double"}, ("Team No.",)
)
VALID_SCHEMA = "`Team No.` int, `Win/Loss` double"
WRONG_TYPE_SCHEMA = "`Team No.` int, `Win/Loss` int"

CASES = {
    "sound": (VALID_SCHEMA, [(1, 0.5), (2, 0.5)], ("passed", 0, [])),
    "empty": (VALID_SCHEMA, [], ("passed", 0, [])),
    "reordered": ("`Win/Loss` double, `Team No.` int", [(0.5, 1)], ("passed", 0, [])),
    "missing": ("`Win/Loss` double", [(0.5,)], ("columns", 1, ["Team No."])),
    "surplus": (
        f"{VALID_SCHEMA}, note string",
        [(1, 0.5, None)],
        ("columns", 1, ["note"]),
    ),
    "doubled": (
        f"{VALID_SCHEMA}, `Win/Loss` double",
        [(1, 0.5, 0.5)],
        ("columns", 1, ["Win/Loss"]),
    ),
    "other case": (
        "`Team No.` int, `win/loss` double",
        [(1, 0.5)],
        ("columns", 2, ["Win/Loss", "win/loss"]),
    ),
    "nulls": (
        VALID_SCHEMA,
        [(1, None), (1, None), (2, 0.5)],
        ("nulls", 2, ["Win/Loss"]),
    ),
    "nulls before types": (WRONG_TYPE_SCHEMA, [(None, 1)], ("nulls", 1, ["Team No."])),
    "types before keys": (WRONG_TYPE_SCHEMA, [(1, 1)] * 2, ("types", 1, ["Win/Loss"])),
    "keys": (
        VALID_SCHEMA,
        [(1, 0.1), (1, 0.2), (1, 0.2), (2, 0.1)],
        ("keys", 2, ["Team No."]),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_check_reports_first_failure(spark, case):
    schema, data, expected = CASES[case]
    result = check(spark.createDataFrame(data, schema), SCORES_CONTRACT)
    assert (result.check, result.violations, result.columns) == expected
    assert result.row_count == len(data)


def test_count_violations_runs_all_checks_and_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, None)], WRONG_TYPE_SCHEMA)
    counts_df = count_violations(df, SCORES_CONTRACT).select("check_name", "violations")
    assert_rows_equal(
        counts_df, [("columns", 0), ("nulls", 3), ("types", 1), ("keys", 1)]
    )


def test_schema_mismatch_skips_key_check_shuffle(spark):
    df = spark.range(100).selectExpr("id % 7 AS `Team No.`", "0.5D AS `Win/Loss`")
    assert "hashpartitioning" not in get_physical_plan(
        find_first_failure(df, SCORES_CONTRACT)
    )


def test_enforce_contract_error_names_table_check_and_columns(spark):
    enforce_contract(spark.createDataFrame([(1, 0.5)], VALID_SCHEMA), SCORES_CONTRACT)
    with pytest.raises(
        CheckFailedError, match="Scores failed the nulls check.*Win/Loss"
    ):
        enforce_contract(
            spark.createDataFrame([(1, None)], VALID_SCHEMA), SCORES_CONTRACT
        )


def test_contract_schema_is_non_nullable():
    schema = load_contract("SalaryDelivery").schema
    assert schema.simpleString() == (
        "struct<playerID:string,yearID:int,teamID:string,salary:double,contractNo:bigint>"
    )
    assert not any(field.nullable for field in schema)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (json.dumps({}), "'Scores' is not declared"),
        (
            json.dumps({"Scores": {"columns": {"day": "date"}, "key": ["day"]}}),
            "as 'date'",
        ),
        (
            json.dumps({"Scores": {"columns": {"team": "int"}, "key": ["year"]}}),
            "key of Scores",
        ),
        (json.dumps({"Scores": {"columns": {"team": "int"}}}), "key of Scores"),
        ("{", "Cannot read"),
        (None, "Cannot read"),
    ],
)
def test_invalid_contracts_are_rejected(tmp_path, text, complaint):
    if text is not None:
        (tmp_path / "declarations.json").write_text(text)
    with pytest.raises(DeclarationError, match=complaint):
        load_contract("Scores", tmp_path / "declarations.json")
