"""Builders for small test source tables. All names, values and malformed files are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scorebook.sources.tables import SCHEMAS, STATISTICS_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

INT_MAX = 2**31 - 1
BASE_TIMESTAMP = datetime(2017, 4, 1)
HEADER = "playerID,yearID,teamID,salary,contractNo"

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "unknown",
    "",
    " ",
    "P01",
    " p01",
    "p01 ",
    "é",
    "É",
    "o'x,\"y\\",
    "～",
    "\U0001f600",
]
PLAYERS = [f"p{i:02}" for i in range(14)] + EDGE_CASE_IDS
YEARS = [*range(1998, 2004)] * 4 + [2005, 0, -3, INT_MAX]
TEAMS = ["AAA", "AAA", "AAA", "BBB", "BBB", "CCC", "DDD", "aaa", ""]
COUNTS = [0, 0, 0, 1, 1, 2, 3, 5, 8, 13] * 4 + [-1, INT_MAX]

EDGE_CASE_VALUES = {
    "playerid": PLAYERS,
    "yearid": YEARS,
    "teamid": TEAMS,
    "lgid": ["L1", "L1", "L2", ""],
    "divid": ["E", "W"],
    "salary": [
        100.0,
        100.0,
        100.0,
        250.5,
        999.99,
        2000.0,
        2000.01,
        5.0,
        4.99,
        0.0,
        -7.0,
        1e9,
    ],
    "era": [0.0, 0.1, 0.2, 0.3, 2.5, 2.5, 4.05, 108.0],
    "ipouts": [0, -3, 1, 27, 75, 149, 150, 300, 600],
    "stint": [1, 1, 2],
    "series": ["R1", "FINAL"],
    "gamenum": [1, 2],
    "gp": [1, 1, 0],
    "votedby": ["Writers", "Committee"],
    "inducted": ["Y", "N", "N", "N", "N", "y", "Y ", ""],
    "category": ["Player", "Player", "Manager"],
    "remark": ["", "NULL", ' a, "b"\r\n\\ '],
    "team_rank": [1, 1, 2, 3, 3, 0],
    "team_name": ["Reds", " Blues "],
    "op": ["U", "U", "U", "D", "u", "?"],
}

EDGE_CASE_AMOUNTS = ["1e3", "5.", ".5", "NaN", "1" * 16, "1" * 15, " 7"]
EDGE_CASE_FIELDS = {
    "playerID": ["p00", "p01", "p02", "p03", "unknown", " p01", "new"] * 3 + [""],
    "yearID": ["2000", "2001", "2017", "02000"] * 8
    + ["", "+2000", "2147483648", "２０００", "2000\r"],
    "teamID": ["AAA", "BBB"] * 9 + ["", '"AAA"'],
    "salary": ["100", "250.75", "-3", "0"] * 8 + EDGE_CASE_AMOUNTS,
    "contractNo": ["1", str(2**63 - 1), str(-(2**63))] * 6 + [str(2**63), "1.0", "-"],
}


def get_arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from column names and tuples. Omitted columns are written as null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def changes(columns: str, *values: tuple) -> list[dict]:
    """Build change feed rows, defaulting to stint 1 of 2016, changed and logged on 1 April 2017."""
    defaults = {
        "changed_at": BASE_TIMESTAMP,
        "logged_at": BASE_TIMESTAMP,
        "yearid": 2016,
        "teamid": "AAA",
        "stint": 1,
    }
    return [{"playerid": "ann"} | defaults | row for row in rows(columns, *values)]


def salary_files(*csv_texts: str | None) -> list[dict]:
    """Build one `salary_files` row per CSV text, with IDs from 1 and `sent_at` one day apart."""
    return [
        {
            "file_id": n,
            "file_name": "pay.csv",
            "sent_at": BASE_TIMESTAMP + timedelta(n),
            "csv_text": text,
        }
        for n, text in enumerate(csv_texts, start=1)
    ]


def write_rows(path: Path, table: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, get_arrow_schema(table)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, extreme values and duplicate keys.

    To simulate skew, copies of one row make up a third of each table except `salary_files`.
    """
    rng = random.Random(seed)
    row_counts = {"hall_of_fame": 80, "allstar_full": 100, "teams": 100}
    tables = {
        table: [
            _make_edge_case_row(table, rng) for _ in range(row_counts.get(table, 600))
        ]
        for table in STATISTICS_TABLES
    }
    tables["pitching_feed"] = [
        _make_edge_case_change(change_id, rng)
        for change_id in rng.sample(range(999), 400)
    ]
    for records in tables.values():
        non_null_row = next(row for row in records if None not in row.values())
        records += rng.choices(records, k=len(records) // 10) + [non_null_row] * (
            len(records) // 2
        )
        rng.shuffle(records)
    csv_texts = [
        None,
        "",
        HEADER,
        HEADER + "\n\n",
        *(_make_edge_case_file(rng) for _ in range(80)),
    ]
    tables["salary_files"] = salary_files(*csv_texts)
    for file in tables["salary_files"]:
        file.update(
            file_name=rng.choice("abcdefgh"),
            sent_at=BASE_TIMESTAMP + timedelta(rng.randrange(4)),
        )
    return tables


def _make_edge_case_row(table: str, rng: random.Random) -> dict:
    return {
        name: (
            None
            if rng.random() < 0.05
            else rng.choice(EDGE_CASE_VALUES.get(name, COUNTS))
        )
        for name in get_arrow_schema(table).names
    }


def _make_edge_case_change(change_id: int, rng: random.Random) -> dict:
    changed_at = BASE_TIMESTAMP + timedelta(hours=12 * rng.randrange(6))
    delay = rng.choice(
        [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
    )
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "logged_at": changed_at + delay,
    }
    player = rng.choice([*PLAYERS[:8], None])
    year = rng.choice([2000, 2001, 2017])
    return (
        _make_edge_case_row("pitching_feed", rng)
        | {"playerid": player, "yearid": year}
        | metadata
    )


def _make_edge_case_file(rng: random.Random) -> str:
    header = rng.sample(list(EDGE_CASE_FIELDS), 5)
    lines = [
        rng.choice(
            [header] * 9 + [header[:4], [*header, header[0]], [*header[:4], header[0]]]
        )
    ]
    for _ in range(rng.randrange(1, 5)):
        fields = [rng.choice(EDGE_CASE_FIELDS[name]) for name in header]
        lines += rng.choice(
            [[fields]] * 9 + [[fields] * 2, [fields[:3]], [[*fields, ""]], [[]]]
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(map(",".join, lines)) + rng.choice(["", line_ending])
