"""Synthetic season data, small enough to verify all four reports by hand."""

from tests.tables import rows

_RECORD_COLUMNS = "yearid playerid teamid era w l"
_TWELVE_PITCHER_IDS = [f"q{i:02}" for i in range(1, 13)]

TABLES = {
    "salaries": rows(
        "playerid yearid salary",
        ("pitcher", 2000, 100.0),
        ("traded", 2000, 300.0),
        ("fielder", 2000, 50.0),
        ("tied", 2000, 70.0),
        ("outfielder", 2000, 999.0),
        ("uncounted", 2000, 888.0),
        ("both", 2000, 60.0),
        ("absent", 2000, 777.0),
        ("unpaid", 2000, None),
        ("pitcher", 2001, 10.0),
        ("fielder", 2001, 20.0),
    ),
    "appearances": rows(
        "playerid yearid g_1b g_2b g_3b g_ss g_p",
        ("pitcher", 2000, 0, 0, 0, 0, 30),
        ("traded", 2000, 0, 0, 0, 0, 10),
        ("traded", 2000, 1, 0, 0, 0, 9),
        ("fielder", 2000, 50, 10, 0, 5, 0),
        ("tied", 2000, 1, 1, 1, 1, 4),
        ("outfielder", 2000, 0, 0, 0, 0, 0),
        ("uncounted", 2000, None, 0, 0, 0, 5),
        ("both", 2000, 0, 0, 0, 0, 7),
        ("both", 2000, 0, 3, 0, 0, 1),
        ("unpaid", 2000, 8, 0, 0, 0, 0),
        ("pitcher", 2001, 0, 0, 0, 0, 20),
        ("fielder", 2001, 0, 0, 40, 0, None),
    ),
    "hall_of_fame": rows(
        "playerid yearid inducted",
        ("twice", 1990, "Y"),
        ("twice", 1985, "Y"),
        ("twice", 1980, "N"),
        ("once", 1995, "Y"),
        ("batter", 1999, "Y"),
        ("refused", 2000, "N"),
        ("refused", 2001, "y"),
        (None, 1991, "Y"),
        ("manager", 1992, "Y"),
    ),
    "allstar_full": rows(
        "playerid yearid gp",
        ("twice", 1970, 1),
        ("twice", 1970, 1),
        ("twice", 1971, 1),
        ("twice", 1972, 0),
        ("once", 1980, 1),
        ("once", 1981, 1),
        ("batter", 1975, 1),
        ("refused", 1990, 1),
        (None, 1970, 1),
    ),
    "pitching": rows(
        _RECORD_COLUMNS,
        (1970, "twice", "A", 2.0, 1, 1),
        (1971, "twice", "A", 3.0, 1, 1),
        (1971, "twice", "B", 5.0, 1, 1),
        (1972, "twice", "A", 9.0, 1, 1),
        (1980, "once", "A", 4.0, 1, 1),
        (1980, "once", "B", None, 1, 1),
        (1990, "refused", "A", 1.0, 1, 1),
        (1970, None, "A", 1.0, 1, 1),
        *(
            (2000, player, "T", float(era), 1, 1)
            for era, player in enumerate(_TWELVE_PITCHER_IDS, start=1)
        ),
        (2000, "q01", "U", 99.0, 0, 9),
        (2000, "elsewhere", "U", 0.5, 9, 0),
        (2001, "undecided", "T", 3.0, 0, 0),
        (2001, "winner", "T", 3.0, 3, 1),
        (2001, "unscored", "T", None, 5, 5),
    ),
    "pitching_post": rows(
        _RECORD_COLUMNS,
        *((2000, player, "T", 2.0, 1, 0) for player in _TWELVE_PITCHER_IDS),
        (2000, "elsewhere", "T", 1.0, 1, 0),
        (2001, "undecided", "T", 1.0, 0, 0),
        (2001, "winner", "T", 5.0, 1, 0),
        (2001, "winner", "T", 7.0, 0, 1),
        (2001, "unscored", "T", 2.0, 1, 1),
    ),
    "teams": rows(
        "yearid teamid team_rank ab",
        (2000, "A", 1, 100),
        (2000, "B", 2, 200),
        (2000, "C", 3, 300),
        (2000, "D", 1, 110),
        (2000, "E", 2, 210),
        (2000, "F", 3, 310),
        (2000, "H", None, 400),
        (2000, "I", 4, None),
    ),
}

# Expected CSV lines for each report.
EXPECTED_REPORT_LINES = {
    "AverageSalaries": ["Year,Fielding,Pitching", "2000,60.0,190.0", "2001,20.0,10.0"],
    "HallOfFameAllStarPitchers": [
        "Player,ERA,# All Star Appearances,Hall of Fame Induction Year",
        "once,4.0,2,1995",
        "twice,3.0,3,1985",
    ],
    "Pitching": [
        "Year,Player,Regular Season ERA,Regular Season Win/Loss,"
        "Post-season ERA,Post-season Win/Loss",
        *(f"2000,{player},5.5,0.5,2.0,1.0" for player in _TWELVE_PITCHER_IDS[:10]),
        "2001,undecided,3.0,0.75,3.5,0.5",
        "2001,winner,3.0,0.75,3.5,0.5",
    ],
    "Rankings": [
        "Team ID,Year,Rank,At Bats",
        "A,2000,1,100",
        "C,2000,3,300",
        "D,2000,1,110",
        "F,2000,3,310",
    ],
}


def with_extra_rows(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    """Return a copy of `TABLES` with extra rows appended to the given tables."""
    return {
        name: records + extra_rows.get(name, []) for name, records in TABLES.items()
    }
