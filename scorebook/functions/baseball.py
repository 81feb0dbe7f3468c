"""Baseball metrics and business rules shared across jobs."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

FIELDING = "Fielding"
PITCHING = "Pitching"
OTHER = "Other"

INFIELD_POSITIONS = ("g_1b", "g_2b", "g_3b", "g_ss")
POSITIONS = ("g_p", "g_c", *INFIELD_POSITIONS, "g_of")

OUTS_PER_GAME = 27

# Below this many outs (fifty innings), a season is too small a sample to evaluate a pitcher.
FULL_SEASON_OUTS = 150

# Sentinel ids shared by all unidentified players.
PLACEHOLDER_IDS = ("unknown", "")


def has_valid_player_id() -> Column:
    """Return true if `playerid` identifies one player.

    Other rows must not be used to link teams or build careers.
    """
    return ~F.col("playerid").isin(*PLACEHOLDER_IDS)


def has_era_inputs() -> Column:
    """Return true if an earned run average (ERA) can be computed from the pitching row."""
    return F.col("er").isNotNull() & (F.col("ipouts") > 0)


def classify_role(pitching_games: Column, infield_games: Column) -> Column:
    """Classify a player's role by games played.

    Pitching if pitching games exceed infield games, else Fielding for any infield game, else null.
    """
    return F.when(pitching_games > infield_games, PITCHING).when(
        infield_games > 0, FIELDING
    )


def per_nine_innings(events: Column, outs: Column) -> Column:
    """Return events per nine innings, or null for zero outs. For earned runs this is the ERA."""
    return F.try_divide(OUTS_PER_GAME * events.cast("double"), outs)


def weighted_era() -> Column:
    """Aggregate a group's ERA weighted by outs, so that longer stints count for more."""
    return per_nine_innings(F.sum("er"), F.sum("ipouts"))


def win_loss_fraction(wins: Column, losses: Column) -> Column:
    """Return the fraction of decisions won, or null for a 0-0 record."""
    return F.try_divide(wins, wins + losses)


def career_window() -> WindowSpec:
    """Return a window partitioned by player and ordered by season, cumulative by default.

    Apply it to one row per player and season. This keeps partitions small even for an id that is a
    hot key in the source table.
    """
    return Window.partitionBy("playerid").orderBy(F.col("yearid").cast("bigint"))
