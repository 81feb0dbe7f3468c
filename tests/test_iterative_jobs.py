"""Compare the iterative jobs with brute-force reference implementations in plain Python."""

from collections import Counter, defaultdict
from itertools import product

from scorebook.operators import graph
from scorebook.plans.analytics.networks import (
    MAX_LISTED_CAREER_ROWS,
    hall_of_fame_distance,
    team_draw_scores,
    teammate_groups,
)
from scorebook.plans.analytics.pitching import league_adjusted_era
from tests.support import assert_rows_equal, query
from tests.tables import rows, write_tables

PLAYER_TEAM_SEASONS_SQL = """
SELECT DISTINCT playerid, yearid, teamid FROM appearances
WHERE playerid NOT IN ('unknown', '') AND yearid IS NOT NULL AND teamid IS NOT NULL
"""


def build_teammate_graph(folder: str) -> dict[str, set[str]]:
    rosters = defaultdict(set)
    adjacency = defaultdict(set)
    for player, year, team in query(folder, PLAYER_TEAM_SEASONS_SQL):
        rosters[year, team].add(player)
    for roster in rosters.values():
        for player in roster:
            adjacency[player] |= roster
    return adjacency


def compute_shortest_distances(
    start: str, adjacency: dict[str, set[str]]
) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for player in queue:
        for neighbour in adjacency[player] - distances.keys():
            distances[neighbour] = distances[player] + 1
            queue.append(neighbour)
    return distances


def check_groups(result, folder):
    adjacency, components = build_teammate_graph(folder), {}
    for player in adjacency:
        if player not in components:
            component = compute_shortest_distances(player, adjacency)
            components |= dict.fromkeys(component, (min(component), len(component)))
    assert result.schema.simpleString() == (
        "struct<playerid:string,group_id:string,group_size:bigint>"
    )
    assert_rows_equal(
        result, [(player, *component) for player, component in components.items()]
    )


def check_distances(result, folder):
    adjacency = build_teammate_graph(folder)
    candidates = defaultdict(list)
    for (inductee,) in query(
        folder, "SELECT playerid FROM hall_of_fame WHERE inducted = 'Y'"
    ):
        if inductee in adjacency:
            for player, distance in compute_shortest_distances(
                inductee, adjacency
            ).items():
                candidates[player].append((distance, inductee))
    assert result.dtypes == [
        ("playerid", "string"),
        ("distance", "int"),
        ("nearest", "string"),
    ]
    assert_rows_equal(
        result,
        [
            (player, *min(candidates[player], default=(None, None)))
            for player in adjacency
        ],
    )


def check_scores(result, folder):
    teams_by_player_year = defaultdict(set)
    for player, year, team in query(folder, PLAYER_TEAM_SEASONS_SQL):
        teams_by_player_year[player, year].add(team)
    edges = [
        (src, dst)
        for (player, year), src_teams in teams_by_player_year.items()
        for src, dst in product(
            src_teams, teams_by_player_year.get((player, year + 1), ())
        )
        if src != dst
    ]
    teams = set().union(*teams_by_player_year.values())
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = {team: 1 / len(teams) for team in teams}
    for _ in range(20):
        dangling_mass = sum(scores[team] for team in teams if not out_degree[team])
        contributions = {team: dangling_mass / len(teams) for team in teams}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams
        }
    assert result.schema.simpleString() == (
        "struct<teamid:string,moves_in:bigint,moves_out:bigint,score:double>"
    )
    assert_rows_equal(
        result,
        [(team, in_degree[team], out_degree[team], scores[team]) for team in teams],
    )


def check_adjusted_eras(result, folder):
    valid_rows = query(
        folder,
        """SELECT playerid, yearid || ':' || lgid, er, ipouts FROM pitching
           WHERE playerid NOT IN ('unknown', '') AND yearid || lgid IS NOT NULL
             AND ipouts > 0 AND er >= 0""",
    )

    def estimate_effects(key_index: int, other_effects: dict) -> dict:
        runs, exposure = Counter(), Counter()
        for row in valid_rows:
            runs[row[key_index]] += 27 * row[2]
            exposure[row[key_index]] += row[3] * other_effects[row[1 - key_index]]
        return {
            key: runs[key] / exposure[key] if exposure[key] else 1.0 for key in runs
        }

    league_factors = defaultdict(lambda: 1.0)
    outs = Counter()
    raw_eras = estimate_effects(0, league_factors)
    for _ in range(10):
        adjusted_eras = estimate_effects(0, league_factors)
        league_factors = estimate_effects(1, adjusted_eras)
    for player, _, _, ipouts in valid_rows:
        outs[player] += ipouts
    assert result.schema.simpleString() == (
        "struct<playerid:string,outs:bigint,raw_era:double,adjusted_era:double>"
    )
    assert_rows_equal(
        result,
        [
            (player, outs[player], raw_eras[player], adjusted_eras[player])
            for player in outs
        ],
    )


def make_teammate_chain(length: int) -> list[dict]:
    """Build appearance rows for a path graph, in which only consecutive players are teammates."""
    appearances = (
        (f"p{n:04}", year, "AAA") for n in range(length) for year in (n, n + 1)
    )
    return rows("playerid yearid teamid", *appearances)


def test_teammate_groups(on_all_tables):
    on_all_tables(teammate_groups, check_groups)


def test_long_chain_converges_to_one_component_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    isolated_rows = rows(
        "playerid yearid teamid", ("alone", 1, "BBB"), ("unknown", 1, "BBB")
    )
    source = write_tables(
        tmp_path, appearances=make_teammate_chain(500) + isolated_rows
    )
    store_calls, original_store = [], graph.store
    monkeypatch.setattr(
        graph, "store", lambda df: store_calls.append(1) or original_store(df)
    )
    check_groups(teammate_groups(spark, source), source)
    assert len(store_calls) < 26


def test_hall_of_fame_distance(on_all_tables):
    on_all_tables(hall_of_fame_distance, check_distances)


def test_distance_breaks_ties_by_lowest_inductee_id_and_is_null_if_unreachable(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        appearances=make_teammate_chain(9)
        + rows("playerid yearid teamid", ("alone", 1, "BBB")),
        hall_of_fame=rows(
            "playerid inducted", ("p0008", "Y"), ("p0000", "Y"), ("never", "Y")
        ),
    )
    result_df = hall_of_fame_distance(spark, source)
    check_distances(result_df, source)
    assert {("p0004", 4, "p0000"), ("alone", None, None)} < set(
        map(tuple, result_df.collect())
    )


def test_team_draw_scores(on_all_tables):
    on_all_tables(team_draw_scores, check_scores)


def test_counts_all_moves_for_player_with_many_teams(spark, tmp_path):
    teams = range(3 * MAX_LISTED_CAREER_ROWS)
    appearances = [("rover", 2000, f"T{n}") for n in teams]
    appearances += [("rover", 2001, f"T{n + 9}") for n in teams]
    appearances += [
        ("plain", 2000, "T30"),
        ("plain", 2001, "T0"),
        ("idle", 2000, "T99"),
    ]
    source = write_tables(
        tmp_path, appearances=rows("playerid yearid teamid", *appearances)
    )
    check_scores(team_draw_scores(spark, source), source)


def test_league_adjusted_era(on_all_tables):
    on_all_tables(league_adjusted_era, check_adjusted_eras)
