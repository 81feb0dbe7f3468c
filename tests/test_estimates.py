"""The approximate and sampling jobs stay within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np

from scorebook.operators import neighbours
from scorebook.plans.analytics.pay import PERCENTILES, approx_salary_percentiles
from scorebook.plans.analytics.population import approx_distinct_players
from scorebook.plans.audits import profiles
from scorebook.plans.loads.export import player_sample_extract
from scorebook.plans.models.similarity import similar_pitchers
from scorebook.sources.tables import PLAYER_TABLES
from scorebook.sql_definitions import load_sql_definition
from tests.support import assert_rows_equal, query


def check_percentiles(result, folder):
    salaries = defaultdict(list)
    for _, year, role, amount in query(folder, load_sql_definition("paid_seasons")):
        salaries[year, role].append(amount)
    actual = result.collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(group)) for key, group in salaries.items()],
    )
    for row in actual:
        amounts = np.array(salaries[row.yearid, row.season_role])
        for name, quantile in PERCENTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).mean() <= quantile + 0.005
            assert (amounts <= row[name]).mean() >= quantile - 0.005


def check_player_counts(result, folder):
    exact_counts = query(
        folder,
        """SELECT lgid, (floor(yearid / 10) * 10)::INT AS decade, count(*), count(DISTINCT playerid)
           FROM appearances WHERE COLUMNS(['playerid', 'yearid', 'lgid']) IS NOT NULL
           GROUP BY CUBE (lgid, decade) HAVING count(*) > 0""",
    )
    actual = {(row.lgid, row.decade): row for row in result.collect()}
    assert len(actual) == len(exact_counts)
    grains = {
        (1, 1): "league_decade",
        (1, 0): "league",
        (0, 1): "decade",
        (0, 0): "all",
    }
    for league, decade, row_count, player_count in exact_counts:
        row = actual[league, decade]
        assert row.grain == grains[league is not None, decade is not None]
        assert row.row_count == row_count
        assert abs(row.players - player_count) <= max(0.05 * player_count, 0.5)


def check_hot_keys(result, folder):
    actual = result.collect()
    for table in profiles.HOT_KEY_TABLES:
        for column in profiles.HOT_KEY_COLUMNS:
            sql = f"SELECT {column}::VARCHAR FROM {table} WHERE {column} IS NOT NULL"
            counts = Counter(value for (value,) in query(folder, sql))
            total = counts.total()
            reported = {
                row.key_value: row for row in actual if row[:2] == (table, column)
            }
            assert {
                value for value in counts if counts[value] >= 0.01 * total
            } <= reported.keys()
            for value, row in reported.items():
                assert row.filled_rows == total and counts[value] >= 0.005 * total
                assert abs(row.estimated_rows - counts[value]) <= 0.005 * total


def check_sample(result, folder):
    sample = {row.playerid: row for row in result.collect()}
    for table in PLAYER_TABLES:
        sql = f"SELECT playerid, count(*) FROM {table} WHERE playerid IS NOT NULL GROUP BY 1"
        counts = dict(query(folder, sql))
        sample_size = len(sample.keys() & counts.keys())
        assert abs(sample_size - len(counts) / 10) <= 1 + 1.5 * math.sqrt(len(counts))
        assert all(
            row[f"{table}_rows"] == counts.get(player, 0)
            for player, row in sample.items()
        )


def check_neighbours(
    actual: list[tuple], points: dict, least_recall: float = 0.95
) -> None:
    all_positions = np.array(list(points.values()))
    neighbours_by_point = defaultdict(list)
    hits = 0
    for point, rank, neighbour, distance in sorted(map(tuple, actual)):
        assert neighbour != point and rank == len(neighbours_by_point[point]) + 1
        assert math.isclose(
            distance, math.dist(points[point], points[neighbour]), abs_tol=1e-9
        )
        neighbours_by_point[point].append((distance, neighbour))
    k = min(5, len(points) - 1)
    for point, position in points.items():
        distances = [distance for distance, _ in neighbours_by_point[point]]
        assert len({neighbour for _, neighbour in neighbours_by_point[point]}) == k
        assert distances == sorted(distances)
        kth_distance = np.sort(np.linalg.norm(all_positions - position, axis=1))[k]
        hits += sum(distance <= kth_distance * (1 + 1e-9) for distance in distances)
    assert hits >= least_recall * len(actual)


def check_similar_pitchers(result, folder):
    careers = query(
        folder,
        """SELECT playerid, [27 * sum(er) / sum(ipouts), 27 * sum(bb) / sum(ipouts),
                             27 * sum(so) / sum(ipouts)]
           FROM pitching
           WHERE playerid NOT IN ('unknown', '') AND ipouts > 0
             AND er IS NOT NULL AND bb IS NOT NULL AND so IS NOT NULL
           GROUP BY playerid HAVING sum(ipouts) >= 1000""",
    )
    assert result.columns == ["playerid", "place", "similar_id", "distance"]
    check_neighbours(result.collect(), dict(careers))


def test_salary_percentiles(on_all_tables):
    on_all_tables(approx_salary_percentiles, check_percentiles)


def test_distinct_players(on_all_tables):
    on_all_tables(approx_distinct_players, check_player_counts)


def test_sketches_stay_within_error_bounds_at_capacity(spark, data_root):
    source = str(data_root / "sf0.1")
    check_percentiles(approx_salary_percentiles(spark, source), source)
    check_player_counts(approx_distinct_players(spark, source), source)


def test_hot_keys(on_all_tables):
    on_all_tables(profiles.approx_hot_keys, check_hot_keys)


def test_detects_one_percent_hot_key_among_unique_values(spark, monkeypatch):
    monkeypatch.setattr(profiles, "SKETCHES_PER_MERGE", 3)
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    df = spark.range(200_000, numPartitions=8).selectExpr(key_expr).toDF("key")
    (hot_key,) = profiles.find_frequent_values(df, ("key",)).collect()
    assert (hot_key.key_value, hot_key.filled_rows) == ("", 200_000)
    assert abs(hot_key.estimated_rows - 2000) <= 250


def test_player_sample(on_all_tables):
    on_all_tables(player_sample_extract, check_sample)


def test_sampling_leaves_rows_unchanged_and_is_idempotent(spark, larger_dir, tmp_path):
    sample_df = player_sample_extract(spark, larger_dir, str(tmp_path))
    check_sample(sample_df, larger_dir)
    assert_rows_equal(player_sample_extract(spark, str(tmp_path)), sample_df.collect())
    players = {row.playerid for row in sample_df.collect()}
    expected = [
        row for row in query(larger_dir, "FROM hall_of_fame") if row[0] in players
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/hall_of_fame.parquet"), expected)


def test_similar_pitchers(on_all_tables):
    on_all_tables(similar_pitchers, check_similar_pitchers)


def test_similar_pitchers_across_many_slices(spark, larger_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_SLICE", 500)
    check_similar_pitchers(similar_pitchers(spark, larger_dir), larger_dir)


def find_neighbours(spark, points: dict) -> list:
    data = [(name, *map(float, position)) for name, position in points.items()]
    df = spark.createDataFrame(data, "name int, x double, y double, z double")
    return neighbours.nearest_neighbours(df, "name", ["x", "y", "z"], 5).collect()


def test_neighbours_with_duplicate_points_and_extreme_outlier(spark):
    random_points = np.random.default_rng(0).normal(size=(600, 3))
    points = dict(
        enumerate([*random_points, *[random_points[0]] * 300, np.array([1e8, -1e8, 0])])
    )
    check_neighbours(find_neighbours(spark, points), points)


def test_returns_all_other_points_when_fewer_than_k(spark):
    points = {1: (0, 0, 0), 2: (0, 0, 0), 3: (5, 1, 2)}
    check_neighbours(find_neighbours(spark, points), points, least_recall=1)
    assert find_neighbours(spark, {1: (1, 1, 1)}) == []
