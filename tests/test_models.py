"""Tests for the ML models: scoring coverage, accuracy and target leakage."""

import math

import numpy as np

from scorebook.functions.baseball import POSITIONS
from scorebook.plans.models.accuracy import forecast_accuracy
from scorebook.plans.models.era import next_season_era_model
from scorebook.plans.models.induction import induction_model
from scorebook.plans.models.positions import position_clusters
from scorebook.plans.models.salary import salary_model
from scorebook.sources.tables import STATISTICS_TABLES, read_tables
from tests.support import assert_matches_sql, assert_rows_equal, query
from tests.tables import rows, write_tables

LATEST_CASES_SQL_TEMPLATE = """
WITH seasons AS ({seasons}),
cases AS (
    SELECT later.playerid, later.yearid,
           later.figure AS {figure}, earlier.figure AS previous_{figure}
    FROM seasons later
    JOIN seasons earlier ON earlier.playerid = later.playerid
                        AND earlier.yearid::BIGINT + 1 = later.yearid
    WHERE later.playerid NOT IN ('unknown', '')
)
FROM cases QUALIFY dense_rank() OVER (ORDER BY yearid DESC) <= 3
"""
SALARY_CASES_SQL = LATEST_CASES_SQL_TEMPLATE.format(
    figure="pay",
    seasons="""SELECT playerid, yearid, max(salary) AS figure FROM salaries
               WHERE salary > 0 GROUP BY ALL""",
)
ERA_CASES_SQL = LATEST_CASES_SQL_TEMPLATE.format(
    figure="era",
    seasons="""SELECT playerid, yearid, 27 * sum(er) / sum(ipouts) AS figure FROM pitching
               WHERE er IS NOT NULL AND ipouts > 0 GROUP BY ALL HAVING sum(ipouts) >= 150""",
)
CANDIDATES_SQL = """
SELECT playerid, min(yearid) AS first_ballot, coalesce(bool_or(inducted = 'Y'), false) AS inducted
FROM hall_of_fame
WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND category = 'Player'
GROUP BY playerid HAVING first_ballot % 4 = 0
"""
PROFILES_SQL = f"""
SELECT playerid, yearid,
       [{", ".join(f"sum(greatest(coalesce({name}, 0), 0))" for name in POSITIONS)}] AS games
FROM appearances WHERE playerid NOT IN ('unknown', '') AND yearid IS NOT NULL
GROUP BY playerid, yearid HAVING list_sum(games) > 0
"""


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(list(values))))


def test_salary_model_scores_holdout_seasons(on_all_tables):
    def check(result_df, source_dir):
        assert_matches_sql(
            result_df.drop("predicted_pay"), source_dir, SALARY_CASES_SQL
        )
        assert all(0 < row.predicted_pay < math.inf for row in result_df.collect())

    on_all_tables(salary_model, check)


def test_salary_model_beats_previous_season_baseline(spark, larger_dir):
    predictions = salary_model(spark, larger_dir).collect()
    model_rmse = root_mean_square(
        math.log(row.predicted_pay / row.pay) for row in predictions
    )
    assert model_rmse <= 0.85 * root_mean_square(
        math.log(row.previous_pay / row.pay) for row in predictions
    )


def test_era_model_scores_holdout_seasons(on_all_tables):
    def check(result_df, source_dir):
        assert_matches_sql(result_df.drop("predicted_era"), source_dir, ERA_CASES_SQL)
        assert all(math.isfinite(row.predicted_era) for row in result_df.collect())

    on_all_tables(next_season_era_model, check)


def test_era_model_beats_previous_season_and_constant_baselines(spark, larger_dir):
    predictions = next_season_era_model(spark, larger_dir).collect()
    model_rmse = root_mean_square(row.predicted_era - row.era for row in predictions)
    assert model_rmse <= 0.9 * root_mean_square(
        row.previous_era - row.era for row in predictions
    )
    assert model_rmse < np.std([row.era for row in predictions])


def test_forecasts_have_no_leakage_from_target_season(spark, sample_dir):
    tables = read_tables(spark, sample_dir, STATISTICS_TABLES)
    perturbed_tables = dict(tables)
    for table, column in {
        "salaries": "salary",
        "pitching": "er",
        "appearances": "g_all",
    }.items():
        tripled_expr = f"if(yearid >= 2014, 3, 1) * {column} AS {column}"
        perturbed_tables[table] = tables[table].selectExpr(
            f"* EXCEPT ({column})", tripled_expr
        )
    prediction_columns = {
        salary_model: "predicted_pay",
        next_season_era_model: "predicted_era",
    }
    for model, column in prediction_columns.items():
        before, after = (
            model(spark, source)
            .filter("yearid = 2014")
            .select("playerid", column)
            .collect()
            for source in (tables, perturbed_tables)
        )
        assert before
        assert_rows_equal(after, before)


def test_salary_model_falls_back_to_previous_pay_without_training_data(spark, tmp_path):
    salaries = rows("playerid yearid salary", ("a", 2000, 10.0), ("a", 2001, 30.0))
    result_df = salary_model(spark, write_tables(tmp_path, salaries=salaries))
    assert_rows_equal(result_df, [("a", 2001, 30.0, 10.0, 10.0)])


def test_salary_model_learns_constant_growth_from_one_training_example(spark, tmp_path):
    for factor in (1.0, 2.0):
        salaries = rows(
            "playerid yearid salary", *(("a", year, factor**year) for year in range(5))
        )
        result_df = salary_model(
            spark, write_tables(tmp_path / str(factor), salaries=salaries)
        )
        assert_rows_equal(
            result_df.select("yearid", "predicted_pay"),
            [(n, factor**n) for n in (2, 3, 4)],
        )


def test_forecast_accuracy_matches_rmse_of_row_level_predictions(spark, odd_dir):
    expected = []
    forecasts = [
        ("pay", salary_model, np.log),
        ("era", next_season_era_model, np.array),
    ]
    for name, model, transform in forecasts:
        predictions = model(spark, odd_dir).collect()
        for year in {row.yearid for row in predictions}:
            actual, previous, predicted = transform(
                [row[2:] for row in predictions if row.yearid == year]
            ).T
            model_rmse, baseline_rmse = map(
                root_mean_square, (predicted - actual, previous - actual)
            )
            expected.append(
                (
                    name,
                    year,
                    len(actual),
                    model_rmse,
                    baseline_rmse,
                    model_rmse / baseline_rmse,
                )
            )
    assert len(expected) == 6
    assert_rows_equal(forecast_accuracy(spark, odd_dir), expected)


def test_induction_model_scores_holdout_candidates(on_all_tables):
    def check(result_df, source_dir):
        assert_matches_sql(result_df.drop("chance"), source_dir, CANDIDATES_SQL)
        assert result_df.dtypes[-1] == ("chance", "double")
        assert all(0 <= row.chance <= 1 for row in result_df.collect())

    on_all_tables(induction_model, check)


def test_induction_model_ranks_inductees_higher_without_target_leakage(
    spark, larger_dir
):
    predictions = induction_model(spark, larger_dir).collect()
    positive_scores = np.array([[row.chance] for row in predictions if row.inducted])
    negative_scores = np.array([row.chance for row in predictions if not row.inducted])
    assert (positive_scores > negative_scores).mean() >= 0.93

    tables = read_tables(spark, larger_dir, STATISTICS_TABLES)
    ballots_df = tables["hall_of_fame"]
    is_holdout = ballots_df.playerid.isin([row.playerid for row in predictions])
    masked_df = ballots_df.filter(is_holdout).replace("Y", "N", "inducted")
    tables["hall_of_fame"] = (
        ballots_df.filter(~is_holdout).union(masked_df).drop("votes", "ballots")
    )
    masked_scores = {
        row.playerid: row.chance for row in induction_model(spark, tables).collect()
    }
    assert all(
        math.isclose(masked_scores[row.playerid], row.chance, abs_tol=1e-6)
        for row in predictions
    )


def test_position_clusters_cover_every_profile(on_all_tables):
    def check(result_df, source_dir):
        select_list = "playerid, yearid, list_sum(games)::BIGINT AS position_games"
        assert_matches_sql(
            result_df.drop("cluster_id"),
            source_dir,
            f"SELECT {select_list} FROM ({PROFILES_SQL})",
        )
        assert {row.cluster_id for row in result_df.collect()} <= set(range(7))

    on_all_tables(position_clusters, check)


def test_position_clusters_have_low_variance_and_are_numbered_by_position(
    spark, larger_dir
):
    cluster_ids = {
        row[:2]: row.cluster_id
        for row in position_clusters(spark, larger_dir).collect()
    }
    profiles = query(larger_dir, PROFILES_SQL)
    shares = np.array([np.divide(games, sum(games)) for _, _, games in profiles])
    labels = np.array([cluster_ids[profile[:2]] for profile in profiles])
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(7)])
    assert centroids.argmax(axis=1).tolist() == list(range(7))
    total_sum_of_squares = np.square(shares - shares.mean(axis=0)).sum()
    assert np.square(shares - centroids[labels]).sum() <= 0.1 * total_sum_of_squares
