"""Streaming versions of three reports, built on the same transformations as the batch jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.operators.grouping import union_with_label
from scorebook.plans.reports.average_salaries import (
    AVERAGE_SALARIES,
    compute_averages_from_totals,
    role_count_exprs,
    select_role_rows,
    select_salary_rows,
    salary_total_exprs,
    compute_season_totals,
)
from scorebook.plans.reports.first_last_place import (
    build_report_rows,
    filter_first_place_teams,
    filter_last_place_teams,
)
from scorebook.plans.reports.top_ten_pitchers import (
    select_top_pitchers,
    compute_pitcher_metrics,
    compute_team_totals,
)
from scorebook.quality.declarations import load_contract
from scorebook.sinks.csv_files import read_csv, write_csv_file
from scorebook.sinks.table_group import PartitionOverwrite
from scorebook.sources.extracts import (
    APPEARANCES,
    POSTSEASON_RECORDS,
    RANKED_TEAMS,
    REGULAR_RECORDS,
    SALARIES,
)
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source
from scorebook.streaming.job import StreamingJob
from scorebook.streaming.replay import replay
from scorebook.workspace import materialize, store, temporary_workspace


class AverageSalaries(StreamingJob):
    """Incrementally updates the `AverageSalaries` CSV from a salary stream and static appearances.

    The `roles` table is built from the appearances in `source` on the first run. Each micro-batch
    is aggregated per player and season, then joined to only the matching season partitions of
    `roles`, which a stream-static join could not do. The result is added to the `totals` table.
    """

    inputs = {SALARIES.table: SALARIES.columns}

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, source: Source
    ):
        super().__init__(spark, inbox, output_dir)
        self._source = source

    def divisions(self) -> dict[str, Column]:
        return {"roles": F.col("yearid")}

    def writers(self, salaries: DataFrame) -> dict[str, DataStreamWriter]:
        appearances = APPEARANCES.read(self.spark, self._source)
        role_counts = (
            select_role_rows(appearances)
            .groupBy(*PLAYER_SEASON_KEY)
            .agg(*role_count_exprs())
        )
        self.divided_tables.fill_once("roles", role_counts)
        return {
            "totals": select_salary_rows(salaries).writeStream.foreachBatch(
                self._add_batch
            )
        }

    def result(self) -> DataFrame:
        name = AVERAGE_SALARIES.name
        return read_csv(
            self.spark, f"{self.output_dir}/{name}", load_contract(name).schema
        )

    def _add_batch(self, salaries: DataFrame, batch_id: int) -> None:
        with temporary_workspace(self.spark):
            # Broadcast small micro-batches to avoid shuffling the roles table.
            player_totals = salaries.groupBy(*PLAYER_SEASON_KEY).agg(
                *salary_total_exprs()
            )
            salary_table = store(player_totals, seasons=F.collect_set("yearid"))
            roles = self.divided_tables.read("roles", salary_table.measured["seasons"])
            batch_totals = compute_season_totals(
                roles.join(salary_table.broadcast_if_small(), list(PLAYER_SEASON_KEY))
            )
            totals = self.output_table("totals").add_batch(
                batch_totals, batch_id, _sum_by_key
            )
        report = compute_averages_from_totals(totals)
        write_csv_file(
            report, self.output_dir, AVERAGE_SALARIES.name, AVERAGE_SALARIES.order
        )


def _sum_by_key(totals: DataFrame, key: Sequence[str] = ("yearid",)) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in totals.columns if name not in key)
    return totals.groupBy(*key).agg(*sum_exprs)


class TopTenPitchers(StreamingJob):
    """Incrementally updates the `top_ten` table from the regular-season and post-season streams.

    Both streams are aggregated into `totals`, with one row per player, season and team. This needs
    less state than a stream-stream join and is independent of arrival order. A pitcher can re-enter
    the top ten, so each micro-batch re-ranks all candidates in the affected seasons.
    """

    inputs = {
        extract.table: extract.columns
        for extract in (REGULAR_RECORDS, POSTSEASON_RECORDS)
    }

    def divisions(self) -> dict[str, Column]:
        return {"totals": F.col("yearid"), "top_ten": F.col("yearid")}

    def writers(
        self, regular: DataFrame, postseason: DataFrame
    ) -> dict[str, DataStreamWriter]:
        regular = REGULAR_RECORDS.take_from(regular)
        postseason = POSTSEASON_RECORDS.take_from(postseason)
        records = union_with_label("phase", {"regular": regular, "post": postseason})
        return {"top_ten": records.writeStream.foreachBatch(self.commit_batch)}

    def result(self) -> DataFrame:
        return self.divided_tables.read("top_ten")

    def changes(self, batch_df: DataFrame) -> dict[str, PartitionOverwrite]:
        batch_totals = compute_team_totals(
            batch_df.filter("phase = 'regular'"), batch_df.filter("phase = 'post'")
        )
        combined_totals, seasons = self.divided_tables.with_stored(
            "totals", materialize(batch_totals)
        )
        totals = materialize(
            _sum_by_key(combined_totals, [*PLAYER_SEASON_KEY, "teamid"])
        )
        columns = ("yearid", "place", "playerid", "regular_era", "regular_win_loss")
        top_pitchers = select_top_pitchers(compute_pitcher_metrics(totals)).select(
            *columns
        )
        return {
            "totals": PartitionOverwrite(totals, seasons),
            "top_ten": PartitionOverwrite(top_pitchers, seasons),
        }


class FirstLastPlace(StreamingJob):
    """Incrementally updates the `Rankings` table from a stream of standings.

    Once superseded by a lower finish, a last-place row can never be last again. The `standings`
    state table therefore keeps only the current first- and last-place rows for later micro-batches.
    """

    inputs = {RANKED_TEAMS.table: RANKED_TEAMS.columns}

    def divisions(self) -> dict[str, Column]:
        return {"standings": F.col("yearid"), "Rankings": F.col("Year")}

    def writers(self, teams: DataFrame) -> dict[str, DataStreamWriter]:
        ranked_teams = RANKED_TEAMS.take_from(teams)
        return {"rankings": ranked_teams.writeStream.foreachBatch(self.commit_batch)}

    def result(self) -> DataFrame:
        return self.divided_tables.read("Rankings")

    def changes(self, batch_df: DataFrame) -> dict[str, PartitionOverwrite]:
        teams, seasons = self.divided_tables.with_stored("standings", batch_df)
        first_place = filter_first_place_teams(teams)
        last_place = filter_last_place_teams(teams)
        standings = first_place.unionByName(last_place.filter(F.col("team_rank") != 1))
        return {
            "standings": PartitionOverwrite(standings, seasons),
            "Rankings": PartitionOverwrite(
                build_report_rows(first_place, last_place), seasons
            ),
        }


def stream_average_salaries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay salaries as a stream against the static appearances table, and return the report."""
    return replay(partial(AverageSalaries, source=source), spark, source, output_dir)


def stream_top_ten_pitchers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay regular and post-season pitching as two streams, and return each season's top ten."""
    return replay(TopTenPitchers, spark, source, output_dir)


def stream_first_last_place(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the standings as a stream, and return the first- and last-place teams."""
    return replay(FirstLastPlace, spark, source, output_dir)
