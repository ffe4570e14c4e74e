"""Player and actor dimensions: cumulative snapshots, type-2 histories, transitions and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators import cumulative, graph, growth, scd
from dimfold.plans.common import scalar
from dimfold.session import output_path
from dimfold.sources import histories, writers
from dimfold.sources.tables import read_table

PLAYER_TRACKED = ("scoring_class", "is_active")
ACTOR_TRACKED = ("quality_class", "is_active")
PLAYER_SCD_COLUMNS = ("player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season")
ACTOR_SCD_COLUMNS = ("actorid", "actor", "quality_class", "is_active", "start_year", "end_year", "current_year")


# ---------------------------------------------------------------- players

def _player_seasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_seasons")


def _players_snapshots(spark: SparkSession, root: str) -> DataFrame:
    seasons = _player_seasons(spark, root)
    return cumulative.players_backfill(seasons, scalar(seasons, F.max("season")))


def players_cumulative_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every player snapshot from first season to the last, written partitioned by season."""
    snaps = _players_snapshots(spark, root)
    return writers.write_partitions(snaps, output_path(spark, root, "players"), ["current_season"], whole=True)


def players_cumulative_step(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Advance the player dimension by one season from the previous season's partition only."""
    seasons = _player_seasons(spark, root)
    s = season if season is not None else scalar(seasons, F.max("season"))
    path = output_path(spark, root, "players")
    history = cumulative.players_backfill(seasons.filter(F.col("season") <= s - 1), s - 1)
    previous = writers.partition_or_build(history, path, "current_season", s - 1)
    step = cumulative.players_step(previous, seasons, s)
    return writers.write_partitions(step, path, ["current_season"]).filter(F.col("current_season") == s)


def _latest_players(spark: SparkSession, root: str) -> DataFrame:
    seasons = _player_seasons(spark, root)
    last = scalar(seasons, F.max("season"))
    return cumulative.players_backfill(seasons, last, from_season=last)


def player_history_unnest(spark: SparkSession, root: str) -> DataFrame:
    """The latest player snapshot flattened to one row per player and played season."""
    return cumulative.unnest_history(_latest_players(spark, root), ["player_name"], "seasons").select(
        "player_name", "season", "pts", "ast", "reb", "weight"
    )


def player_improvement_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Points in the latest played season over points in the first, per player."""
    out = cumulative.history_ratio(_latest_players(spark, root), "seasons", "pts")
    return out.select("player_name", "first_pts", "latest_pts", "improvement", "is_active",
                      "years_since_last_active")


def player_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Activity transition of each player-season snapshot."""
    return growth.state_changes(_players_snapshots(spark, root), "player_name", "current_season")


def _players_scd(snaps: DataFrame, as_of: int) -> DataFrame:
    return scd.scd2_backfill(snaps, ["player_name"], "current_season", PLAYER_TRACKED, as_of,
                             "start_season", "end_season", "current_season").select(*PLAYER_SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each player's tier and activity as of the last season."""
    snaps = _players_snapshots(spark, root)
    as_of = scalar(snaps, F.max("current_season"))
    path = output_path(spark, root, "players_history")
    histories.save_history(_players_scd(snaps, as_of), path, ["player_name"], "start_season", "current_season", as_of)
    return histories.read_history(spark, path, "current_season", as_of).select(*PLAYER_SCD_COLUMNS)


def players_scd_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Extend the history as of the previous season by the last season, into a new version.

    Reads the runs open as of the previous season and the last season's snapshot.  Only if there are
    none is the previous history built from all snapshots.
    """
    s = scalar(_player_seasons(spark, root), F.max("season"))
    path = output_path(spark, root, "players_history")
    open_runs = histories.open_runs(spark, path, s - 1)
    if open_runs is None:
        before = _players_scd(_players_snapshots(spark, root), s - 1)
        histories.save_history(before, path, ["player_name"], "start_season", "current_season", s - 1)
        open_runs = histories.open_runs(spark, path, s - 1)
    snapshot = players_cumulative_step(spark, root, s)
    if open_runs is None:  # the first season of all
        open_runs = _players_scd(snapshot.limit(0), s)
    step = scd.scd2_step(open_runs, snapshot, ["player_name"], "current_season", PLAYER_TRACKED, s, "start_season", "end_season")
    histories.save_step(step, path, s)
    return histories.read_history(spark, path, "current_season", s).select(*PLAYER_SCD_COLUMNS)


# ---------------------------------------------------------------- actors

def _actor_films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actor_films")


def _actors_snapshots(spark: SparkSession, root: str) -> DataFrame:
    films = _actor_films(spark, root)
    return cumulative.actors_backfill(films, scalar(films, F.max("year")))


def actors_cumulative_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every actor snapshot from first year to the last, written partitioned by year."""
    return writers.write_partitions(_actors_snapshots(spark, root), output_path(spark, root, "actors"), ["year"], whole=True)


def actors_cumulative_step(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Advance the actor dimension by one year from the previous year's partition only."""
    films = _actor_films(spark, root)
    y = year if year is not None else scalar(films, F.max("year"))
    path = output_path(spark, root, "actors")
    history = cumulative.actors_backfill(films.filter(F.col("year") <= y - 1), y - 1)
    previous = writers.partition_or_build(history, path, "year", y - 1)
    return writers.write_partitions(cumulative.actors_step(previous, films, y), path, ["year"]).filter(F.col("year") == y)


def actor_year_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per actor and year: films, average rating, votes and quality tier."""
    return cumulative.actor_year_ratings(_actor_films(spark, root))


def _actors_scd(snaps: DataFrame, as_of: int) -> DataFrame:
    return scd.scd2_backfill(snaps, ["actorid"], "year", ACTOR_TRACKED, as_of, "start_year", "end_year",
                             "current_year", carry=["actor"]).select(*ACTOR_SCD_COLUMNS)


def actors_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each actor's tier and activity up to the last year."""
    snaps = _actors_snapshots(spark, root)
    as_of = scalar(snaps, F.max("year"))
    path = output_path(spark, root, "actors_history")
    histories.save_history(_actors_scd(snaps, as_of), path, ["actorid"], "start_year", "current_year", as_of)
    return histories.read_history(spark, path, "current_year", as_of).select(*ACTOR_SCD_COLUMNS)


def actors_scd_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Extend the actor history as of the previous year by the last year, like the players' history."""
    y = scalar(_actor_films(spark, root), F.max("year"))
    path = output_path(spark, root, "actors_history")
    open_runs = histories.open_runs(spark, path, y - 1)
    if open_runs is None:
        before = _actors_scd(_actors_snapshots(spark, root), y - 1)
        histories.save_history(before, path, ["actorid"], "start_year", "current_year", y - 1)
        open_runs = histories.open_runs(spark, path, y - 1)
    snapshot = actors_cumulative_step(spark, root, y)
    if open_runs is None:  # the first year of all
        open_runs = _actors_scd(snapshot.limit(0), y)
    step = scd.scd2_step(open_runs, snapshot, ["actorid"], "year", ACTOR_TRACKED, y, "start_year", "end_year", carry=["actor"])
    histories.save_step(step, path, y)
    return histories.read_history(spark, path, "current_year", y).select(*ACTOR_SCD_COLUMNS)


def actor_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Activity transition of each actor-year snapshot: new, continued, retired, returned, stayed retired."""
    out = growth.state_changes(_actors_snapshots(spark, root), "actorid", "year")
    return out.select("actorid", "year", "is_active", "state")


def actor_separation(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """How many shared films lie between ``source`` and every actor, with the next actor on a shortest chain.

    By default the source is the actor with the most films (ties by the smallest id).
    """
    films = _actor_films(spark, root).filter(F.col("actorid").isNotNull())
    if source is None:
        most = films.groupBy("actorid").agg(F.count_distinct("filmid").alias("films")).orderBy(F.desc("films"), "actorid").first()
        source = most["actorid"] if most else None
    steps = graph.separation(films, "actorid", "filmid", source)
    return films.groupBy("actorid").agg(F.min("actor").alias("actor")).join(steps, "actorid", "left").select(
        "actorid", "actor", "degrees", F.col("via").alias("via_actorid"))
