"""Basketball box-score jobs: cleaned facts, graph vertices and edges, rollups, standings, streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.functions import decimal_minutes, json_object
from dimfold.operators import analytics, graph, sequences
from dimfold.operators.dedup import distinct_rows, first_per_key
from dimfold.operators.joins import join_dimension, join_interval
from dimfold.plans import dimensions
from dimfold.session import output_path
from dimfold.sources import writers
from dimfold.sources.tables import read_table

DETAIL_KEY = ("game_id", "team_id", "player_id")
FACT_STATS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "TO",
              "pf", "pts", "plus_minus")


def _games(spark: SparkSession, root: str) -> DataFrame:
    """Games with redelivered copies removed (copies share the game id)."""
    return distinct_rows(read_table(spark, root, "games"), ["game_id"])


def _details(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "game_details"), DETAIL_KEY)


def game_details_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One box-score row per game, team and player; overwrites the cleaned table."""
    return writers.overwrite(_details(spark, root), output_path(spark, root, "game_details"))


def _player_game_fact(spark: SparkSession, root: str, of_game: tuple[str, ...] = ()) -> DataFrame:
    """The player-game fact, with further columns ``of_game`` from the game."""
    details = _details(spark, root)
    games = _games(spark, root).select(
        "game_id", F.col("game_date_est").alias("dim_game_date"), F.col("season").alias("dim_season"),
        "home_team_id", *of_game,
    )
    j = join_dimension(details, games, "game_id")
    comment = F.col("comment")

    def flag(code: str):
        return F.coalesce(comment.contains(code), F.lit(False))

    return j.select(
        "dim_game_date", "dim_season", "game_id", "team_id", "player_id",
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        flag("DNP").alias("dim_did_not_play"),
        flag("DND").alias("dim_did_not_dress"),
        flag("NWT").alias("dim_not_with_team"),
        decimal_minutes(F.col("min")).alias("m_minutes"),
        *[F.col(c).alias("m_turnovers" if c == "TO" else f"m_{c}") for c in FACT_STATS],
        *of_game,
    )


def game_player_fact(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated box scores joined to their game with home, absence flags and decimal minutes."""
    return writers.overwrite(_player_game_fact(spark, root), output_path(spark, root, "fct_game_details"))


def player_game_tier_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every player-game fact with the scoring tier and activity the player's history has for its season."""
    fact = _player_game_fact(spark, root).select("game_id", "team_id", "player_id", "dim_player_name", F.col("dim_season").cast("int").alias("dim_season"), "m_pts")
    history = dimensions.players_scd_backfill(spark, root).select("player_name", "scoring_class", "is_active", "start_season", "end_season")
    return join_interval(fact, history, {"dim_player_name": "player_name"}, "dim_season", "start_season", "end_season",
                         ["scoring_class", "is_active", "start_season", "end_season"])


def scoring_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Points by (player, team) and (player, season) and points and wins by team, in one aggregation."""
    j = _player_game_fact(spark, root, ("home_team_wins",))
    won = (F.col("dim_is_playing_at_home") & (F.col("home_team_wins") == 1)) | (
        ~F.col("dim_is_playing_at_home") & (F.col("home_team_wins") == 0))
    agg = j.select("player_id", "team_id", F.col("dim_season").alias("season"), "m_pts", "game_id",
                   F.when(won, F.col("game_id")).alias("_won_game")).groupingSets(
        [["player_id", "team_id"], ["player_id", "season"], ["team_id"]], "player_id", "team_id", "season"
    ).agg(
        F.coalesce(F.sum(F.col("m_pts").cast("double")), F.lit(0.0)).alias("total_points"),
        F.count_distinct("_won_game").alias("_wins"),
        F.grouping_id().alias("_gid"),
    )
    # grouping id bits: player_id (4), team_id (2), season (1); a set bit means aggregated away
    level = (F.when(F.col("_gid") == 1, F.lit("player_team"))
             .when(F.col("_gid") == 2, F.lit("player_season"))
             .when(F.col("_gid") == 5, F.lit("team")))
    return agg.select(
        level.alias("aggregation_level"), "player_id", "team_id", F.col("season").cast("int").alias("season"),
        "total_points", F.when(F.col("_gid") == 5, F.col("_wins")).cast("long").alias("wins"),
    )


def _team_games(spark: SparkSession, root: str) -> DataFrame:
    """One row per team and decided game: home and visitor sides with the result and points."""
    g = _games(spark, root).filter(F.col("home_team_wins").isNotNull())
    side = F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("won"),
                 F.col("pts_home").alias("pf"), F.col("pts_away").alias("pa")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).alias("won"),
                 F.col("pts_away").alias("pf"), F.col("pts_home").alias("pa")),
    ))
    return g.select("game_id", "game_date_est", "season", side)


def best_90_game_stretch(spark: SparkSession, root: str) -> DataFrame:
    """Per team, the most wins in any 90 consecutive games."""
    tg = _team_games(spark, root).withColumn("w", F.col("won").cast("long"))
    return sequences.best_stretch(tg, "team_id", ["game_date_est", "game_id"], "w", 90, "max_wins_in_90")


def longest_scoring_streak(spark: SparkSession, root: str) -> DataFrame:
    """Per player, the longest run of consecutive games with more than 10 points."""
    fact = _player_game_fact(spark, root)
    return sequences.longest_streak(fact, "player_id", ["dim_game_date", "game_id"], F.col("m_pts") > 10)


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and points for and against per team and season."""
    tg = _team_games(spark, root)
    per = tg.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
        F.sum(F.col("pf").cast("double")).alias("points_for"), F.sum(F.col("pa").cast("double")).alias("points_against"),
    )
    teams = read_table(spark, root, "teams").groupBy("team_id").agg(
        F.min("abbreviation").alias("abbreviation"), F.min("city").alias("city"))
    j = join_dimension(per, teams, "team_id", "left")
    return j.select("team_id", F.col("season").cast("int").alias("season"), "abbreviation", "city", "games", "wins",
                    "losses", "points_for", "points_against",
                    (F.col("wins") / F.col("games")).cast("double").alias("win_pct"))


def season_scoring_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top three scorers by points per game in each season."""
    seasons = read_table(spark, root, "player_seasons").filter(F.col("pts").isNotNull())
    top = analytics.top_per_group(seasons, ["season"], [F.col("pts").desc(), F.col("player_name").asc()], 3)
    return top.select("season", F.col("rank").cast("int").alias("rank"), "player_name", "pts", "gp")


# ---------------------------------------------------------------- graph

def team_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per team id (first record in file order wins) with a string property map."""
    raw = read_table(spark, root, "teams")
    teams = raw.select(*raw.columns, F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    first = first_per_key(teams, ["team_id"], ["_file", "_row"])
    props = graph.string_map(
        ("abbreviation", F.col("abbreviation")), ("nickname", F.col("nickname")), ("city", F.col("city")),
        ("arena", F.col("arena")), ("year_founded", F.col("yearfounded")),
    )
    v = graph.vertices(first, F.col("team_id"), "team", props)
    return writers.overwrite(v, output_path(spark, root, "team_vertices"))


def player_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per player with career games, points and teams as JSON properties."""
    per = _details(spark, root).groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        F.count_distinct("game_id").alias("number_of_games"),
        F.coalesce(F.sum(F.col("pts").cast("double")), F.lit(0.0)).alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )
    props = json_object(("player_name", F.col("player_name")), ("number_of_games", F.col("number_of_games")),
                        ("total_points", F.col("total_points")), ("teams", F.col("teams")))
    return graph.vertices(per, F.col("player_id"), "player", props)


def game_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per game with score, season and winning team."""
    g = _games(spark, root)
    winner = (F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
              .when(F.col("home_team_wins") == 0, F.col("visitor_team_id")))
    props = json_object(("pts_home", F.col("pts_home")), ("pts_away", F.col("pts_away")),
                        ("winning_team", winner), ("season", F.col("season")))
    return graph.vertices(g, F.col("game_id"), "game", props)


def player_game_edges(spark: SparkSession, root: str) -> DataFrame:
    """A 'plays_in' edge from each player to each game, with per-game stats as JSON."""
    d = distinct_rows(_details(spark, root), ["player_id", "game_id"])
    props = json_object(("start_position", F.col("start_position")), ("pts", F.col("pts")),
                        ("team_id", F.col("team_id")), ("team_abbreviation", F.col("team_abbreviation")))
    return graph.edges(d, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in", props)


def player_team_edges(spark: SparkSession, root: str) -> DataFrame:
    """A 'plays_on' edge from each player to every team the player was listed for, with games and points."""
    # Box scores are unique per game, team and player, so rows count games.
    per = _details(spark, root).groupBy("player_id", "team_id").agg(
        F.count(F.lit(1)).alias("num_games"), F.coalesce(F.sum(F.col("pts").cast("double")), F.lit(0.0)).alias("total_points"))
    typed = graph.edges(per, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on", F.struct("num_games", "total_points"))
    return typed.select("*", "properties.*").drop("properties")


def player_player_edges(spark: SparkSession, root: str) -> DataFrame:
    """Teammate and opponent edges between players who shared a game."""
    d = _details(spark, root).select("game_id", "player_id", "team_id", "pts")
    return graph.cooccurrence_edges(d, "player_id", "game_id", "team_id", "pts")


def team_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season, the longest run of consecutive wins (decided games, by date then id)."""
    tg = _team_games(spark, root)
    out = sequences.longest_streak(
        tg.withColumn("team_season", F.struct("team_id", "season")), "team_season",
        ["game_date_est", "game_id"], F.col("won"), "longest_win_streak")
    return out.select(F.col("team_season.team_id").alias("team_id"),
                      F.col("team_season.season").cast("int").alias("season"), "longest_win_streak")
