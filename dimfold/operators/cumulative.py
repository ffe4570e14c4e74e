"""Cumulative dimensions: one snapshot per entity and period holding the entity's whole history.

Two forms that must agree:

* ``*_backfill`` builds every snapshot from the facts in one pass: one shuffle groups each
  entity's (small, bounded by the number of periods) history, then every period from the
  entity's first to the end is generated with ``sequence`` and the history is filtered to it.
* ``*_step`` advances the dimension by one period from the previous period's snapshot and that
  period's facts only (a full outer join on the entity key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.functions import ACTOR_TIERS, PLAYER_TIERS, classify_tiers

PLAYER_STATIC = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
PLAYER_SEASON_FIELDS = ("season", "pts", "ast", "reb", "weight")
PLAYER_COLUMNS = (
    "player_name", *PLAYER_STATIC, "seasons", "scoring_class", "years_since_last_active", "is_active",
    "current_season",
)
ACTOR_FILM_FIELDS = ("film", "votes", "rating", "filmid")
ACTOR_COLUMNS = ("actorid", "actor", "films", "quality_class", "is_active", "year")


def _season_struct(df_cols=PLAYER_SEASON_FIELDS):
    return F.struct(*[F.col(c) for c in df_cols])


def players_backfill(player_seasons: DataFrame, end_season: int, from_season: int | None = None) -> DataFrame:
    """Every player snapshot from the player's first season, or ``from_season`` if later, to ``end_season``.

    Static attributes come from the earliest season row; the tier and ``years_since_last_active``
    from the latest row at or before the snapshot's season.
    """
    per_player = player_seasons.groupBy("player_name").agg(
        F.array_sort(F.collect_list(_season_struct())).alias("history"),
        F.min_by(F.struct(*[F.col(c) for c in PLAYER_STATIC]), F.col("season")).alias("static"),
        F.min("season").alias("first_season"),
    )
    snaps = per_player.select(
        "player_name",
        "static",
        "history",
        F.explode(F.sequence(F.greatest(F.col("first_season"), F.lit(from_season)), F.lit(end_season))).alias("current_season"),
    )
    so_far = F.filter(F.col("history"), lambda h: h["season"] <= F.col("current_season"))
    snaps = snaps.withColumn("seasons", so_far).withColumn("latest", F.element_at(F.col("seasons"), -1))
    return snaps.select(
        "player_name",
        *[F.col("static")[c].alias(c) for c in PLAYER_STATIC],
        "seasons",
        classify_tiers(F.col("latest.pts"), PLAYER_TIERS, "bad").alias("scoring_class"),
        (F.col("current_season") - F.col("latest.season")).cast("int").alias("years_since_last_active"),
        (F.col("latest.season") == F.col("current_season")).alias("is_active"),
        F.col("current_season").cast("int").alias("current_season"),
    )


def players_step(previous: DataFrame, season_rows: DataFrame, season: int) -> DataFrame:
    """Advance the player dimension to ``season`` from the previous snapshot and that season's rows.

    Static attributes come from the previous snapshot when present (the old value wins).
    """
    today = season_rows.filter(F.col("season") == season).select(
        "player_name", *[F.col(c).alias(f"_t_{c}") for c in PLAYER_STATIC], _season_struct().alias("_t_season"),
    )
    prev = previous.select(
        "player_name", *[F.col(c).alias(f"_p_{c}") for c in PLAYER_STATIC],
        F.col("seasons").alias("_p_seasons"), F.col("scoring_class").alias("_p_class"),
        F.col("years_since_last_active").alias("_p_years"), F.lit(True).alias("_p_in"),
    )
    joined = prev.join(today, "player_name", "full")
    played = F.col("_t_season").isNotNull()
    known = F.coalesce(F.col("_p_in"), F.lit(False))
    empty = F.array().cast(prev.schema["_p_seasons"].dataType)
    return joined.select(
        "player_name",
        *[F.when(known, F.col(f"_p_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in PLAYER_STATIC],
        F.when(played, F.concat(F.coalesce(F.col("_p_seasons"), empty), F.array(F.col("_t_season"))))
        .otherwise(F.col("_p_seasons")).alias("seasons"),
        F.when(played, classify_tiers(F.col("_t_season.pts"), PLAYER_TIERS, "bad"))
        .otherwise(F.col("_p_class")).alias("scoring_class"),
        F.when(played, F.lit(0)).otherwise(F.col("_p_years") + 1).cast("int").alias("years_since_last_active"),
        played.alias("is_active"),
        F.lit(season).cast("int").alias("current_season"),
    )


def actors_backfill(actor_films: DataFrame, end_year: int) -> DataFrame:
    """Every actor snapshot from the actor's first year to ``end_year``.

    The tier comes from the average rating of the actor's credits in the latest year, at or
    before the snapshot's year, that has any.
    """
    credit = F.struct(F.col("year"), F.col("filmid").alias("_k"), *[F.col(c) for c in ACTOR_FILM_FIELDS])
    per_actor = actor_films.groupBy("actorid").agg(
        F.min("actor").alias("actor"),
        F.array_sort(F.collect_list(credit)).alias("credits"),
        F.min("year").alias("first_year"),
    )
    snaps = per_actor.select(
        "actorid", "actor", "credits",
        F.explode(F.sequence(F.col("first_year"), F.lit(end_year))).alias("year"),
    )
    so_far = F.filter(F.col("credits"), lambda c: c["year"] <= F.col("year"))
    snaps = snaps.withColumn("_so_far", so_far).withColumn(
        "_latest_year", F.element_at(F.col("_so_far"), -1)["year"]
    )
    latest = F.filter(F.col("_so_far"), lambda c: c["year"] == F.col("_latest_year"))
    rated = F.filter(latest, lambda c: c["rating"].isNotNull())
    rating_sum = F.aggregate(rated, F.lit(0.0).cast("double"), lambda acc, c: acc + c["rating"].cast("double"))
    avg_rating = F.when(F.size(rated) > 0, rating_sum / F.size(rated))
    return snaps.select(
        "actorid", "actor",
        F.transform(F.col("_so_far"), lambda c: F.struct(*[c[f].alias(f) for f in ACTOR_FILM_FIELDS])).alias("films"),
        classify_tiers(avg_rating, ACTOR_TIERS, "bad").alias("quality_class"),
        (F.col("_latest_year") == F.col("year")).alias("is_active"),
        F.col("year").cast("int").alias("year"),
    )


def actors_step(previous: DataFrame, year_films: DataFrame, year: int) -> DataFrame:
    """Advance the actor dimension to ``year`` from the previous snapshot and that year's credits."""
    films = F.array_sort(F.collect_list(F.struct(F.col("filmid").alias("_k"), *[F.col(c) for c in ACTOR_FILM_FIELDS])))
    today = (
        year_films.filter(F.col("year") == year)
        .groupBy("actorid")
        .agg(F.min("actor").alias("_t_actor"), films.alias("_t_films"),
             F.avg(F.col("rating").cast("double")).alias("_t_avg"))
        .withColumn("_t_films", F.transform("_t_films", lambda c: F.struct(*[c[f].alias(f) for f in ACTOR_FILM_FIELDS])))
    )
    prev = previous.select(
        "actorid", F.col("actor").alias("_p_actor"), F.col("films").alias("_p_films"),
        F.col("quality_class").alias("_p_class"),
    )
    joined = prev.join(today, "actorid", "full")
    active = F.col("_t_films").isNotNull()
    empty = F.array().cast(prev.schema["_p_films"].dataType)
    return joined.select(
        "actorid",
        F.coalesce(F.col("_p_actor"), F.col("_t_actor")).alias("actor"),
        F.when(active, F.concat(F.coalesce(F.col("_p_films"), empty), F.col("_t_films")))
        .otherwise(F.col("_p_films")).alias("films"),
        F.when(active, classify_tiers(F.col("_t_avg"), ACTOR_TIERS, "bad")).otherwise(F.col("_p_class"))
        .alias("quality_class"),
        active.alias("is_active"),
        F.lit(year).cast("int").alias("year"),
    )


def actor_year_ratings(actor_films: DataFrame) -> DataFrame:
    """Per actor and year with credits: the year's films, their average rating and the tier."""
    films = F.array_sort(F.collect_list(F.struct(F.col("filmid").alias("_k"), *[F.col(c) for c in ACTOR_FILM_FIELDS])))
    per_year = actor_films.groupBy("actorid", "year").agg(
        F.count(F.lit(1)).alias("num_films"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"),
        films.alias("_films"),
    )
    return per_year.select(
        "actorid", F.col("year").cast("int").alias("year"), "num_films", "avg_rating", "total_votes",
        classify_tiers(F.col("avg_rating"), ACTOR_TIERS, "bad").alias("quality_class"),
        F.transform("_films", lambda c: F.struct(*[c[f].alias(f) for f in ACTOR_FILM_FIELDS])).alias("films"),
    )


def unnest_history(snapshot: DataFrame, keys: list[str], history: str) -> DataFrame:
    """One row per element of the history array, struct fields as columns; empty arrays give none."""
    return snapshot.select(*keys, F.inline(F.col(history)))


def history_ratio(snapshot: DataFrame, history: str, field: str) -> DataFrame:
    """Latest over first value of a history field; a first value of 0 counts as 1."""
    first = F.try_element_at(F.col(history), F.lit(1))[field]
    latest = F.try_element_at(F.col(history), F.lit(-1))[field]
    denominator = F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))
    return snapshot.withColumns({
        f"first_{field}": first,
        f"latest_{field}": latest,
        "improvement": latest.cast("double") / denominator,
    })
