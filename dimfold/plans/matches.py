"""Arena-shooter match jobs: the co-bucketed star join, leaderboards and player summaries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators.dedup import distinct_rows
from dimfold.operators.joins import join_dimension, with_best
from dimfold.session import output_path, table_name
from dimfold.sources import writers
from dimfold.sources.tables import read_table

BUCKETS = 16
STAR_COLUMNS = ("match_id", "mapid", "map_name", "playlist_id", "completion_date", "player_gamertag",
                "player_total_kills", "player_total_deaths", "medal_id", "classification", "count")


def bucket_match_tables(spark: SparkSession, root: str, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Write match details, matches and medal awards as tables bucketed by match id."""
    sources = {
        "match_details": read_table(spark, root, "match_details").select(
            "match_id", "player_gamertag", "player_total_kills", "player_total_deaths"),
        "matches": read_table(spark, root, "matches").select(
            "match_id", "mapid", "map_name", "playlist_id", "completion_date"),
        "medal_awards": read_table(spark, root, "medal_awards").select(
            "match_id", "player_gamertag", "medal_id", "classification", "count"),
    }
    return {
        name: writers.write_bucketed(df, table_name(root, name), output_path(spark, root, "bucketed", name), "match_id", buckets)
        for name, df in sources.items()
    }


def star_join(details: DataFrame, matches: DataFrame, medals: DataFrame) -> DataFrame:
    """Match players x matches x medal awards at match-player-medal grain (inner joins)."""
    awards = medals.withColumnsRenamed({"match_id": "_match", "player_gamertag": "_player"})
    # As a second join key the gamertag would ask for a shuffle on both keys.  A match has few players,
    # so it is compared within the join on the match id, which the buckets already co-locate.
    same_player = F.coalesce(F.col("player_gamertag") == F.col("_player"), F.lit(False))
    # Sort-merge joins keep the bucketed layout (a broadcast would ignore it).
    j = details.join(matches.hint("merge"), "match_id").join(
        awards.hint("merge"), (F.col("match_id") == F.col("_match")) & same_player)
    return j.select(*STAR_COLUMNS)


def match_star_join(spark: SparkSession, root: str) -> DataFrame:
    """The wide match-player-medal table from three co-bucketed tables, joined without reshuffling."""
    t = bucket_match_tables(spark, root)
    return star_join(t["match_details"], t["matches"], t["medal_awards"])


def date_match_tables(spark: SparkSession, root: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Write finished matches partitioned by completion date, with buckets by match id inside each date,
    and the distinct match details in the same buckets."""
    finished = read_table(spark, root, "matches").filter(F.col("completion_date").isNotNull()).select(
        "match_id", F.to_date("completion_date").alias("match_date"))
    details = _details(spark, root).select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths")
    return tuple(writers.write_bucketed(df, table_name(root, name), output_path(spark, root, "bucketed", name), "match_id", buckets, partition_by)
                 for name, df, partition_by in (("matches_by_date", finished, ["match_date"]), ("distinct_match_details", details, [])))


def daily_player_stats(matches: DataFrame, details: DataFrame, match_date: datetime.date | None = None) -> DataFrame:
    """Matches, kills and deaths per player and date, of one ``match_date`` or of all.

    The two tables join on their common buckets without a shuffle, and a date reads only its partition.
    """
    if match_date is not None:
        matches = matches.filter(F.col("match_date") == F.lit(match_date))
    # Match and player come together in the join's partitions, so distinct matches need no shuffle of their own.
    per_match = details.join(matches.hint("merge"), "match_id").groupBy("match_id", "match_date", "player_gamertag").agg(
        F.sum(F.col("player_total_kills").cast("long")).alias("kills"), F.sum(F.col("player_total_deaths").cast("long")).alias("deaths"))
    return per_match.groupBy("match_date", "player_gamertag").agg(
        F.count(F.lit(1)).alias("num_matches"), F.sum("kills").alias("total_kills"), F.sum("deaths").alias("total_deaths"))


def match_date_player_stats(spark: SparkSession, root: str, match_date: datetime.date | None = None) -> DataFrame:
    """Daily kills and deaths per player; for one date, from the tables that an earlier run laid out."""
    names = [table_name(root, name) for name in ("matches_by_date", "distinct_match_details")]
    if match_date is not None and all(spark.catalog.tableExists(n) for n in names):
        return daily_player_stats(*map(spark.table, names), match_date)
    return daily_player_stats(*date_match_tables(spark, root), match_date)


def _details(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "match_details"))


def top_average_kills(spark: SparkSession, root: str) -> DataFrame:
    """The player(s) with the highest average kills per match."""
    per_match = _details(spark, root).groupBy("player_gamertag", "match_id").agg(
        F.sum("player_total_kills").alias("kills"))
    per_player = per_match.groupBy("player_gamertag").agg(
        F.avg(F.col("kills").cast("double")).alias("avg_kills_per_match"),
        F.count(F.lit(1)).alias("num_matches"))
    return with_best(per_player, "avg_kills_per_match")


def top_playlist(spark: SparkSession, root: str) -> DataFrame:
    """The playlist(s) with the most matches."""
    per = read_table(spark, root, "matches").groupBy("playlist_id").agg(F.count_distinct("match_id").alias("num_matches"))
    return with_best(per, "num_matches")


def top_map(spark: SparkSession, root: str) -> DataFrame:
    """The map(s) with the most matches, with the map name."""
    per = read_table(spark, root, "matches").groupBy("mapid").agg(
        F.max("map_name").alias("map_name"), F.count_distinct("match_id").alias("num_matches"))
    return with_best(per, "num_matches")


def top_map_by_medal_class(spark: SparkSession, root: str, classification: str = "KillingSpree") -> DataFrame:
    """The map(s) where players earned the most medals of one class."""
    medals = read_table(spark, root, "medal_awards").filter(F.col("classification") == classification)
    maps = read_table(spark, root, "matches").select("match_id", "mapid", "map_name")
    per = join_dimension(medals, maps, "match_id").groupBy("mapid").agg(
        F.max("map_name").alias("map_name"), F.sum(F.col("count").cast("long")).alias("total_medals"))
    return with_best(per, "total_medals")


def player_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Career matches, wins, kills, deaths, assists and kill-death ratio per gamertag."""
    d = _details(spark, root)
    out = d.groupBy("player_gamertag").agg(
        F.count_distinct("match_id").alias("num_matches"),
        F.count_distinct(F.when(F.col("did_win") == 1, F.col("match_id"))).alias("wins"),
        F.sum(F.col("player_total_kills").cast("long")).alias("total_kills"),
        F.sum(F.col("player_total_deaths").cast("long")).alias("total_deaths"),
        F.sum(F.col("player_total_assists").cast("long")).alias("total_assists"),
    )
    return out.withColumn(
        "kd_ratio", F.when(F.col("total_deaths") != 0, F.col("total_kills") / F.col("total_deaths")).cast("double"))


def layout_size_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and files of the same data written unsorted and sorted within partitions.

    Sorting low-cardinality columns first inside each partition gives long runs that
    dictionary and run-length encoding compress well.
    """
    from dimfold.plans.layout import compare_layouts

    events = read_table(spark, root, "web_events").withColumn("event_date", F.to_date("event_time"))
    details = read_table(spark, root, "match_details").join(
        read_table(spark, root, "matches").select("match_id", "playlist_id", "mapid"), "match_id")
    return compare_layouts({
        "web_events": (events, ["event_date"], ["host", "event_time"]),
        "match_details": (details, ["playlist_id"], ["mapid", "match_id"]),
    })


def playlist_kill_leaders(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per playlist, the ``k`` players with the most kills (ties by gamertag)."""
    from dimfold.operators.analytics import top_per_group

    details = _details(spark, root).select("match_id", "player_gamertag", "player_total_kills")
    playlists = read_table(spark, root, "matches").select("match_id", "playlist_id")
    per = details.join(playlists, "match_id").groupBy("playlist_id", "player_gamertag").agg(
        F.sum(F.col("player_total_kills").cast("long")).alias("total_kills"))
    top = top_per_group(per, ["playlist_id"], [F.col("total_kills").desc(), F.col("player_gamertag").asc()], k)
    return top.select("playlist_id", F.col("rank").cast("int").alias("rank"), "player_gamertag", "total_kills")
