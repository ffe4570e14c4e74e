"""Property graphs: typed vertices and typed edges with JSON or map properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.session import shared_root


def vertices(df: DataFrame, identifier: Column, vertex_type: str, properties: Column) -> DataFrame:
    """One ``(identifier, type, properties)`` row per input row (deduplicate first)."""
    return df.select(identifier.alias("identifier"), F.lit(vertex_type).alias("type"), properties.alias("properties"))


def string_map(*members: tuple[str, Column]) -> Column:
    """A ``map<string,string>`` property bag; values are cast to text, NULLs stay NULL."""
    parts: list[Column] = []
    for name, value in members:
        parts += [F.lit(name), value.cast("string")]
    return F.create_map(*parts)


def edges(df: DataFrame, subject: Column, subject_type: str, obj: Column, object_type: str,
          edge_type: Column | str, properties: Column) -> DataFrame:
    """Typed directed edges with properties."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        subject.alias("subject_identifier"), F.lit(subject_type).alias("subject_type"),
        obj.alias("object_identifier"), F.lit(object_type).alias("object_type"),
        et.alias("edge_type"), properties.alias("properties"),
    )


#: Pairs that one task makes and aggregates; their memory is what bounds a task, not the rows they come from.
PAIRS_PER_TASK = 500_000


def cooccurrence_edges(df: DataFrame, member: str, group: str, side: str, measure: str,
                       same: str = "shares_team", different: str = "plays_against") -> DataFrame:
    """Edges between members sharing a group, the larger id as subject, aggregated over groups.

    The pairs come from an equi-join on the group with ``left > right``, so each pair of a group
    appears once; the output is quadratic in group size by definition.  Groups are therefore dealt over
    as many tasks as their pairs need.
    """
    members = df.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("n"))
    num_pairs = members.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    df = df.repartition(int(num_pairs // PAIRS_PER_TASK) + 1, group)
    left = df.select(F.col(group).alias("_g"), F.col(member).alias("_s"), F.col(side).alias("_ss"),
                     F.col(measure).alias("_sm"))
    right = df.select(F.col(group).alias("_g"), F.col(member).alias("_o"), F.col(side).alias("_os"),
                      F.col(measure).alias("_om"))
    pairs = left.join(right, "_g").filter(F.col("_s") > F.col("_o"))
    edge_type = F.when(F.col("_ss").eqNullSafe(F.col("_os")) & F.col("_ss").isNotNull(), F.lit(same)).otherwise(F.lit(different))
    # The join has each group's pairs together, so they are made distinct per group without a shuffle.
    per_group = pairs.groupBy("_g", "_s", "_o", edge_type.alias("edge_type")).agg(
        F.sum(F.coalesce(F.col("_sm").cast("double"), F.lit(0.0))).alias("_sm"),
        F.sum(F.coalesce(F.col("_om").cast("double"), F.lit(0.0))).alias("_om"))
    return per_group.groupBy(F.col("_s").alias("subject_player_id"), F.col("_o").alias("object_player_id"), "edge_type").agg(
        F.count(F.lit(1)).alias("num_games"), F.sum("_sm").alias("subject_points"), F.sum("_om").alias("object_points"))


def separation(rows: DataFrame, member: str, group: str, source: str) -> DataFrame:
    """Every ``member`` that shared groups link to ``source``: the fewest links and the member before it.

    ``degrees`` is 0 for the source, 1 for those who share a group with it, and so on; ``via`` is a
    linked member one step nearer.  Each step goes from the members reached last to their groups and on
    to the groups' members, so pairs of members never arise; a checkpoint keeps its plan short.
    """
    spark = rows.sparkSession
    shared_root(spark)  # registers the folder for checkpoints
    links = rows.select(member, group).dropna().distinct().checkpoint()
    last = spark.range(1).select(F.lit(source).alias(member), F.lit(0).alias("degrees"), F.lit(None).cast("string").alias("via"))
    reached, degrees = last, 0
    while not last.isEmpty():
        degrees += 1
        groups = links.join(last.select(member), member).groupBy(group).agg(F.min(member).alias("via"))
        near = links.join(groups, group).groupBy(member).agg(F.min("via").alias("via"))
        last = near.join(reached, member, "left_anti").select(member, F.lit(degrees).alias("degrees"), "via").checkpoint()
        reached = reached.unionAll(last)
    return reached
