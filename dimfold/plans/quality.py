"""Data-quality jobs: declared keys, required columns and value domains of the raw tables, keys without
a parent row, and a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dimfold.session import output_path
from dimfold.sources import writers
from dimfold.sources.constraints import Reference, Rule, constraint_report, raise_on_not_null, reference_report, unmatched_keys
from dimfold.sources.profile import profile_columns
from dimfold.sources.tables import read_table

# Declared rules of the raw tables: primary keys, required columns and value domains.
RULES = [
    Rule("teams", "key", ("team_id",)),
    Rule("games", "key", ("game_id",)),
    Rule("game_details", "key", ("game_id", "team_id", "player_id")),
    Rule("devices", "key", ("device_id",)),
    Rule("player_seasons", "key", ("player_name", "season")),
    Rule("ip_locations", "key", ("ip",)),
    Rule("player_seasons", "not_null", ("player_name",)),
    Rule("player_seasons", "not_null", ("season",)),
    Rule("games", "not_null", ("game_id",)),
    Rule("game_details", "domain", ("start_position",), ("F", "C", "G")),
    Rule("games", "domain", ("game_status_text",), ("Final", "PPD")),
]


def constraint_violation_report(spark: SparkSession, root: str, rules: list[Rule] = RULES,
                                fail_on_not_null: bool = True) -> DataFrame:
    """Write the report (one row per rule) and fail the run when a NOT NULL rule is violated."""
    tables = {name: read_table(spark, root, name) for name in {r.table for r in rules}}
    report = writers.overwrite(constraint_report(tables, rules), output_path(spark, root, "constraint_report"))
    if fail_on_not_null:
        raise_on_not_null(report)
    return report


# Keys that jobs join on, and the table each must point to.
REFERENCES = [
    Reference("web_events", ("device_id",), "devices"),
    Reference("request_log", ("ip",), "ip_locations"),
    Reference("games", ("home_team_id",), "teams", ("team_id",)),
    Reference("games", ("visitor_team_id",), "teams", ("team_id",)),
    Reference("game_details", ("game_id",), "games"),
    Reference("match_details", ("match_id",), "matches"),
    Reference("medal_awards", ("match_id", "player_gamertag"), "match_details"),
]


def orphan_key_report(spark: SparkSession, root: str, references: list[Reference] = REFERENCES) -> DataFrame:
    """Rows whose key is missing or points to no row of its parent table, which inner joins drop silently.

    The keys themselves are written to the table ``orphan_keys`` with the number of rows that have them.
    """
    found = [unmatched_keys(read_table(spark, root, r.table), read_table(spark, root, r.parent), r) for r in references]
    written = writers.overwrite(reduce(DataFrame.unionAll, found), output_path(spark, root, "orphan_keys"), ["table_name"])
    return reference_report(written, references)


RAW_TABLES = ("web_events", "devices", "request_log", "ip_locations", "player_seasons", "actor_films", "teams", "games",
              "game_details", "matches", "match_details", "medal_awards")


def table_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and distinct values, the top value's share and the range of every raw column."""
    return profile_columns({name: read_table(spark, root, name) for name in RAW_TABLES})
