"""Column expressions: tiers, referrer classes, minutes, bitmasks, JSON objects, strict instants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tiers of the player dimension: points per game above 20, 15 and 10; anything else is 'bad'.
PLAYER_TIERS = ((20.0, "star"), (15.0, "good"), (10.0, "average"))
# Quality tiers of the actor dimension: average film rating above 8, 7 and 6; anything else is 'bad'.
ACTOR_TIERS = ((8.0, "star"), (7.0, "good"), (6.0, "average"))

# Referrer classes: the first rule whose text occurs in the referrer (case-sensitive) names it.
REFERRER_RULES = (
    ("linkedin", "Linkedin"),
    ("t.co", "Twitter"),
    ("google", "Google"),
    ("lnkd", "Linkedin"),
    ("kestrelworks", "On Site"),
)

# Last 32 days of a bitmask whose bit 32 is the as-of day itself.
LOW_32 = 0xFFFFFFFF
# Days D-1..D-7 and D-8..D-14 inside the low 32 bits.
WEEK_MASK = 0xFE000000
PREVIOUS_WEEK_MASK = 0x01FC0000


def classify_tiers(value: Column, tiers: Sequence[tuple[float, str]], default: str | None) -> Column:
    """First threshold the value strictly exceeds names the tier; NULL and the rest get ``default``."""
    out = None
    for threshold, label in tiers:
        cond = value > F.lit(threshold)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def classify_referrer(referrer: Column, rules: Sequence[tuple[str, str]] = REFERRER_RULES) -> Column:
    """Label a referrer by the first rule whose text it contains; other values pass through."""
    out = None
    for needle, label in rules:
        cond = F.coalesce(referrer.contains(needle), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(referrer)


def decimal_minutes(text: Column) -> Column:
    """``mm``, ``mm:ss`` or ``mm:ss:..`` to minutes as a double; anything else is NULL."""
    pattern = r"^([0-9]+)(:([0-9]+)(:.*)?)?$"
    minutes = F.regexp_extract(text, pattern, 1).cast("double")
    seconds_text = F.regexp_extract(text, pattern, 3)
    seconds = F.when(seconds_text == "", F.lit(0.0)).otherwise(seconds_text.cast("double"))
    return F.when(text.rlike(pattern), minutes + seconds / F.lit(60.0))


def datelist_bits(dates: Column, as_of: Column) -> Column:
    """Bitmask of the last 32 days: a date k days before ``as_of`` sets bit ``32 - k`` (k = 0..31).

    Bits combine by OR, so repeated dates never carry into a neighbouring bit.
    """
    recent = F.filter(dates, lambda d: F.datediff(as_of, d).between(0, 31))
    return F.aggregate(
        recent,
        F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(F.pow(F.lit(2.0), F.lit(32) - F.datediff(as_of, d)).cast("long")),
    )


def activity_flags(bits: Column, include_today: bool = False) -> dict[str, Column]:
    """Monthly and weekly activity read from the low 32 bits.

    By default the as-of day itself (bit 32) is not counted, so the windows cover days D-1..D-31,
    D-1..D-7 and D-8..D-14.  With ``include_today`` the mask is shifted right by one first, so
    they cover D..D-31, D..D-6 and D-7..D-13.
    """
    source = F.shiftright(bits, 1) if include_today else bits
    low = source.bitwiseAND(F.lit(LOW_32))
    l32 = F.bit_count(low).cast("int")
    l7 = F.bit_count(low.bitwiseAND(F.lit(WEEK_MASK))).cast("int")
    return {
        "l32": l32,
        "l7": l7,
        "monthly_active": l32 > 0,
        "weekly_active": l7 > 0,
        "weekly_active_previous_week": low.bitwiseAND(F.lit(PREVIOUS_WEEK_MASK)) != 0,
    }


def bits_from_days(days_since: Column) -> Column:
    """The bit of one activity row ``days_since`` days before the as-of day (0 when out of range)."""
    in_range = days_since.between(0, 31)
    return F.when(in_range, F.pow(F.lit(2.0), F.lit(32) - days_since).cast("long")).otherwise(F.lit(0).cast("long"))


def json_object(*members: tuple[str, Column]) -> Column:
    """JSON object text with the given members in order; NULL members are kept as ``null``."""
    return F.to_json(
        F.struct(*[value.alias(name) for name, value in members]),
        {"ignoreNullFields": "false"},
    )


# Text form of an instant in the raw stream: milliseconds and a literal Z.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_strict_instant(text: Column) -> Column:
    """The UTC instant of text shaped exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ``; NULL for anything else."""
    parsed = F.try_to_timestamp(text, F.lit(INSTANT_FORMAT))
    return F.when(text.rlike(INSTANT_PATTERN), parsed)


def text_digest(*columns: str) -> Column:
    """SHA-256 (32 bytes) of text columns together; equal only if every text is, with NULL unlike ''."""
    # The length before each text keeps texts apart that only differ in where one ends.
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))
