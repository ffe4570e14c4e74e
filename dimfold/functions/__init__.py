"""Column expressions shared by the operators; all are Spark built-ins, evaluated JVM-side."""

from dimfold.functions.exprs import (
    ACTOR_TIERS,
    PLAYER_TIERS,
    REFERRER_RULES,
    activity_flags,
    bits_from_days,
    classify_referrer,
    classify_tiers,
    datelist_bits,
    decimal_minutes,
    json_object,
    parse_strict_instant,
    text_digest,
)
