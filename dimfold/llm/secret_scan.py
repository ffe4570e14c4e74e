"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything runs as DataFrame operations and Spark ML.  A candidate is a long run of key characters
with a digit in it, or any value assigned to the name of a credential.  The forest judges its length,
its character transitions, how much of it the dictionary covers, whether it is part of a path or
refers to a value kept elsewhere, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "[A-Za-z0-9+/_-]"
_RUN = rf"(?<!{_KEY})(?=[A-Za-z+/_-]*+[0-9]){_KEY}{{16,}}+={{0,2}}"
#: Characters kept on each side of a candidate.
BESIDE = 48
#: Words that announce a credential.
KEYWORDS = "(?i)(password|passwd|pwd|secret|token|api_?key|access_?key|auth(?!or(?!i[sz]))|credential|bearer)"
#: A name with such a word in it, and all that stands between it and the value assigned to it.
_ASSIGNMENT = rf"""(?<!{_KEY})(?={_KEY}++["'\]]*+[ \t]*+[:=])(?={_KEY}*?{KEYWORDS}){_KEY}++["'\]]*+[ \t]*+(?:=>|[:=]++)[ \t]*+(?i:(?:bearer|basic)[ \t]++)?+["']?"""
#: In quotes all up to the closing one, else all up to a space, without punctuation at the end.
_VALUE = r"""(?:(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|[^\s"']*[^\s"'.,;:)\]}])"""
CANDIDATE = f"{_ASSIGNMENT}{_VALUE}|{_RUN}"
#: Values that only stand for another: variables, calls, placeholders and constants.
REFERENCE = r"^(?:\$?\{.*|\$\(?[A-Za-z_]+\)?|%\(?[a-z_]*\)?s?|<.*>|[*.x]+|[A-Za-z_.]+[(\[].*|(?i:none|null|nil|true|false|undefined|str|string))$"
#: Prefixes that providers give their keys.
ISSUED = "^(AKIA|ASIA|ghp_|gho_|glpat-|xox[abp]-|sk_live_|rk_live_)"
#: A word belongs to the dictionary if it stands in this share of all documents.
COMMON = 0.001
FEATURES = ["length", "digits", "capitals", "distinct", "transitions", "symbols", "hexadecimal", "issued", "dictionary", "reference", "path",
            "announced", "assigned"]
#: Labelled findings that training may use; all if there are fewer.
MOST_EXAMPLES = 20_000
REPLACEMENT = "<secret>"
#: Shorter secrets are replaced only where they stand alone, not inside words.
ALONE = 16


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ordinal`` (from 0 in its text), ``value``, ``before`` and ``after`` of every
    candidate in every whole text.  Null and empty texts have none."""
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("matches")).filter(F.size("matches") > 0)
    # The text between matches is what splitting by the same pattern leaves.
    parts = found.select("doc_id", "matches", F.split("text", CANDIDATE).alias("parts"))
    each = parts.select("doc_id", "parts", F.posexplode("matches").alias("ordinal", "match"))
    # An assignment's match begins with the name, which belongs to the text before the value.
    each = each.withColumn("name", F.regexp_extract("match", f"^({_ASSIGNMENT})(?=.)", 1))
    return each.select("doc_id", "ordinal", F.expr("substring(match, length(name) + 1)").alias("value"),
                       F.right(F.concat(F.get("parts", F.col("ordinal")), "name"), F.lit(BESIDE)).alias("before"),
                       F.left(F.get("parts", F.col("ordinal") + 1), F.lit(BESIDE)).alias("after"))


def _count(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)).cast("double")


def dictionary(docs: DataFrame) -> DataFrame:
    """Every ``word`` that stands in a share of ``COMMON`` of all ``docs`` or more, outside candidates.

    Words are counted over whole texts, once in each.
    """
    texts = docs.filter("text is not null").select(F.regexp_replace("text", CANDIDATE, " ").alias("text"))
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))).alias("word")).filter(F.length("word") >= 3)
    total = docs.agg(F.count("text").alias("total"))
    return words.groupBy("word").count().join(F.broadcast(total), F.col("count") >= COMMON * F.col("total")).select("word")


def describe(found: DataFrame, common: DataFrame) -> DataFrame:
    """``found`` with the columns ``FEATURES``, all numbers; ``common`` has each ``word`` of the dictionary."""
    values = found.select("value").distinct()
    words = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))
    covered = (values.select("value", F.explode(words).alias("word")).join(common, "word")
               .groupBy("value").agg(F.sum(F.length("word")).alias("covered")))
    near, named = F.right("before", F.lit(24)), F.col("before").rlike(f"{_ASSIGNMENT}$")
    length = F.length("value").cast("double")
    return found.join(covered, "value", "left").withColumns({
        "length": length,
        "digits": _count("[0-9]") / length,
        "capitals": _count("[A-Z]") / length,
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / length,
        "transitions": _count("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])") / length,
        "symbols": _count("[^A-Za-z0-9]") / length,
        "hexadecimal": F.col("value").rlike("^[0-9a-f]*[a-f][0-9a-f]*$").cast("double"),
        "issued": F.col("value").rlike(ISSUED).cast("double"),
        "dictionary": F.coalesce("covered", F.lit(0)) / length,
        "reference": F.col("value").rlike(REFERENCE).cast("double"),
        "path": (_count("/") + F.col("before").rlike(r"([/\\]|://\S*)$").cast("double")),
        "announced": (near.rlike(KEYWORDS) | named).cast("double"),
        "assigned": (near.rlike(r"[=:]\s*[\"']?$") | named).cast("double"),
    }).drop("covered")


def label_by_format(found: DataFrame) -> DataFrame:
    """Findings of ``describe`` whose format alone tells what they are, with ``label``.

    1: keys with a provider's prefix and values assigned to a credential's name.  0: plain numbers,
    paths and addresses, and what is assigned to such a name but is a word of the dictionary or refers
    to another value.  Others are left out, as are numbers assigned to such a name (a limit or a PIN).
    """
    named = (F.col("announced") == 1) & (F.col("assigned") == 1)
    empty = (F.col("reference") == 1) | (F.col("dictionary") == 1)
    secret = (F.col("issued") == 1) | (named & ~empty & (F.col("digits") < 1))
    harmless = F.when(named, empty).otherwise(
        (F.col("digits") == 1) | (F.col("path") > 1) | F.col("after").startswith("@") | (F.col("dictionary") > 0.6))
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).filter("label is not null")


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def fit(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A forest trained on ``labelled`` findings (``FEATURES`` and ``label``); None without any."""
    examples = labelled.select("label", *FEATURES).orderBy(F.xxhash64("value", "before", "label")).limit(MOST_EXAMPLES)
    if examples.isEmpty():
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=11, maxMemoryInMB=64).fit(_assembled(examples))


def confirm(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``found`` with ``score``, the share of the forest's votes for a secret; without a model, 0."""
    if model is None:
        return found.withColumn("score", F.lit(0.0))
    if model.numClasses < 2:  # all examples were harmless
        return found.withColumn("score", F.lit(0.0))
    judged = model.transform(_assembled(found))
    return judged.withColumn("score", vector_to_array("probability")[1]).select(*found.columns, "score")


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every ``value`` that ``findings`` has for a doc_id replaced in its text."""
    secrets = findings.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("value").alias("_found"))
    # Longest first, so that a secret that is part of another does not break it up.
    ordered = F.transform(F.reverse(F.array_sort(F.transform("_found", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))))), lambda x: x["v"])
    # Neither inside a word nor inside an earlier replacement.
    alone = lambda v: F.concat(F.lit(r"(?<![\p{L}\p{N}<])\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    clean = F.aggregate(ordered, F.col("text"), lambda text, v: F.when(F.length(v) < ALONE, F.regexp_replace(text, alone(v), F.lit(REPLACEMENT)))
                        .otherwise(F.replace(text, v, F.lit(REPLACEMENT))))
    joined = docs.join(secrets, docs.doc_id.eqNullSafe(secrets["_doc"]), "left")
    return joined.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
