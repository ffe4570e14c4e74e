"""Mix sources to target weights: whole copies plus a Pareto order sample of each source.

A source that must supply ``m`` times its size gives every document ``floor(m)`` certain copies.
The rest of its target comes from a fixed-size sample without replacement: each document gets a
random number U, its odds U / (1 - U) are divided by its inclusion odds p / (1 - p), and the
documents of smallest quotient are taken until their words fill what is left.  Inclusion odds grow with
a document's size, so the sample's words vary little from one seed to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.tables import materialize
from dimfold.operators.joins import join_dimension

#: No source gives more than this many times its own size.
MOST_COPIES = 3
#: Slices of the unit interval in which a source's words are summed to find where its sample ends.
SLICES = 1 << 14
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words) from one row per source.

    Sources in order of code points, null last, weigh 1, 2, 3 and so on in turn and share the sum of
    all sizes.  A target stops at ``MOST_COPIES`` times its source's size, and what it leaves is
    shared by weight among the others until none is above.  There is one row per source, not per
    document, so this small table is ordered as a whole.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double")).withColumn(
        "most", MOST_COPIES * F.col("source_size").cast("double"))
    # A level L gives each source min(most, L * weight).  In order of most / weight, the sources
    # that stop come first, and L follows from what they leave.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum(F.col("source_size").cast("double")).over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    filled = weighed.withColumns({"level": level, "position": F.row_number().over(filling)})
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("position", "level"))).over(Window.partitionBy())
    filled = filled.withColumn("common", first["level"])
    return filled.select(*sizes.columns, F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with ``size`` (words of its text), ``source_size``, ``target`` (its source's, in
    words) and ``copies``, how often the mix takes the document; these replace columns of the same
    names.

    A null or empty text has size 0; it counts for no target and gets its source's certain copies.
    A null source is a source of its own.  The random numbers are hashes of doc_id and text, so
    reruns agree; rows that are equal in both are taken or left together.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = {
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),  # joins a null source too
        "size": F.regexp_count(text, F.lit(_WORD)).cast("long"),
        "_uniform": (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52),
    }
    sized = materialize(docs.select("source", *[c.alias(name) for name, c in measured.items()]), "sizes")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sums = sized.groupBy("_source", "source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size").cast("double") ** 2).alias("_squares"))
    need = (share - F.floor(share)) * F.col("source_size")
    targets = materialize(source_targets(sums).withColumns({
        "_certain": F.floor(share), "_need": need, "_per_word": F.when(F.col("_squares") > 0, need / F.col("_squares")).otherwise(0.0)}), "targets")

    # With inclusion in proportion to size, the expected words are those needed.  x / (1 + x) keeps the
    # order of the quotients and maps them to the unit interval, where slices can sum them.
    inclusion = F.least(F.col("_per_word") * F.col("size"), F.lit(1 - 2.0 ** -20))
    quotient = F.col("_uniform") / (1 - F.col("_uniform")) * (1 - inclusion) / inclusion
    rank = F.when(inclusion > 0, quotient / (1 + quotient)).otherwise(1.0)
    slice_ = F.least(F.floor(rank * SLICES), F.lit(SLICES - 1))
    ranked = join_dimension(sized.drop("source"), targets.select("_source", "_per_word", "_need"), "_source").filter("_need > 0").select(
        "_source", "size", "_need", rank.alias("_rank"), slice_.alias("_slice"))
    upto = Window.partitionBy("_source").orderBy("_slice")
    slices = ranked.groupBy("_source", "_slice").agg(F.sum("size").alias("words"), F.max("_need").alias("_need")).withColumn("_upto", F.sum("words").over(upto))
    ends = slices.filter("_upto >= _need").groupBy("_source").agg(F.min(F.struct("_slice", (F.col("_upto") - F.col("words")).alias("before"))).alias("_end"))

    # Within the slice where the sample ends, a document is taken while that brings the sum nearer.
    order = Window.partitionBy("_source").orderBy("_rank")
    inside = ranked.join(ends, "_source").filter("_slice = _end._slice").withColumn("_upto", F.col("_end.before") + F.sum("size").over(order))
    cuts = inside.groupBy("_source").agg(F.max(F.when(F.col("_upto") - F.col("_need") <= F.col("size") / 2, F.col("_rank"))).alias("_last"),
                                         F.max(F.col("_end._slice") / SLICES).alias("_begin"))
    cut = F.coalesce("_last", F.col("_begin") - 2.0 ** -60, F.lit(-1.0))
    bounds = materialize(targets.drop("source", "_squares").join(cuts, "_source", "left").withColumn("_cut", cut), "cuts")
    taken = (inclusion > 0) & (rank <= F.col("_cut"))
    # One row per source: broadcast where their count allows, so that texts stay where they are.
    return join_dimension(docs.withColumns(measured), bounds, "_source").select(
        *docs.columns, "size", "source_size", "target", (F.col("_certain") + taken.cast("long")).alias("copies"))
