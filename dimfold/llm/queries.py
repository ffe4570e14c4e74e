"""Jobs over the document tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import binary_codes, centroids, inner_products, language_id, license_scan, mixing, near_duplicates, packing, secret_scan, token_alignment, toxicity
from dimfold.llm import personal_data as pii
from dimfold.llm import repeated_passages as repeats
from dimfold.llm.tables import materialize, read

TOKENIZER = "word_bpe_49k.json"
#: The two tokenizers that are aligned.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts that score this much or more count as toxic.
TOXIC = 0.3
#: Share of votes from which a finding counts as a secret.
SECRET = 0.5


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """A model learned from the labelled documents, without the held-out quarter."""
    labels = read(spark, root, "labels").filter(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(read(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the documents is held out from training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.toxicity(docs, toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of sources by target weights takes from every document."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens cut into pieces of power-of-two length, with a checksum of each."""
    pieces = packing.pack(read(spark, root, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_secrets(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` with the forest's score; its examples are the findings whose format tells."""
    found = materialize(secret_scan.describe(secret_scan.candidates(docs), secret_scan.dictionary(docs)), "findings")
    return secret_scan.confirm(found, secret_scan.fit(secret_scan.label_by_format(found)))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate for a secret in every document, with its score and whether it counts as one."""
    judged = judged_secrets(read(spark, root, "documents"))
    return judged.select("doc_id", "ordinal", "value", "before", "score", (F.col("score") >= SECRET).alias("is_secret"))


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    return inner_products.top_inner_products(read(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a checksum of the rest."""
    left = repeats.remove_repeats(read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learned from four fifths of them."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = language_id.fit(docs.filter(~held_out))
    return language_id.languages(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, their checksum, and all spans."""
    found = pii.personal_data(read(spark, root, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(fixed), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest found, by cosine, of every fiftieth embedding among all others."""
    return binary_codes.nearest(read(spark, root, "embeddings"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes, and where it names them."""
    found = license_scan.licenses(read(spark, root, "documents"))
    named = F.array_distinct(F.transform("names", lambda n: n["label"]))
    quoted = F.transform("quotes", lambda q: q["label"])
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    score = F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("quotes", lambda q: q["score"])), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.get("names", F.lit(0))["start"].alias("first_word"),
                        F.get("names", F.size("names") - 1)["start"].alias("last_word"), listed(named).alias("base_labels"),
                        listed(F.array_union(named, quoted)).alias("labels"), score.alias("score"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding of 64 components after three rounds, with the clusters' inertia."""
    found = centroids.cluster(read(spark, root, "embeddings"))
    sums = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.assigned.agg(F.sum("distance").alias("inertia"))
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in found.centroids.tolist()]).cast("array<string>")
    # One row per cluster, at most as many as there are centroids.
    return found.assigned.join(F.broadcast(sums), "cluster").join(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.get(digests, F.col("cluster")).alias("centroid_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual its id pairs are."""
    found = token_alignment.align(read(spark, root, "documents"), tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate_links(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
