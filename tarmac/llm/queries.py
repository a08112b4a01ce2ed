"""Queries over the corpus tables of a data folder, each the full result of one text operator."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_cnn,
    centroid_clusters,
    collocations,
    decontamination,
    license_scan,
    mixing,
    personal_data,
    quality_rules,
    repeated_text,
    simhash,
    toxicity,
    url_rules,
    warc,
)
from tarmac.llm.storage import new_folder, stored
from tarmac.llm.text import read_table, words
from tarmac.llm.training import is_held_out, score_column


def rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the keep decision of the strict policy for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_failed = ~quality_rules.passes(quality_rules.BASE_POLICY)
    return quality_rules.ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        quality_rules.passes(quality_rules.STRICT_POLICY).alias("kept"),
        "failed_rules",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and scores of personal data in every document."""

    def places(kind: personal_data.Kind) -> Column:
        return F.transform(kind.name, lambda span: F.concat_ws(":", F.lit(kind.name), span["start"], span["end"]))

    def joined(kinds: tuple[personal_data.Kind, ...]) -> Column:
        return F.array_join(F.concat(*map(places, kinds)), ",")

    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base, every = personal_data.BASE_KINDS, personal_data.KINDS
    return found.select(
        "doc_id",
        *[F.size(kind.name).cast("long").alias(f"n_{kind.name}") for kind in base],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(every).alias("spans"),
        F.array_max(F.transform(F.concat(*[kind.name for kind in every]), lambda span: span["score"])).alias("top_score"),
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives and returns what the archives say of them."""
    folder = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "page:(.*)>", 1).try_cast("long")

    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, warc.payload_digest(F.col("payload")))
        .otherwise(F.replace("payload_digest", F.lit("sha1:"), F.lit("")))
        .alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = byte_cnn.fit(docs, read_table(spark, data_dir, "labels"))
    return _predictions(docs.withColumn("score", score_column(model.score)), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return _predictions(docs.withColumn("score", score_column(model.score)), 0.5)


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most words of a benchmark item, with the item and its coverage."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of documents before it."""
    return repeated_text.summarize_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents").select("lang", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL, and the rule that decided."""
    judged = url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance from the centroid, and what the clusters cost."""
    found, centroids = centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    costs = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    own = [costs.get(cluster, 0) for cluster in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        centroid_clusters.by_cluster(own).cast("long").alias("cluster_inertia"),
        F.lit(sum(own)).cast("long").alias("inertia"),
        centroid_clusters.by_cluster(digests).cast("string").alias("centroid_sha256"),
    )
