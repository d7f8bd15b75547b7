"""Each operator applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from . import centroids, decisionlist, decontaminate, licenses, maintext, mixture, secretscan, simhash, tokenfiles, toxicity, urlfilter
from .frames import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words that benchmark passages cover, the items found, and whether it is contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    n_hit = decontaminate.hit_words(F.col("hit_runs"))
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_words"), n_hit).alias("contaminated"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and report each one's place and checksum."""
    path = scratch_path(spark, "token-files")
    tokenfiles.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return tokenfiles.with_checksums(tokenfiles.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its shape counts and whether the base rule and the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = decisionlist.fit(docs, read_table(spark, tables_dir, "labels"))
    judged = decisionlist.judge(docs, rules, keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    sizes, pieces = mixture.mix(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("taken"))
    joined = sizes.join(taken, "row", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its toxicity score; one document in five is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), usable=~held_out)
    scored = toxicity.score_texts(docs, network, keep=["doc_id"], name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page its main text."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    out = maintext.extract_main_text(pages, keep=["page_id", "url"])
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the secrets found, as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secretscan.find_secrets(docs, keep=["doc_id"])
    base = [r.kind for r in secretscan.BASE_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{k}") for k in base]
    own = F.filter("secrets", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *counts, F.sha2(listed(own).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the known licence sentences in it and the licences they make up."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"])


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page the rule for its URL and whether the URL is allowed or blocked."""
    return urlfilter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), keep=["page_id"])


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector its cluster of 16, its squared distance, the inertia of its cluster and of all, and its centroid's digest."""
    vectors = centroids.integer_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding", 64, 64)
    clustered, centres = centroids.cluster_vectors(vectors)
    own = [(i, ",".join(map(str, c))) for i, c in enumerate(centres.tolist())]
    digests = spark.createDataFrame(own, "number int, components string")
    inertia = clustered.groupBy(F.col("cluster").alias("number")).agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid.
    facts = inertia.join(digests, "number").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    joined = clustered.join(F.broadcast(facts), F.col("cluster") == F.col("number"))
    digest = F.sha2(F.col("components").cast("binary"), 256)
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest id among the documents with near fingerprints."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
