"""The corpus jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    centroids,
    chat,
    context_tree,
    decontamination,
    edit_fingerprints,
    exact_dedup,
    language,
    near_dedup,
    packing,
    pii,
    quality,
    ranked_search,
    text_blocks,
    unigram,
    warc,
)
from ledgerflow.workspace import new_workspace

#: Kinds of personal data whose spans are counted, in the order of the digests.
BASE_KINDS = ("email", "ip", "card", "phone")


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is in the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return with_crc(packing.pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def with_crc(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum instead of their token ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = F.col("contamination")
    items = F.concat_ws(",", F.array_sort(F.transform(found["items"], lambda i: i.cast("string"))))
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontamination.is_contaminated(found).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of the documents with an equal text stays."""
    return exact_dedup.exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = language.train_language_network(documents.filter(~held_out("doc_id", 4)))
    found = language.identify_languages(documents.select("doc_id", "text"), network)
    return found.select(
        "doc_id",
        held_out("doc_id", 4).alias("held_out"),
        F.col("language.label").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, as digests and as text."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = pii.personal_data(documents, "spans").select("doc_id", "spans")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.train_quality_model(documents, labels.filter(~held_out("doc_id", 4)))
    return quality.score_quality(documents, model, "score").select(
        "doc_id",
        held_out("doc_id", 4).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each document by a byte context tree and by word frequencies."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    whole = text_blocks.text_blocks(documents.withColumn("learn", ~held_out("doc_id", 7)))
    return unigram.score_blocks(whole, context_tree.score_blocks(whole)).select(
        "doc_id",
        held_out("doc_id", 7).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("carried").alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation say, read back from them."""
    return chat.read_back(chat.format_conversations(conversations))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as an archive record, read back from the archives."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = new_workspace(spark, "warc")
    index = warc.write_archives(warc.revisits(pages), folder, "2024-01-01T00:00:00Z")
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def edited_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how close it is to those of an edited text and of the next document."""
    return edit_fingerprints.edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids for each embedding, after three rounds."""
    vectors = centroids.integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return centroids.with_inertia(*centroids.cluster_vectors(vectors, centroids.first_centroids(vectors)))


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item, best first."""
    documents, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search.rank_documents(documents, items)
