"""Jobs that run the corpus operators on the tables in a data directory and return compact, verifiable results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, greatest, lit, sha2, size

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.jaccard import jaccard_groups
from ledgerloom.llm.language import fit_languages, identify_language
from ledgerloom.llm.mixing import cyclic_weights, plan_mix
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ledgerloom.llm.warc import index_pages, read_archives, write_archives
from ledgerloom.llm.wrappers import extract_main_text
from ledgerloom.sources.tables import table_path
from ledgerloom.storage import new_scratch_path

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, load_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_groups(
        load_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a hash of the remaining text."""
    return remove_repeats(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a corpus-sized mix, with at most three epochs per source."""
    mix_plan = plan_mix(
        load_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a ten-word benchmark window, with a hash of the matched item ids."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, load_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: datetime = datetime(2024, 11, 29),
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the page index."""
    archive_dir = out_dir or new_scratch_path(spark, "warc")
    write_archives(
        load_corpus_table(spark, data_dir, "pages"), archive_dir, captured_at
    )
    index = index_pages(read_archives(spark, archive_dir))
    return index.withColumns(
        {name: col(name).cast("long") for name in ("page_id", "refers_to")}
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count language switches, using a model trained on two thirds of them."""
    docs = load_corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(_assign_fold(3) != 1))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (_assign_fold(3) == 1).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        greatest(size("lang_spans") - 1, lit(0)).alias("n_switches"),
    )
