"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous one's full output.

A stage takes the Spark session, the documents and the data directory, which also contains ``labels`` and
``benchmark``. Every stage except the last preserves its input columns, including any extra ones.
All stages return an empty table for empty input, and none limits text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.frames import nest_input_columns, settle, unnest_input_columns
from ledgerloom.llm.jaccard import jaccard_groups
from ledgerloom.llm.jobs import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    load_corpus_table,
    train_toxicity_model,
)
from ledgerloom.llm.mixing import cyclic_weights, plan_mix, repeat_rows
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.toxicity import score_toxicity
from ledgerloom.operators.joins import lookup_join


def _with_isolated_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Nest the input in a struct and expose only the given columns, so operator output can't overwrite it."""
    return nest_input_columns(docs, **{name: col(name) for name in column_names})


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Scores depend only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    scored_df = score_toxicity(
        _with_isolated_columns(docs, "text"), train_toxicity_model(spark, docs, sf_dir)
    )
    return unnest_input_columns(scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster.

    Exact duplicate rows are reduced to one. Documents with no words or a null id are not clustered and are kept.
    """
    duplicate_ids_df = (
        jaccard_groups(docs).filter("doc_id != component_id").select("doc_id")
    )
    retained_df = lookup_join(
        _with_isolated_columns(docs, "doc_id"), duplicate_ids_df, "doc_id", "left_anti"
    )
    return unnest_input_columns(
        retained_df.withColumn("version", xxhash64("row.text")).dropDuplicates(
            ["doc_id", "version"]
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove from ``text`` every 50-byte span that occurs in an earlier document, and update ``n_chars``.

    Documents reduced to only whitespace are dropped. Null and empty texts and rows with a null id pass through
    unchanged. Rows with the same id are not deduplicated against each other.
    """
    deduped_df = remove_repeats(_with_isolated_columns(docs, "doc_id", "text"))
    deduped_df = deduped_df.filter(
        (col("n_removed") == 0) | col("kept_text").rlike(r"\S")
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        new_length = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            when(col("n_removed") > 0, new_length).otherwise(col("row.n_chars")),
        )
    return unnest_input_columns(deduped_df.withColumn("row", updated_row))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Matching depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    flagged_df = find_contamination(
        _with_isolated_columns(docs, "doc_id", "text"),
        load_corpus_table(spark, sf_dir, "benchmark"),
    )
    return unnest_input_columns(flagged_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three times each, and add or overwrite the ``epoch`` column.

    The mix's word budget equals the input word count. A null source is treated as its own source, duplicate rows
    count separately, and documents with no words are excluded.
    """
    mix_plan_df = plan_mix(
        _with_isolated_columns(docs, "doc_id", "source", "text"),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    return unnest_input_columns(repeat_rows(mix_plan_df), epoch=col("epoch"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
