"""Counterparty screening: vendor spend, company networks and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    length,
)

from ledgerloom.functions import money_sum, name_key
from ledgerloom.operators import connected_components, lookup_join, similar_keys
from ledgerloom.plans.ledger.journal import journal_rows, usd_lines
from ledgerloom.sources import load_table
from ledgerloom.storage import materialize

# Shorter names produce too many false positives at an edit distance of two.
MIN_FUZZY_KEY_LENGTH = 8


def spend_by_name(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``usd_total`` by vendor ``name_key``, normalizing each distinct name only once."""
    name_totals = lines.groupBy("ap_vendor_name").agg(
        count("*").alias("lines"), money_sum("usd").alias("usd")
    )
    by_vendor = name_totals.filter("ap_vendor_name IS NOT NULL").groupBy(
        name_key("ap_vendor_name").alias("name_key")
    )
    return by_vendor.agg(
        F.sum("lines").alias("line_count"), money_sum("usd").alias("usd_total")
    )


def counterparty_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count and booked spend of each new company, joining on normalized name only."""
    df = load_table(spark, data_dir, "counterparties").withColumn(
        "name_key", name_key("company_name")
    )
    companies = df.filter("extract_name = 'company' AND name_key IS NOT NULL").groupBy(
        "name_key"
    )
    contracts = df.filter("extract_name = 'contract'").groupBy("name_key")
    return (
        companies.agg(F.min("company_name").alias("company_name"))
        .join(
            contracts.agg(count_distinct("contract_number").alias("contract_count")),
            "name_key",
            "left",
        )
        .join(spend_by_name(usd_lines(spark, data_dir)), "name_key", "left")
        .fillna(0)
    )


def counterparty_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked through additional parties on contracts.

    Each network is identified by its minimum name key, so a finding about one company can be propagated to the rest.
    """
    party_key = name_key("company_name")
    primary_key = name_key(
        expr("if(extract_name = 'party', primary_company_name, NULL)")
    )
    # A row with only one company becomes a self-loop.
    endpoints = greatest(party_key, primary_key).alias("one"), least(
        party_key, primary_key
    ).alias("other")
    edges = load_table(spark, data_dir, "counterparties").select(*endpoints).distinct()
    edges = materialize(edges, "company-pairs").filter("one IS NOT NULL")

    exploded = edges.selectExpr(
        "explode(array(one, other)) AS name_key", "one != other AS is_link"
    )
    degrees = exploded.groupBy("name_key").agg(
        count_if("is_link").alias("direct_links")
    )
    components = connected_components(edges, "one", "other").toDF(
        "name_key", "network_key"
    )
    nodes = degrees.join(components, "name_key", "left").withColumn(
        "network_key", coalesce("network_key", "name_key")
    )
    with_counts = lookup_join(
        nodes, components.groupBy("network_key").count(), "network_key", "left"
    )
    return with_counts.selectExpr(
        "name_key",
        "network_key",
        "coalesce(count, 0) + 1 AS network_size",
        "direct_links",
    )


def counterparty_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new counterparties whose names match existing ledger vendors at an edit distance of one or two."""

    def build_name_keys(df: DataFrame, name_col: str) -> DataFrame:
        name_counts = df.filter(isnotnull(name_col)).groupBy(name_col).count()
        key_counts = name_counts.groupBy(name_key(name_col).alias("key")).agg(
            F.sum("count").alias("mentions")
        )
        return materialize(key_counts, "name-keys").filter(
            length("key") >= MIN_FUZZY_KEY_LENGTH
        )

    company_keys = build_name_keys(
        load_table(spark, data_dir, "counterparties"), "company_name"
    )
    vendor_keys = build_name_keys(journal_rows(spark, data_dir), "ap_vendor_name")
    return similar_keys(company_keys, vendor_keys).toDF(
        "company_key", "vendor_key", "edit_distance"
    )
