"""Match captured URLs against blocklists and allowlists as of their fetch time, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_and,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    unix_micros,
)

from ledgerloom.llm.frames import nest_input_columns, settle, unnest_input_columns
from ledgerloom.operators.joins import lookup_join

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)[^/?#]*([^?#\s]*)"
_RULE_KEY = ("list_name", "kind", "domain", "path")
_MICROS_PER_DAY = 86_400_000_000


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without credentials, port, leading ``*.`` or trailing dot; null if there is none."""
    return nullif(
        btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*.")), lit("")
    )


def _path_segments(url: Column | str) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _epoch_micros(time_col: str) -> Column:
    return unix_micros(col(time_col).try_cast("timestamp"))


def validity_intervals(entries: DataFrame, period_days: int = 30) -> DataFrame:
    """Convert timestamped list entries into validity intervals for each rule.

    An entry has ``list_name``, ``kind`` (``block`` or ``allow``), ``pattern`` (a domain, optionally with a path),
    ``action`` (``add`` or ``remove``) and ``effective_at``. Intervals are ``[valid_from, valid_to)`` in epoch
    microseconds; the last one may be open-ended. If a rule is added and removed at the same timestamp, the removal
    takes precedence. Entries are deduplicated, and those with a missing or unrecognized value in any column other
    than ``list_name`` are dropped.
    """
    changes = entries.filter(
        col("kind").isin("block", "allow") & col("action").isin("add", "remove")
    ).select(
        "list_name",
        "kind",
        url_host("pattern").alias("domain"),
        array_join(_path_segments("pattern"), "/").alias("path"),
        _epoch_micros("effective_at").alias("valid_from"),
        (col("action") == "add").alias("listed"),
    )
    changes = changes.dropna(subset=["domain", "valid_from"]).groupBy(
        *_RULE_KEY, "valid_from"
    )
    changes = changes.agg(bool_and("listed").alias("listed")).withColumn(
        "period", _period_index("valid_from", period_days)
    )

    # Partition the window by period to avoid skew: a frequently changing rule isn't sorted in a single task.
    first_changes = changes.groupBy(*_RULE_KEY, "period").agg(
        F.min("valid_from").alias("valid_from")
    )
    next_period_change = lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY).orderBy("period")
    )
    boundary_rows = first_changes.withColumn("valid_from", next_period_change).dropna(
        subset="valid_from"
    )
    next_change = lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "period").orderBy("valid_from")
    )
    intervals = changes.unionByName(boundary_rows, allowMissingColumns=True).withColumn(
        "valid_to", next_change
    )
    return intervals.filter("listed").select(*_RULE_KEY, "valid_from", "valid_to")


def _period_index(micros_col: str, period_days: int) -> Column:
    return expr(f"{micros_col} DIV {period_days * _MICROS_PER_DAY}")


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
    period_days: int = 30,
) -> DataFrame:
    """Add ``blocked`` and the best matching rule (``list_name``, ``rule`` and ``listed_since``) to each capture.

    See :func:`validity_intervals` for the schema of ``entries``. A rule matches its domain and all subdomains, and its
    path and all subpaths, comparing whole labels and segments. Among the rules active at fetch time, the longest domain
    takes precedence, then the longest path. Ties go to ``allow``, then to the first list by name.

    A capture with no matching rule, or with an invalid URL or timestamp, isn't blocked and has a null rule. Duplicate
    captures are preserved, and input columns with the same names as the output columns are overwritten.
    ``period_days`` only affects partitioning, not the result.
    """
    intervals = settle(validity_intervals(entries, period_days), "intervals")
    depth_aggs = [
        coalesce(F.max(size(split(*args))), lit(1))
        for args in (("domain", r"\."), ("path", "/"))
    ]
    max_labels, max_segments = intervals.agg(*depth_aggs).first()

    # Truncate URLs to the maximum rule depth, since deeper labels and segments can't affect the match.
    labels = F.slice(reverse(split(url_host(url_col), r"\.")), 1, max_labels)
    segments = F.slice(_path_segments(url_col), 1, max_segments)
    parsed_captures = nest_input_columns(
        captures, labels=labels, segments=segments, at=_epoch_micros(time_col)
    )
    capture_key = ["labels", "segments", "at"]
    probes = (
        parsed_captures.select(*capture_key)
        .dropna()
        .distinct()
        .withColumn("period", _period_index("at", period_days))
    )
    probes = probes.withColumn("n_labels", explode(sequence(lit(1), size("labels"))))
    probes = probes.withColumn(
        "n_segments", explode(sequence(lit(0), size("segments")))
    ).withColumns(
        {
            "domain": array_join(reverse(F.slice("labels", 1, "n_labels")), "."),
            "path": array_join(F.slice("segments", 1, "n_segments"), "/"),
        }
    )

    # Run the as-of join as an equi-join on rule and period, so a capture is never joined to a rule's full history.
    join_key = ["domain", "path", "period"]
    period_rules = intervals.join(
        probes.select(*join_key).distinct(), ["domain", "path"]
    )
    last_period = coalesce(_period_index("valid_to", period_days), "period")
    period_rules = period_rules.filter(
        col("period").between(_period_index("valid_from", period_days), last_period)
    )
    matches = lookup_join(probes, period_rules, join_key).filter(
        "valid_from <= at AND (valid_to IS NULL OR at < valid_to)"
    )

    rule = struct(
        "kind",
        "list_name",
        expr("concat_ws('/', domain, nullif(path, '')) AS pattern"),
        "valid_from",
    )
    precedence = struct(-col("n_labels"), -col("n_segments"), "kind", "list_name")
    best_matches = matches.groupBy(*capture_key).agg(
        min_by(rule, precedence).alias("ruling")
    )
    return unnest_input_columns(
        lookup_join(parsed_captures, best_matches, capture_key, "left"),
        blocked=col("ruling.kind").eqNullSafe("block"),
        list_name=col("ruling.list_name"),
        rule=col("ruling.pattern"),
        listed_since=timestamp_micros("ruling.valid_from").cast("timestamp_ntz"),
    )
