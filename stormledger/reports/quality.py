"""Data quality reports for outage data: key integrity, match rates and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns, sum_columns
from stormledger.functions.numbers import percent, rounded_ratio
from stormledger.model import facts
from stormledger.model.access import open_model
from stormledger.model.dimensions import has_municipality, has_network_set
from stormledger.operators.frames import explode_to_rows, union_tagged
from stormledger.operators.profiling import column_profile
from stormledger.operators.sizing import materialize_unless_scan
from stormledger.operators.statistics import Percentile, median, summarize
from stormledger.reports.common import STAGE_MINUTES, stage_medians, total_min

PREVIEW_ROWS = 10


def interruption_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged interruption counts per year and report the share matched to a call.

    Rows are aggregated per occurrence before the join to calls, so even a large blackout
    contributes only one row.
    """
    model = open_model(spark, folder)
    call_keys = facts.get_call_occurrence_keys(model.staged_calls).withColumn(
        "has_call", F.lit(True)
    )
    orders = model.staged_interruptions.groupBy(*facts.ORDER_KEY_COLUMNS).agg(
        F.count("*").alias("staged_rows"), F.count("order_no").alias("numbered_rows")
    )
    interruptions, matched, numbered_rows = map(
        F.col, ("interruptions", "matched", "numbered_rows")
    )
    return (
        facts.with_occurrence_no(orders)
        .groupBy(*facts.OCCURRENCE_KEY_COLUMNS)
        .agg(
            *sum_columns("staged_rows", "numbered_rows"),
            F.count("order_no").alias("interruptions"),
        )
        .join(call_keys, facts.OCCURRENCE_KEY_COLUMNS, "left")
        .groupBy("file_year")
        .agg(
            *sum_columns("staged_rows", "numbered_rows", "interruptions"),
            F.sum(F.when(F.col("has_call"), interruptions).otherwise(0)).alias(
                "matched"
            ),
            F.count("has_call").alias("matched_occurrences"),
        )
        .select(
            "file_year",
            "staged_rows",
            (F.col("staged_rows") - numbered_rows).alias("without_order_no"),
            (numbered_rows - interruptions).alias("repeats_removed"),
            interruptions,
            matched,
            (interruptions - matched).alias("surrogates"),
            "matched_occurrences",
            rounded_ratio(matched, interruptions, 1, per=100).alias("match_pct"),
        )
    )


def audit_staged_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with key issues, suspect timestamps or no match, per staging table and year.

    Reads only staging tables, so it can run before the model is built. Each table is aggregated to
    one row per occurrence number before the two are joined.
    """
    model = open_model(spark, folder)
    metrics = _key_audit_aggregates("occurrence_no")
    calls = model.staged_calls.groupBy(*facts.OCCURRENCE_KEY_COLUMNS).agg(
        *alias_columns(metrics)
    )
    orders = model.staged_interruptions.groupBy(*facts.ORDER_KEY_COLUMNS)
    interruptions = (
        facts.with_occurrence_no(
            orders.agg(*alias_columns(_key_audit_aggregates("order_no")))
        )
        .groupBy(*facts.OCCURRENCE_KEY_COLUMNS)
        .agg(*sum_columns(*metrics))
    )

    def nest_metrics(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *facts.OCCURRENCE_KEY_COLUMNS, F.struct(*metrics).alias(struct_name)
        )

    is_unmatched = F.col("calls").isNull() | F.col("interruptions").isNull()
    unmatched_count = F.when(F.col("is_alone"), F.col("audit.row_count")).otherwise(0)
    return (
        nest_metrics(calls, "calls")
        .join(
            nest_metrics(interruptions, "interruptions"),
            facts.OCCURRENCE_KEY_COLUMNS,
            "full",
        )
        .withColumn("is_alone", F.col("occurrence_no").isNotNull() & is_unmatched)
        .unpivot(
            ["file_year", "is_alone"], ["calls", "interruptions"], "dataset", "audit"
        )
        .filter(F.col("audit").isNotNull())
        .select(
            "dataset", "file_year", "audit.*", unmatched_count.alias("no_counterpart")
        )
        .groupBy("dataset", "file_year")
        .agg(*sum_columns(*metrics, "no_counterpart"))
    )


def publication_delays(
    spark: SparkSession, folder: str, *, late_days: int = 60
) -> DataFrame:
    """Summarize the delay in days from event start to publication, per staging table and year.

    Shows how long to wait for late-arriving data before a month's metrics are reliable.
    """
    model = open_model(spark, folder)
    delay = F.datediff("published_on", F.to_date("started_at")).alias("days")
    datasets = {
        "calls": model.staged_calls.select("file_year", delay),
        "interruptions": model.staged_interruptions.select("file_year", delay),
    }
    group_keys = ["dataset", "file_year"]
    late_rows = F.sum(F.when(F.col("days") > late_days, F.col("count")).otherwise(0))
    return summarize(
        union_tagged("dataset", datasets).dropna().groupBy(*group_keys, "days").count(),
        group_keys,
        weight="count",
        dated_rows=F.sum("count"),
        median_days=median("days"),
        p99_days=Percentile("days", 0.99),
        longest_days=F.max("days"),
        late_pct=percent(late_rows, F.sum("count")),
    )


def occurrence_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences missing location or time fields, in the ranking population and overall.

    Rankings filter on start time, which silently drops all surrogates. The second row includes them.
    """
    model = open_model(spark, folder)
    checks = {
        "occurrences": F.lit(True),
        "surrogates": F.col("is_surrogate"),
        "no_municipality": ~has_municipality(),
        "no_set": ~has_network_set(),
        "no_prep": F.col("prep_min").isNull(),
        "no_travel": F.col("travel_min").isNull(),
        "no_work": F.col("work_min").isNull(),
        "no_start_or_end": F.col("started_at").isNull() | F.col("ended_at").isNull(),
    }
    before_cutoff = model.study.is_before_partial_year("started_at")
    populations = {
        f"before_{model.study.last_complete_year + 1}": before_cutoff,
        "all": F.lit(True),
    }
    counts = [
        F.count_if(in_population & condition).alias(f"{check}_{population}")
        for population, in_population in populations.items()
        for check, condition in checks.items()
    ]
    rows = [
        {
            "population": F.lit(population),
            **{check: f"{check}_{population}" for check in checks},
        }
        for population in populations
    ]
    occurrences = model.occurrences("is_surrogate", "set_code", *facts.CALL_FIELDS)
    return explode_to_rows(occurrences.agg(*counts), [], rows)


def occurrence_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and completeness of each column in the occurrence fact table.

    Prints a preview of ten occurrences first.
    """
    occurrences = materialize_unless_scan(open_model(spark, folder).occurrences())
    _first_by_key(occurrences, PREVIEW_ROWS).show(truncate=False)
    return column_profile(occurrences)


def preview_occurrences(
    spark: SparkSession, folder: str, *, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` occurrences, sorted by key for a deterministic preview."""
    return _first_by_key(open_model(spark, folder).occurrences(), limit)


def occurrence_scope_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compare called-in occurrences with and without an interruption, per year.

    The model includes only those with an interruption. This report shows how many are excluded
    and how much the model's service times differ from those of all crew work.
    """
    model = open_model(spark, folder)
    interruption_keys = facts.filter_valid_interruptions(
        model.staged_interruptions
    ).select(*facts.OCCURRENCE_KEY_COLUMNS, F.lit("with_interruption").alias("scope"))
    populations = F.array(
        F.coalesce("scope", F.lit("without_interruption")), F.lit("all")
    )
    occurrences = materialize_unless_scan(
        facts.first_calls(model.staged_calls, STAGE_MINUTES)
        .join(interruption_keys.distinct(), facts.OCCURRENCE_KEY_COLUMNS, "left")
        .select("file_year", "scope", *STAGE_MINUTES)
    ).withColumns({"population": F.explode(populations), "total_min": total_min()})
    group_keys = ["file_year", "population"]
    medians = stage_medians()
    year_total = F.max("occurrences").over(Window.partitionBy("file_year"))
    return summarize(
        occurrences, group_keys, occurrences=F.count("*"), **medians
    ).select(
        *group_keys,
        "occurrences",
        percent("occurrences", year_total).alias("share_pct"),
        *medians,
    )


def _first_by_key(occurrences: DataFrame, limit: int) -> DataFrame:
    return occurrences.orderBy("occurrence_key").limit(limit)


def _key_audit_aggregates(key: str) -> dict[str, Column]:
    """Build the audit aggregate expressions for staged rows grouped by key and year."""
    row_count = F.count("*")
    non_null_count = F.count(key)
    return {
        "row_count": row_count,
        "null_key": row_count - non_null_count,
        "repeated_key": F.greatest(non_null_count - 1, F.lit(0)),
        "several_sets": F.when(
            F.min("set_code") != F.max("set_code"), non_null_count
        ).otherwise(0),
        "end_before_start": F.count_if(F.col("ended_at") < F.col("started_at")),
        "outside_file_year": F.count_if(F.year("started_at") != F.col("file_year")),
    }
