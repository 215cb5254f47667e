"""Pipeline entry points that build tables in dependency order."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.exports import export_customer_rfm
from tillhouse.customers.rfm import customer_rfm
from tillhouse.customers.silver import store_silver_customer
from tillhouse.functions.money import sum_or_zero
from tillhouse.ingest.bronze import load_bronze, cast_to_bronze_types
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans import progress
from tillhouse.plans.rules import Rules
from tillhouse.plans.stages import Stage, build_stages
from tillhouse.products.exports import export_cancellation_rates, export_top_products
from tillhouse.sales.exports import export_sales
from tillhouse.sales.gold import GOLD_GRAINS
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_source, lakehouse
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lakehouse import Dataset, Lakehouse
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# The column summed to produce each table's control total in the run report.
CONTROL_COLUMNS = {
    lakehouse.BRONZE: "quantity",
    lakehouse.SILVER_PRODUCT: "quantity",
    lakehouse.SILVER_SALES: "quantity",
    lakehouse.SILVER_CUSTOMER: "quantity",
    lakehouse.TOP_PRODUCTS: "total_quantity_sold",
    lakehouse.CANCELLATION_RATE: "total_quantity_related",
    **dict.fromkeys(GOLD_GRAINS, "total_quantity"),
    lakehouse.CUSTOMER_RFM: "frequency",
}


def run_stage(
    lake: Lakehouse, stage: Stage, run: int, resume: bool = False
) -> dict[Dataset, int]:
    """Write a stage's tables from its stored source, and return the ID of the run that built each.

    With ``resume``, skip tables that are already up to date for the current source and rules.
    """
    source_version = (
        f"{progress.get_dataset_version(lake, stage.source)}{stage.settings}"
    )
    run_ids = {
        output: (
            progress.get_completed_run(lake, output, source_version) if resume else None
        )
        for output in stage.outputs
    }
    if pending := [
        output for output, completed_run in run_ids.items() if completed_run is None
    ]:
        output_dfs = stage.build(lake.read(stage.source))
        for output in pending:
            lake.write(output, output_dfs[output])
            progress.mark_complete(lake, output, source_version, run)
            log.info("Run %d built %s", run, output.name)
    return {output: completed_run or run for output, completed_run in run_ids.items()}


def build_tables(
    lake: Lakehouse,
    resume: bool = False,
    rules: Rules = Rules(),
    run: int | None = None,
) -> dict[Dataset, int]:
    """Build Silver from stored Bronze, then Gold from stored Silver; see :func:`run_stage`.

    Starts a new run unless ``run`` gives the ID of one that has already been started.
    """
    run = run or progress.start_run(lake)
    run_ids = {}
    for layer in ("bronze", "silver"):
        downstream_stages = (
            stage
            for stage in build_stages(rules).values()
            if stage.source.layer == layer
        )
        jobs = (
            partial(run_stage, lake, stage, run, resume) for stage in downstream_stages
        )
        for stage_run_ids in run_concurrently(lake.spark, jobs):
            run_ids.update(stage_run_ids)
    return run_ids


def resume_tables(lake: Lakehouse, rules: Rules = Rules()) -> DataFrame:
    """Build missing, partially written or stale tables; report every table's run ID and row count."""
    summaries = (
        lake.read(dataset).agg(
            F.lit(dataset.name).alias("dataset"),
            F.lit(run).alias("built_in_run"),
            F.count("*").alias("row_count"),
        )
        for dataset, run in build_tables(lake, resume=True, rules=rules).items()
    )
    return union_by_name(summaries)


def _get_exporters(rules: Rules) -> dict[Dataset, partial[Extract]]:
    """Map each Gold table to its export function, with its rules bound as keyword arguments."""
    volume_thresholds = {"min_sold": rules.min_sold, "min_related": rules.min_related}
    return {
        lakehouse.TOP_PRODUCTS: partial(
            export_top_products, rank_limit=rules.rank_limit
        ),
        lakehouse.CANCELLATION_RATE: partial(
            export_cancellation_rates, **volume_thresholds
        ),
        **{dataset: partial(export_sales, dataset=dataset) for dataset in GOLD_GRAINS},
        lakehouse.CUSTOMER_RFM: partial(export_customer_rfm),
    }


def write_extracts(lake: Lakehouse, rules: Rules = Rules()) -> dict[Dataset, Extract]:
    """Write the CSV extract of every stored Gold table."""
    exporters = _get_exporters(rules)
    jobs = (partial(exporter, lake) for exporter in exporters.values())
    return dict(zip(exporters, run_concurrently(lake.spark, jobs), strict=True))


def build_outputs(
    lake: Lakehouse,
    source: str,
    extra_date_format: str | None,
    rules: Rules,
    resume: bool,
) -> dict[Dataset, bool]:
    """Build Bronze, Silver, Gold and the extracts in order, and return whether each was written.

    With ``resume``, skip outputs whose completion record matches the current input and rules.
    """
    csv_version = (
        f"{csv_source.get_source_version(lake.spark, source)}{extra_date_format!r}"
    )
    run = progress.start_run(lake)

    def build_output(
        output: Dataset, source_version: str, write_fn: Callable[[Lakehouse], object]
    ) -> int:
        if resume and (
            completed_run := progress.get_completed_run(lake, output, source_version)
        ):
            return completed_run
        write_fn(lake)
        progress.mark_complete(lake, output, source_version, run)
        return run

    def build_extract(
        table: Dataset, exporter: partial[Extract]
    ) -> tuple[Dataset, int]:
        source_version = (
            f"{progress.get_dataset_version(lake, table)}{exporter.keywords}"
        )
        return table.extract, build_output(table.extract, source_version, exporter)

    bronze_loader = partial(
        load_bronze, source=source, extra_date_format=extra_date_format
    )
    run_ids = {
        lakehouse.BRONZE: build_output(lakehouse.BRONZE, csv_version, bronze_loader)
    }
    run_ids.update(build_tables(lake, resume, rules, run))
    export_jobs = (
        partial(build_extract, *entry) for entry in _get_exporters(rules).items()
    )
    run_ids.update(run_concurrently(lake.spark, export_jobs))
    return {output: run_id == run for output, run_id in run_ids.items()}


def _compute_control_totals(
    lake: Lakehouse, rebuilt: dict[Dataset, bool], by_segment: bool = False
) -> DataFrame:
    """Read every table and extract back from storage and return its row count and control total."""

    def summarize_output(output: Dataset, table: Dataset) -> DataFrame:
        df = lake.read(table) if output == table else lake.read_extract(table)
        group_cols = (
            ["segment"] if by_segment and table == lakehouse.CUSTOMER_RFM else []
        )
        return df.groupBy(*group_cols).agg(
            F.lit(output.layer).alias("layer"),
            F.lit(output.name).alias("dataset"),
            F.lit(rebuilt[output]).alias("rebuilt"),
            F.count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[table]).alias("control_total"),
        )

    outputs = (
        (output, table)
        for table in CONTROL_COLUMNS
        for output in (table, table.extract)
    )
    jobs = (
        partial(summarize_output, output, table)
        for output, table in outputs
        if output in rebuilt
    )
    return union_by_name(run_concurrently(lake.spark, jobs))


def full_run(
    spark: SparkSession,
    source: str,
    root: str,
    table_format: str = "parquet",
    extra_date_format: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Build all tables and extracts under ``root`` from the CSV ``source``, overwriting old ones.

    A missing source fails before anything is written. Returns each output's row count and control
    total, as read back from storage.
    """
    lake = Lakehouse(spark, root, table_format)
    rebuilt = build_outputs(lake, source, extra_date_format, rules, resume=False)
    return _compute_control_totals(lake, rebuilt).drop("rebuilt")


def update_run(
    spark: SparkSession,
    source: str,
    root: str,
    table_format: str = "parquet",
    extra_date_format: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Produce the same outputs as :func:`full_run`, rebuilding only missing or stale ones.

    An output is stale when its input or a rule it depends on has changed. The report flags which
    outputs were ``rebuilt`` and breaks down the customer outputs by segment to show the effect of
    a rule. It is materialized, so it is unaffected when a later run changes the outputs.
    """
    lake = Lakehouse(spark, root, table_format)
    rebuilt = build_outputs(lake, source, extra_date_format, rules, resume=True)
    totals_df = _compute_control_totals(lake, rebuilt, by_segment=True)
    columns = "layer", "dataset", "segment", "rebuilt", "row_count", "control_total"
    return materialize(totals_df.select(*columns), "run-report")


def run_customer_branch(
    lake: Lakehouse,
    source: str,
    extra_date_format: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Build the Gold customer table from the CSV ``source`` without writing a Bronze table."""
    raw_df = csv_source.read_as_text(lake.spark, source)
    store_silver_customer(lake, cast_to_bronze_types(raw_df, extra_date_format))
    rfm_df = customer_rfm(lake.read(lakehouse.SILVER_CUSTOMER), rules=rules.segments)
    return lake.write(lakehouse.CUSTOMER_RFM, rfm_df).read()
