"""Queries on the branch databases: extracts, cleaned values, data quality and estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from dealsync.functions.amounts import whole_amount
from dealsync.functions.cells import (
    COMPARISON_RULES,
    build_cleaning_exprs,
    has_complete_key,
)
from dealsync.functions.text import clean
from dealsync.operators.numbering import number_rows
from dealsync.operators.spreading import repartition_if_few_files
from dealsync.plans import customers, estimates, source_quality, sync
from dealsync.queries import inputs
from dealsync.queries.inputs import SEASON
from dealsync.schema import DATE_COLUMNS, VIEW_COLUMNS
from dealsync.sources.branches import DateRange, extract


def branch_extract(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Extract the raw rows of all branches for a deal date range, tagged with their branch."""
    return inputs.extract_branch_rows(spark, data_dir, dates)


def chronological_extract(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Number the extracted rows by date, deal number, branch and arrival order."""
    extract_df = inputs.extract_branch_rows(spark, data_dir, dates).select(
        *sync.SYNC_ORDER, "arrival_no"
    )
    order_by = [
        "fechaprereserva",
        asc_nulls_last("prereserva"),
        "sucursal_origen",
        "arrival_no",
    ]
    return number_rows(extract_df, order_by, "seq")


def source_summary(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count extracted rows and distinct deals per branch, with row totals per host."""
    sources, read_views = inputs.load_branch_views(spark, data_dir)
    return source_quality.count_rows_by_source(
        extract(read_views, sources, dates), sources
    )


def latest_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's latest source row across all dates, with its version count."""
    latest_df = sync.latest_per_deal(
        inputs.extract_branch_rows(spark, data_dir), sync.branch_recency()
    )
    return latest_df.where(has_complete_key()).select(
        "arrival_no", "sucursal_origen", *VIEW_COLUMNS, "n_versions"
    )


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all source values and replace nulls and null placeholders with empty strings."""
    operations_df = _read_repartitioned_operations(spark, data_dir).select(
        "arrival_no", *VIEW_COLUMNS
    )
    return operations_df.withColumns(build_cleaning_exprs(VIEW_COLUMNS))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each source row's price to an integer amount, regardless of its number format."""
    price = whole_amount(clean("precioventa")).alias("price")
    return _read_repartitioned_operations(spark, data_dir).select("arrival_no", price)


def canonical_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid source dates to yyyyMMdd and pass other values through."""
    dates_df = inputs.operations(spark, data_dir).select("arrival_no", *DATE_COLUMNS)
    return dates_df.withColumns(build_cleaning_exprs(DATE_COLUMNS, COMPARISON_RULES))


def display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all branch rows as they would be written to the sheet."""
    extract_df = inputs.extract_branch_rows(spark, data_dir).drop(
        "source_db", "host_group"
    )
    return sync.format_for_display(repartition_if_few_files(extract_df, "arrival_no"))


def invalid_date_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source dates that look right but don't exist, such as 20260230."""
    return source_quality.find_invalid_dates(inputs.operations(spark, data_dir))


def source_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each database's values match the expected pattern for their column."""
    return source_quality.count_pattern_matches(
        _read_repartitioned_operations(spark, data_dir)
    )


def collated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer names across all branches, ignoring case."""
    return customers.deduplicate_customer_names(
        inputs.extract_branch_rows(spark, data_dir)
    )


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households by shared emails and phones, so each household is called once."""
    return customers.group_households(_read_repartitioned_operations(spark, data_dir))


def approx_extract_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deal and customer counts per database and month, for sizing a backfill."""
    return estimates.estimate_monthly_counts(inputs.operations(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per model line. A wide spread suggests misparsed separators."""
    return estimates.estimate_price_quantiles(inputs.operations(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among deal numbers and contacts, such as fleet orders and placeholders."""
    return estimates.find_heavy_hitters(inputs.operations(spark, data_dir))


def _read_repartitioned_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(inputs.operations(spark, data_dir), "arrival_no")
