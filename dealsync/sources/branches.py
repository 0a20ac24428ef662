"""Branch database sources: the catalog, view readers and the cross-branch extract."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at, xxhash64

from dealsync.functions.dates import BUSINESS_TIMEZONE
from dealsync.functions.expressions import collection_literal
from dealsync.operators.broadcasting import collect_settings
from dealsync.schema import SYNC_COLUMNS, VIEW_COLUMNS, VIEW_SCHEMA, require_columns


@dataclass(frozen=True)
class BranchSource:
    """A branch's database and view. Sources in the same host group succeed or fail together."""

    source_db: str
    sucursal_origen: str
    host_group: int
    view_name: str


# Returns source_db, arrival_no and the view columns for the given sources.
ViewReader = Callable[[Sequence[BranchSource]], DataFrame]


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of deal dates, with ``start`` and ``end`` formatted as yyyyMMdd."""

    start: str
    end: str

    def __post_init__(self) -> None:
        for day in (self.start, self.end):
            if not _is_valid_date(day):
                raise ValueError(f"{day!r} is not a real date in the form yyyyMMdd")
        if self.start > self.end:
            raise ValueError(
                f"the start date {self.start} lies after the end date {self.end}"
            )

    @classmethod
    def until_today(
        cls, start: str | None = None, end: str | None = None
    ) -> "DateRange":
        """Create a range whose missing bounds default to today in the business time zone."""
        if end is not None and start is None:
            raise ValueError("an end date needs a start date")
        today = f"{datetime.now(ZoneInfo(BUSINESS_TIMEZONE)):%Y%m%d}"
        return cls(today if start is None else start, today if end is None else end)

    def covers(self) -> Column:
        """Return the range predicate. It compares raw strings, as the databases do, for pushdown."""
        return col("fechaprereserva").between(self.start, self.end)


def load_catalog(catalog_df: DataFrame) -> list[BranchSource]:
    """Return the sources in a catalog table, sorted by database."""
    rows = collect_settings(
        catalog_df.select(*BranchSource.__dataclass_fields__), "the catalog"
    )
    return [BranchSource(*row) for row in sorted(rows)]


def group_by_host_group(
    sources: Iterable[BranchSource],
) -> dict[int, list[BranchSource]]:
    """Group sources by host group, in ascending group order."""
    sources = list(sources)
    groups = sorted({source.host_group for source in sources})
    return {group: [s for s in sources if s.host_group == group] for group in groups}


def make_table_view_reader(table_df: DataFrame) -> ViewReader:
    """Create a single-scan reader for views landed in one table with a ``source_db`` column."""

    def read(sources: Sequence[BranchSource]) -> DataFrame:
        return table_df.where(
            col("source_db").isin([source.source_db for source in sources])
        )

    return read


def make_parquet_view_reader(spark: SparkSession, root: str) -> ViewReader:
    """Create a reader for views exported as Parquet to ``<root>/<source_db>/<view_name>``."""

    def read_source(source: BranchSource) -> DataFrame:
        path = f"{root}/{source.source_db}/{source.view_name}"
        require_columns(spark.read.parquet(path), ("arrival_no", *VIEW_COLUMNS), path)
        return spark.read.schema(VIEW_SCHEMA).parquet(path)

    return _make_union_reader(read_source)


def make_jdbc_view_reader(
    spark: SparkSession, hosts: Mapping[int, Mapping[str, str]]
) -> ViewReader:
    """Create a reader for live views from JDBC options (url, user, partitioning, ...) per host group.

    Column pruning and the date filter are pushed down to the database. Row order is undefined, so
    a hash of the row's content serves as its arrival number and as a deterministic tiebreaker.
    """

    def read_source(source: BranchSource) -> DataFrame:
        options = {
            **hosts[source.host_group],
            "dbtable": f"{source.source_db}.{source.view_name}",
        }
        view_df = spark.read.format("jdbc").options(**options).load()
        df = view_df.selectExpr(
            *(f"CAST({name} AS string) AS {name}" for name in VIEW_COLUMNS)
        )
        return df.withColumn("arrival_no", xxhash64(*VIEW_COLUMNS))

    return _make_union_reader(read_source)


def extract(
    read_views: ViewReader,
    sources: Sequence[BranchSource],
    date_range: DateRange | None = None,
) -> DataFrame:
    """Read the raw rows of ``sources`` in the sync schema, tagged with branch and host group."""
    df = read_views(sources)
    require_columns(df, ("source_db", "arrival_no", *VIEW_COLUMNS), "a branch view")
    return tag_with_branch(df.where(date_range.covers()) if date_range else df, sources)


def tag_with_branch(df: DataFrame, sources: Sequence[BranchSource]) -> DataFrame:
    """Map view rows to the sync schema, adding branch and host group (null for unknown databases)."""

    def lookup_field(field: str, data_type: str) -> Column:
        lookup = {source.source_db: getattr(source, field) for source in sources}
        return try_element_at(
            collection_literal(lookup, f"map<string,{data_type}>"), "source_db"
        )

    tags = {
        "host_group": lookup_field("host_group", "int"),
        "sucursal_origen": lookup_field("sucursal_origen", "string"),
        "nrosucursal": lit(None).cast("string"),
    }
    return df.withColumns(tags).select(
        "arrival_no", "source_db", "host_group", *SYNC_COLUMNS
    )


def _make_union_reader(read_source: Callable[[BranchSource], DataFrame]) -> ViewReader:
    def read(sources: Sequence[BranchSource]) -> DataFrame:
        view_dfs = (
            read_source(s).withColumn("source_db", lit(s.source_db)) for s in sources
        )
        return reduce(DataFrame.unionByName, view_dfs)

    return read


def _is_valid_date(text: str) -> bool:
    try:
        return bool(re.fullmatch("[0-9]{8}", text) and date.fromisoformat(text))
    except ValueError:
        return False
