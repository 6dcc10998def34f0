"""Remote API sources read on executors through Python data sources.

``scan_paged`` reads an offset/limit paged API in parallel: partition ``i``
of ``n`` fetches pages ``i, i+n, i+2n, ...`` until it meets a short or empty
page. With a stable source order every row is read exactly once, whatever
the row count. ``scan_endpoints`` issues one GET per table, one partition per
table; a failed or empty response contributes no rows.

Callers pass the fetch function (already authenticated); it is shipped to
the executors with the reader, so the driver never holds the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, GreaterThan, InputPartition

from fleetyard.session import ship_package

PAGE_SIZE = 1000
MAX_ROWS = 20_000_000


class RowCapExceeded(RuntimeError):
    """The source holds more rows than the configured cap."""


def _cast_row(record: dict, schema: T.StructType) -> tuple:
    return tuple(_cast(record.get(f.name), f.dataType) for f in schema.fields)


def _cast(v, dtype):
    import datetime as dt
    if v is None:
        return None
    if isinstance(dtype, T.TimestampType) and isinstance(v, str):
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    if isinstance(dtype, T.DateType) and isinstance(v, str):
        return dt.date.fromisoformat(v)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(v)
    if isinstance(dtype, T.DoubleType):
        return float(v)
    if isinstance(dtype, T.StringType) and not isinstance(v, str):
        return json.dumps(v)
    return v


class _Pages(InputPartition):
    def __init__(self, index: int, stride: int):
        self.index, self.stride = index, stride


class _PagedReader(DataSourceReader):
    since = None

    def __init__(self, fetch, schema, page_size, max_rows, partitions):
        self.fetch, self.schema, self.page_size = fetch, schema, page_size
        self.max_rows, self.n = max_rows, partitions

    def partitions(self):
        return [_Pages(i, self.n) for i in range(self.n)]

    def _page(self, offset: int) -> list:
        return self.fetch(offset, self.page_size)

    def read(self, partition: _Pages) -> Iterator[tuple]:
        page = partition.index
        while True:
            offset = page * self.page_size
            items = self._page(offset) or []
            if items and offset + len(items) > self.max_rows:
                raise RowCapExceeded(f"source holds more than {self.max_rows} rows")
            for record in items:
                yield _cast_row(record, self.schema)
            if len(items) < self.page_size:
                return
            page += partition.stride


class _ChangesReader(_PagedReader):
    """Asks the source only for rows changed after the time that the query's filter names."""

    def __init__(self, changed_at: str, *args):
        super().__init__(*args)
        self.changed_at = changed_at

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, GreaterThan) and f.attribute == (self.changed_at,):
                self.since = f.value if self.since is None else max(self.since, f.value)
            else:
                yield f

    def _page(self, offset: int) -> list:
        return self.fetch(offset, self.page_size, self.since)


def scan_paged(spark: SparkSession, fetch: Callable[[int, int], list], schema: T.StructType | str,
               page_size: int = PAGE_SIZE, max_rows: int = MAX_ROWS, partitions: int = 8, changed_at: str | None = None) -> DataFrame:
    """Rows of a paged API; ``fetch(offset, limit)`` returns one page's items (a list of dicts).

    With ``changed_at``, the column that holds the time of a row's last change,
    ``fetch`` takes that time as a third argument: a filter for later changes is
    left to the source (None: all rows), which then sends no unchanged row.
    """
    ship_package(spark)
    if changed_at:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    row_schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return "fleetyard_paged"

        def schema(self):
            return row_schema

        def reader(self, schema):
            given = fetch, row_schema, page_size, max_rows, partitions
            return _ChangesReader(changed_at, *given) if changed_at else _PagedReader(*given)

    spark.dataSource.register(PagedSource)
    return spark.read.format("fleetyard_paged").load()


class _Table(InputPartition):
    def __init__(self, table: str):
        self.table = table


class _EndpointReader(DataSourceReader):
    def __init__(self, fetch, tables, schema):
        self.fetch, self.tables, self.schema = fetch, list(tables), schema

    def partitions(self):
        return [_Table(t) for t in self.tables]

    def read(self, partition: _Table) -> Iterator[tuple]:
        status, body = self.fetch(partition.table)
        if status != 200 or not body:
            return
        records = json.loads(body) if isinstance(body, (str, bytes)) else body
        if not isinstance(records, list):
            return
        record_schema = T.StructType(self.schema.fields[1:])
        for record in records:
            if isinstance(record, dict):
                yield (partition.table,) + _cast_row(record, record_schema)


def scan_endpoints(spark: SparkSession, tables: Sequence[str], fetch: Callable[[str], tuple],
                   schema: T.StructType | str) -> DataFrame:
    """One GET per table; ``fetch(table)`` returns (status, JSON array text). Adds a ``table`` column."""
    ship_package(spark)
    schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = T.StructType([T.StructField("table", T.StringType())] + list(schema.fields))

    class EndpointSource(DataSource):
        @classmethod
        def name(cls):
            return "fleetyard_endpoints"

        def schema(self):
            return full

        def reader(self, schema):
            return _EndpointReader(fetch, tables, full)

    spark.dataSource.register(EndpointSource)
    return spark.read.format("fleetyard_endpoints").load()
