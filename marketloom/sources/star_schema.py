"""Source-independent interface to the star schema tables that reports read."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.orders import PURCHASED_AT
from marketloom.functions.times import within_dates
from marketloom.operators.enrich import with_payment_total
from marketloom.runtime import run_concurrently
from marketloom.sources import schemas
from marketloom.sources.schemas import QUERYABLE_NAMES, Table


class Shop(ABC):
    """Base class for accessing the eight tables of the star schema.

    Reports use the properties, which rely on the schema declared for an extract or recorded by a
    warehouse and so trigger no Spark job. ``table`` discovers the actual schema from the files, for
    loads, exports and checks that need every column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[Table, DataFrame] = {}

    @abstractmethod
    def _open(self, table: Table, discover: bool = False) -> DataFrame: ...

    def table(self, table: Table) -> DataFrame:
        """Return a dimension or fact table with all its columns."""
        if table not in self._opened:
            self._opened[table] = self._open(table, discover=True)
        return self._opened[table]

    def tables(
        self, tables: Sequence[Table] = schemas.WAREHOUSE_TABLES
    ) -> dict[str, DataFrame]:
        """Return the given tables with all their columns, keyed by name."""
        dfs = run_concurrently(
            self.spark, [partial(self.table, table) for table in tables]
        )
        return {table.name: df for table, df in zip(tables, dfs, strict=True)}

    @property
    def orders(self) -> DataFrame:
        return self._open(schemas.ORDERS_FACT)

    @property
    def items(self) -> DataFrame:
        return self._open(schemas.ORDER_ITEMS_FACT)

    @property
    def payments(self) -> DataFrame:
        return self._open(schemas.PAYMENTS_FACT)

    @property
    def reviews(self) -> DataFrame:
        return self._open(schemas.REVIEWS_FACT)

    @property
    def customers(self) -> DataFrame:
        return self._open(schemas.CUSTOMERS_DIM)

    @property
    def sellers(self) -> DataFrame:
        return self._open(schemas.SELLERS_DIM)

    @property
    def products(self) -> DataFrame:
        return self._open(schemas.PRODUCTS_DIM)

    @property
    def geolocation(self) -> DataFrame:
        return self._open(schemas.GEOLOCATION_DIM)

    @property
    def catalogue(self) -> DataFrame:
        """The products, for callers that deduplicate by id and need no category translation."""
        return self.products

    def orders_between(self, start: date | None, end: date | None) -> DataFrame:
        """Return orders purchased from ``start`` through ``end``, or all orders if either is None."""
        return self.orders.filter(within_dates(PURCHASED_AT, start, end))

    def by_name(self, name: str) -> DataFrame:
        """Look up a table, or the view of orders with payment totals, by its SQL name."""
        if name == schemas.ORDERS_VIEW:
            return with_payment_total(self.table(schemas.ORDERS_FACT), self.payments)
        for table in schemas.WAREHOUSE_TABLES:
            if table.name == name:
                return self.table(table)
        raise ValueError(
            f"Unknown table {name!r}; choose from {', '.join(QUERYABLE_NAMES)}"
        )

    def register_views(self, names: Iterable[str] = QUERYABLE_NAMES) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self.by_name(name).createOrReplaceTempView(name)
