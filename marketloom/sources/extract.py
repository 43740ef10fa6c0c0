"""Read a raw extract and derive the star schema from it on the fly."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.enrich import with_delivery_features, with_english_category
from marketloom.runtime import run_concurrently
from marketloom.sources import files, schemas
from marketloom.sources.csv_files import CsvSource
from marketloom.sources.parquet_files import is_parquet, read_typed_parquet
from marketloom.sources.schemas import Dataset, Table
from marketloom.sources.star_schema import Shop
from marketloom.sources.text_lines import read_numbered_lines


class Extract(Shop):
    """A directory of raw datasets, each a file or directory named ``NAME.parquet`` or ``NAME.csv``.

    ``file_names`` maps dataset names to custom file names, for sources with their own naming. The
    order files are either a Parquet table of their lines or a directory of the original files.
    With ``infer_types``, undeclared CSV columns get inferred types instead of being read as strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        infer_types: bool = False,
    ):
        super().__init__(spark, folder)
        self._file_names = dict(file_names or {})
        self._infer_types = infer_types
        self._datasets: dict[Dataset, DataFrame] = {}
        self._csv_sources: dict[Dataset, CsvSource] = {}

    def inferring_types(self) -> "Extract":
        """Return a copy of this extract with ``infer_types`` enabled."""
        return Extract(self.spark, self.folder, self._file_names, infer_types=True)

    def locate(self, dataset: Dataset) -> str:
        """Return the dataset's path, or raise ``FileNotFoundError`` naming the missing dataset."""
        custom_name = self._file_names.get(dataset.name)
        names = (
            [custom_name]
            if custom_name
            else [f"{dataset.name}.parquet", f"{dataset.name}.csv"]
        )
        for path in (files.join(self.folder, name) for name in names):
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"Dataset {dataset.name} is missing: {self.folder} has no {' or '.join(names)}"
        )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's declared columns. Parquet files must match the declared types."""
        path = self.locate(dataset)
        if is_parquet(path):
            return self.spark.read.schema(dataset.ddl).parquet(path)
        return self.discover(dataset)

    def discover(self, dataset: Dataset) -> DataFrame:
        """Read all of the dataset's source columns, casting known ones to their declared types."""
        if dataset not in self._datasets:
            self._datasets[dataset] = self._scan(dataset)
        return self._datasets[dataset]

    def discover_all(self) -> dict[str, DataFrame]:
        """Return all nine datasets of the extract, keyed by name."""
        datasets = schemas.EXTRACT_DATASETS
        dfs = run_concurrently(
            self.spark, [partial(self.discover, dataset) for dataset in datasets]
        )
        return {dataset.name: df for dataset, df in zip(datasets, dfs, strict=True)}

    def size(self, dataset: Dataset) -> int:
        """Return the total size of the dataset's files in bytes."""
        return files.size(self.spark, self.locate(dataset))

    def load(
        self, table: Table, write_table: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write all of a table's columns with ``write_table`` and warn about malformed CSV data."""
        df = self.table(table)
        csv_source = self._csv_sources.get(table.dataset)
        if csv_source is None:
            return write_table(df)
        return csv_source.load(
            lambda raw_df: write_table(self._derive(table, raw_df, self.discover))
        )

    @property
    def catalogue(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    def _open(self, table: Table, discover: bool = False) -> DataFrame:
        read_dataset = self.discover if discover else self.read
        return self._derive(table, read_dataset(table.dataset), read_dataset)

    @staticmethod
    def _derive(
        table: Table, raw_df: DataFrame, read_dataset: Callable[[Dataset], DataFrame]
    ) -> DataFrame:
        if table == schemas.ORDERS_FACT:
            return with_delivery_features(raw_df)
        if table == schemas.PRODUCTS_DIM:
            return with_english_category(raw_df, read_dataset(schemas.CATEGORIES))
        return raw_df

    def _scan(self, dataset: Dataset) -> DataFrame:
        path = self.locate(dataset)
        if is_parquet(path):
            return read_typed_parquet(self.spark, path, dataset.types)
        if dataset == schemas.ORDER_FILES:
            return read_numbered_lines(self.spark, path)
        csv_source = CsvSource(
            self.spark, path, dataset.types, infer_others=self._infer_types
        )
        self._csv_sources[dataset] = csv_source
        return csv_source.rows()
