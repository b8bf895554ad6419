"""Access to datasets: read-only folders with one ``<table>.parquet`` for each stored table and feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickvault import schemas
from tickvault.files import Folder
from tickvault.scaling.scratch import new_scratch_path
from tickvault.session import configure_session
from tickvault.sources.landing import Landing
from tickvault.sources.tables import Table
from tickvault.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(schemas.BY_NAME[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of a dataset."""
    return [read_table(spark, data_dir, name) for name in names]


def bootstrap_tables(warehouse: Warehouse, data_dir: str, *tables: Table) -> Warehouse:
    """Initialize any ``tables`` missing from the warehouse from a dataset's files, without copying the data.

    Declared columns use their declared types, so timezone-naive timestamps read as UTC. Extra columns are kept.
    """
    source_dir = Folder(warehouse.spark, data_dir).path
    with warehouse.transaction() as tx:
        for table in tables:
            path = f"{source_dir}/{table.name}.parquet"
            declared_schema = StructType.fromDDL(table.schema)
            file_schema = warehouse.spark.read.parquet(path).schema
            extra_fields = [
                field
                for field in file_schema
                if field.name not in declared_schema.names
            ]
            tx.create(table, StructType([*declared_schema, *extra_fields]), origin=path)
    return warehouse


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse initialized from the dataset's ``tables``."""
    return bootstrap_tables(
        Warehouse(spark, new_scratch_path(spark, "warehouse")), data_dir, *tables
    )


def create_scratch_landing(spark: SparkSession, data_dir: str, *feeds: str) -> Landing:
    """Create a temporary landing zone and write the dataset's ``feeds`` to it unchanged."""
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    for feed in feeds:
        landing.deliver(feed, read_table(spark, data_dir, feed))
    return landing
