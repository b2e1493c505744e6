"""The twelve raw extracts of the operational database, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import map_concurrently
from reelmart.functions.measures import MONEY
from reelmart.sources.file_schemas import require_in_every_file
from reelmart.storage.tables import Table

ID = "bigint"
INT = "int"
TEXT = "string"
MOMENT = "timestamp_ntz"


def _define_extract(table_name: str, /, **columns: str) -> tuple[str, Table]:
    return table_name, Table(table_name, columns)


EXTRACTS = dict(
    [
        _define_extract(
            "rentals",
            rental_id=ID,
            rental_date=MOMENT,
            inventory_id=ID,
            customer_id=ID,
            return_date=MOMENT,
            staff_id=ID,
            last_update=MOMENT,
        ),
        _define_extract(
            "payments",
            payment_id=ID,
            customer_id=ID,
            staff_id=ID,
            rental_id=ID,
            amount=MONEY,
            payment_date=MOMENT,
            last_update=MOMENT,
        ),
        _define_extract(
            "rental_customers",
            customer_id=ID,
            first_name=TEXT,
            last_name=TEXT,
            email=TEXT,
            address_id=ID,
            active=INT,
            create_date=MOMENT,
            last_update=MOMENT,
        ),
        _define_extract(
            "addresses",
            address_id=ID,
            address=TEXT,
            address2=TEXT,
            district=TEXT,
            postal_code=TEXT,
            phone=TEXT,
            city_id=ID,
        ),
        _define_extract(
            "films",
            film_id=ID,
            title=TEXT,
            description=TEXT,
            release_year=INT,
            language_id=ID,
            original_language_id=ID,
            rental_duration=INT,
            rental_rate=MONEY,
            length=INT,
            replacement_cost=MONEY,
            rating=TEXT,
            special_features=TEXT,
        ),
        _define_extract("inventory", inventory_id=ID, film_id=ID, store_id=ID),
        _define_extract("actors", actor_id=ID, first_name=TEXT, last_name=TEXT),
        _define_extract("film_actors", film_id=ID, actor_id=ID),
        _define_extract("film_categories", film_id=ID, category_id=ID),
        _define_extract("stores", store_id=ID, manager_staff_id=ID, address_id=ID),
        _define_extract(
            "staff",
            staff_id=ID,
            first_name=TEXT,
            last_name=TEXT,
            email=TEXT,
            store_id=ID,
            active=INT,
        ),
        _define_extract("lookups", lookup_id=ID, kind=TEXT, name=TEXT, country_id=ID),
    ]
)

JUNCTION_EXTRACTS = ("film_actors", "film_categories")


def primary_key(name: str) -> list[str]:
    """Return the extract's primary key columns in the operational database."""
    columns = list(EXTRACTS[name].columns)
    return columns if name in JUNCTION_EXTRACTS else columns[:1]


def extract_path(source_dir: str, name: str) -> str:
    """Return the path of an extract."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, including all row versions and duplicates."""
    return spark.read.schema(EXTRACTS[name].ddl).parquet(extract_path(source_dir, name))


def read_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read all extracts with their declared schemas, keyed by name."""
    return {name: read_extract(spark, source_dir, name) for name in EXTRACTS}


def read_extracts_as_written(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Read all extracts with schemas inferred from their files, keyed by name."""
    dfs = map_concurrently(
        lambda name: spark.read.parquet(extract_path(source_dir, name)), EXTRACTS
    )
    return dict(zip(EXTRACTS, dfs))


def verify_extracts(spark: SparkSession, source_dir: str) -> None:
    """Raise ``SchemaError`` if any extract file has a missing column or a type mismatch.

    Reading with the declared schema is not enough, because Spark fills a missing column with nulls.
    """
    map_concurrently(
        lambda table: require_in_every_file(
            spark, extract_path(source_dir, table.name), table
        ),
        EXTRACTS.values(),
    )
