"""Creating, writing and describing a warehouse in a folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import SchemaError, SetupError
from dinescope.operators.joins import union_all
from dinescope.schema import DIMENSIONS, FACT, STAR_TABLES, Table
from dinescope.session import run_in_parallel
from dinescope.sources.files import exists, is_file, list_names
from dinescope.sources.tables import (
    append_batches,
    in_batch,
    read_table,
    create_local_dataframe,
    table_path,
    write_tables,
)
from dinescope.warehouse.star import Star

_COPY_BATCH = "copied"
_COLUMN_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, "
    "required boolean, max_length int"
)


def reset_star(spark: SparkSession, folder: str) -> None:
    """Overwrite the five tables with empty ones that store their constraints as column metadata."""
    # Truncate the facts first, so that an interruption leaves no orphaned foreign keys.
    write_star(_empty_star(spark), folder, (FACT,))
    write_star(_empty_star(spark), folder, DIMENSIONS)


def create_star(spark: SparkSession, folder: str) -> None:
    """Create any of the five tables that don't exist yet."""
    missing_tables = tuple(
        t for t in STAR_TABLES if not exists(spark, table_path(folder, t.name))
    )
    if missing_tables:
        write_star(_empty_star(spark), folder, missing_tables)


def seed_star(
    spark: SparkSession,
    source: Star,
    folder: str,
    tables: tuple[Table, ...] = STAR_TABLES,
) -> None:
    """Copy tables from `source` that are missing in `folder` or whose copy was interrupted."""

    def needs_copy(table: Table) -> bool:
        path = table_path(folder, table.name)
        if is_file(spark, path):
            raise SetupError(
                f"{path} is a single file, to which nothing can be appended"
            )
        return set(list_names(spark, path)) <= {f"batch={_COPY_BATCH}"}

    tables_to_copy = tuple(filter(needs_copy, tables))
    if tables_to_copy:
        append_star(source, folder, _COPY_BATCH, tables_to_copy)


def write_star(
    star: Star, folder: str, tables: tuple[Table, ...] = STAR_TABLES
) -> Star:
    """Overwrite the given warehouse tables in `folder` and return the written tables."""
    written = write_tables({t.name: star[t].to(t.schema) for t in tables}, folder)
    return Star(lambda table: written[table.name])


def append_star(star: Star, folder: str, batch: str, tables: tuple[Table, ...]) -> Star:
    """Idempotently append a named batch to the given tables and return the written batch."""
    written = append_batches(
        {t.name: star[t].to(t.schema) for t in tables}, folder, batch
    )
    return Star(lambda table: written[table.name])


def read_as_stored(spark: SparkSession, folder: str) -> Star:
    """Eagerly open all five tables, using their file schemas instead of the declared ones."""
    dataframes = run_in_parallel(
        spark, [partial(read_table, spark, folder, t.name) for t in STAR_TABLES]
    )
    return Star.of(dict(zip(STAR_TABLES, dataframes, strict=True)))


def read_verified(spark: SparkSession, folder: str) -> Star:
    """Open all five tables, raising `SchemaError` on missing columns or type mismatches."""
    star = read_as_stored(spark, folder)
    mismatches = []
    for table in STAR_TABLES:
        actual_types = dict(star[table].dtypes)
        for field in table.fields:
            expected = field.type.simpleString()
            if actual_types.get(field.name) != expected:
                actual = actual_types.get(field.name, "missing")
                mismatches.append(
                    f"{table.name}.{field.name} should be {expected} but is {actual}"
                )
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return star


def count_rows(star: Star) -> DataFrame:
    """Return the `row_count` of each table."""
    return union_all(
        star[t].selectExpr(f"'{t.name}' AS table_name", "count(*) AS row_count")
        for t in STAR_TABLES
    )


def describe_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's stored type and constraints, along with its table's row count."""
    star = read_as_stored(spark, folder)
    columns = [
        (
            table.name,
            field.name,
            position,
            field.dataType.simpleString(),
            field.metadata.get("required", False),
            field.metadata.get("max_length"),
        )
        for table in STAR_TABLES
        for position, field in enumerate(star[table].schema, start=1)
    ]
    return create_local_dataframe(spark, columns, _COLUMN_DESCRIPTION_SCHEMA).join(
        count_rows(star), "table_name"
    )


def measure_batch_growth(spark: SparkSession, folder: str, batch: str) -> DataFrame:
    """Count each table's stored rows with and without `batch`, along with its distinct ids."""
    ids = union_all(
        read_table(spark, folder, table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("id"),
            in_batch(table.name, batch).alias("added"),
        )
        for table in STAR_TABLES
    )
    counts = ids.groupBy("table_name").agg(
        F.count_if(~F.col("added")).alias("rows_before"),
        F.count_if("added").alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    table_names = create_local_dataframe(
        spark, [(table.name,) for table in STAR_TABLES], "table_name string"
    )
    return table_names.join(counts, "table_name", "left").fillna(0)


def _empty_star(spark: SparkSession) -> Star:
    return Star(lambda table: create_local_dataframe(spark, [], table.schema))
