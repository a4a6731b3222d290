"""Catalog table management and SQL execution."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from proteotally.schemas import ColumnTypes, to_ddl
from proteotally.sources.filesystem import (
    HadoopPath,
    claim_output_dir,
    is_write_complete,
)
from proteotally.sources.store import PartitionedStore, compute_fingerprint
from proteotally.sources.tables import create_local_df

SAVE_MODES = {
    "fail": "errorifexists",
    "replace": "overwrite",
    "skip": "ignore",
    "append": "append",
}


class NamedTables:
    """A catalog database whose tables are Parquet directories under ``folder``.

    The directories are the source of truth. A table missing from the session catalog is
    registered on first use, so no metastore is required. If ``database`` is omitted, the name is
    derived from ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = str(HadoopPath(spark, folder))
        self.database = _validate_identifier(
            database or f"proteotally_{compute_fingerprint(self.folder)[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_sql_string(self.folder)}"
        )

    def full_name(self, table: str) -> str:
        return f"{self.database}.{_validate_identifier(table)}"

    def attach(self, table: str) -> bool:
        """Register a table written by an earlier session and return whether it exists."""
        if self.spark.catalog.tableExists(self.full_name(table)):
            return True
        location = f"{self.folder}/{table}"
        if not is_write_complete(self.spark, location):
            return False
        self.spark.catalog.createTable(self.full_name(table), location, "parquet")
        if any("=" in name for name in HadoopPath(self.spark, location).subfolders()):
            self.spark.catalog.recoverPartitions(self.full_name(table))
        return True

    def read(self, table: str) -> DataFrame:
        if not self.attach(table):
            raise FileNotFoundError(f"{self.folder} holds no table {table}")
        return self.spark.table(self.full_name(table))

    def store(
        self, table: str, partition_keys: Sequence[str], schema: ColumnTypes
    ) -> PartitionedStore:
        """Return a store for overwriting a table's partitions one by one. See :meth:`register`."""
        claim_output_dir(self.spark, self.folder)
        return PartitionedStore(
            self.spark,
            f"{self.folder}/{_validate_identifier(table)}",
            partition_keys,
            schema,
        )

    def register(self, table: str, store: PartitionedStore) -> None:
        """Register a :meth:`store` as a table, or recover its partitions if already registered."""
        if not HadoopPath(self.spark, store.root).subfolders():
            # Later sessions infer the schema from the data files, so at least one must exist.
            claim_output_dir(self.spark, store.root)
            placeholder_path = "/".join(
                [store.root, *(f"{key}=0" for key in store.keys)]
            )
            create_local_df(self.spark, [], store.columns).drop(
                *store.keys
            ).write.parquet(placeholder_path)
        HadoopPath(self.spark, f"{store.root}/_SUCCESS").touch()
        if self.spark.catalog.tableExists(self.full_name(table)):
            self.spark.catalog.recoverPartitions(self.full_name(table))
        else:
            self.attach(table)

    def publish(
        self,
        table: str,
        df: DataFrame,
        if_exists: str = "fail",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Save ``df`` as a catalog table and return the table.

        ``if_exists`` is ``fail``, ``replace``, ``skip``, or ``append``, which matches columns
        by name.
        """
        if if_exists not in SAVE_MODES:
            raise ValueError(
                f"if_exists must be one of {', '.join(SAVE_MODES)}: {if_exists!r}"
            )
        claim_output_dir(self.spark, self.folder)
        # A directory that cannot be attached holds at most partial output from an interrupted write.
        mode = SAVE_MODES[if_exists] if self.attach(table) else "overwrite"
        df.write.saveAsTable(
            self.full_name(table),
            "parquet",
            mode,
            list(partition_by) or None,
            path=f"{self.folder}/{table}",
            compression="zstd",
        )
        return self.spark.table(self.full_name(table))

    def sql(
        self, statement: str, parameters: Mapping | Sequence | None = None
    ) -> DataFrame:
        """Run SQL in this database. See :func:`run_in_database`."""
        for table in HadoopPath(self.spark, self.folder).subfolders():
            self.attach(table)
        return run_in_database(self.spark, self.database, statement, parameters)


def run_in_database(
    spark: SparkSession,
    database: str,
    statement: str,
    parameters: Mapping | Sequence | None,
) -> DataFrame:
    """Run SQL in a catalog database, binding ``:name`` markers to a mapping or ``?`` to a list.

    Parameters are bound as values and are never interpolated into the SQL text.
    """
    if parameters is not None:
        parameters = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement, args=parameters)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def swap_views_atomically(
    spark: SparkSession,
    database: str,
    schemas: Mapping[str, ColumnTypes],
    queries: Mapping[str, Sequence[str]],
) -> None:
    """Atomically redefine each table in a catalog database as the union of its ``queries``.

    A catalog can only update one object at a time, so each table is a fixed view that filters a
    shared union view, and only the shared view is altered. The optimizer prunes the union branches
    that belong to other tables.
    """
    database = _validate_identifier(database)
    branches = []
    for table, schema in schemas.items():
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
        )
        struct_exprs = {
            name: f"CAST(NULL AS struct<{to_ddl(fields)}>) AS {name}"
            for name, fields in schemas.items()
        }
        struct_exprs[table] = f"struct({', '.join(schema)}) AS {table}"
        for query in queries[table] or [f"SELECT {null_columns} LIMIT 0"]:
            branches.append(
                f"SELECT '{table}' AS name, {', '.join(struct_exprs.values())} FROM ({query})"
            )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    ddl_command = (
        "ALTER" if spark.catalog.tableExists(f"{database}.all_tables") else "CREATE"
    )
    spark.sql(
        f"{ddl_command} VIEW {database}.all_tables AS {' UNION ALL '.join(branches)}"
    )
    for table in map(_validate_identifier, schemas):
        view_query = (
            f"SELECT {table}.* FROM {database}.all_tables WHERE name = '{table}'"
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{table} AS {view_query}")


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that cannot bind parameters."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid database or table name: {name!r}")
    return name
