"""Wide-format matrices (one column per feature) for tools that do not accept long format."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    from_json,
    inline,
    map_entries,
    map_from_entries,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from proteotally.session import session_settings
from proteotally.workspace import materialize

DEFAULT_MAX_COLUMNS = 10_000
ROW_LABEL = "isolate"


def _wide_matrix_conf(spark: SparkSession) -> AbstractContextManager:
    """Enable case sensitivity so feature names that differ only in case stay distinct columns."""
    return session_settings(spark, {"spark.sql.caseSensitive": "true"})


def write_wide_matrix(
    cells_df: DataFrame,
    path: str,
    feature_col: str = "go",
    max_columns: int = DEFAULT_MAX_COLUMNS,
) -> None:
    """Pivot ``isolate, feature, cell_value`` rows to one column per feature and write as Parquet.

    Rows and columns are sorted by name, and missing cells are null. Each row is aggregated into a
    map and parsed as a struct, since ``pivot`` would plan and compile one aggregate per column.
    """
    features_df = (
        cells_df.select(feature_col)
        .distinct()
        .orderBy(feature_col)
        .limit(max_columns + 1)
    )
    columns = [name for (name,) in features_df.collect()]
    if len(columns) > max_columns:
        raise ValueError(
            f"the matrix has more than {max_columns} columns;"
            " raise max_columns or keep one row per cell"
        )
    if ROW_LABEL in columns:
        raise ValueError(
            f"a feature named {ROW_LABEL!r} would clash with the column of row names"
        )
    rows_df = (
        cells_df.groupBy(ROW_LABEL)
        .agg(
            map_from_entries(collect_list(struct(feature_col, "cell_value"))).alias(
                "row"
            )
        )
        .orderBy(ROW_LABEL)
    )
    row_schema = StructType([StructField(name, DoubleType()) for name in columns])
    pivot_exprs = (
        [inline(array(from_json(to_json("row"), row_schema)))] if columns else []
    )
    with _wide_matrix_conf(cells_df.sparkSession):
        rows_df.select(ROW_LABEL, *pivot_exprs).write.parquet(path, compression="zstd")


def read_wide_matrix(
    spark: SparkSession, path: str, feature_col: str = "go"
) -> DataFrame:
    """Read a wide matrix and unpivot it to ``isolate, feature, column_no, cell_value``, keeping nulls."""
    with _wide_matrix_conf(spark):
        matrix_df = spark.read.parquet(path)
        row_json = to_json(
            expr(f"struct(* EXCEPT ({ROW_LABEL}))"), {"ignoreNullFields": "false"}
        )
        entries = map_entries(from_json(row_json, "map<string, double>"))
        cells_df = matrix_df.select(
            ROW_LABEL, posexplode(entries).alias("column_no", "cell")
        )
        return materialize(
            cells_df.selectExpr(
                ROW_LABEL,
                f"cell.key AS {feature_col}",
                "column_no",
                "cell.value AS cell_value",
            )
        )
