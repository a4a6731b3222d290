"""Plain, gzip and zstd text files as lines and as tab-separated fields."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    format_string,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    when,
)

from proteotally.functions.text import prevent_inlining
from proteotally.schemas import ColumnTypes
from proteotally.session import clone_session
from proteotally.sources.filesystem import SourceFile, escape_glob
from proteotally.sources.frames import find_splits, scan_splits
from proteotally.sources.tables import create_local_df
from proteotally.workspace import materialize

FileLabelFn = Callable[[SourceFile], str]


def _scan_lines(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    """Read files as ``uri, split, line``, with each split's lines contiguous and in order."""
    splits = find_splits(spark, files)
    lines_df = _scan_with_spark(spark, [file for file in files if file not in splits])
    return lines_df.union(scan_splits(spark, splits)) if splits else lines_df


def _scan_with_spark(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    if not files:
        return create_local_df(
            spark, [], {"uri": "string", "split": "bigint", "line": "string"}
        )
    return spark.read.text(
        [escape_glob(file.path) for file in files], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def _label(
    lines_df: DataFrame, files: Sequence[SourceFile], labels: dict[str, FileLabelFn]
) -> DataFrame:
    files_df = create_local_df(
        lines_df.sparkSession,
        [
            (file.uri, file.path, *(label_fn(file) for label_fn in labels.values()))
            for file in files
        ],
        dict.fromkeys(["uri", "file_path", *labels], "string"),
    )
    # Broadcast the file listing: it is no larger than Spark's own, and the lines have no size estimate.
    return broadcast(files_df).join(lines_df, "uri").drop("uri", "split")


def read_lines(
    spark: SparkSession, files: Sequence[SourceFile], **labels: FileLabelFn
) -> DataFrame:
    """Read each ``line`` with its ``file_path`` and one column per label, computed once per file."""
    return _label(_scan_lines(spark, files), files, labels)


def read_numbered_lines(
    spark: SparkSession, files: Sequence[SourceFile], **labels: FileLabelFn
) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file.

    Lines are numbered within each split during the scan, so only per-split counts are shuffled.
    Materializing the lines also makes the contents of a compressed file splittable.
    """
    scanned_df = _scan_lines(get_read_session(spark, files), files)
    lines_df = materialize(
        scanned_df.withColumn("scan_id", monotonically_increasing_id()), spark
    )
    cumulative_lines = F.sum("n_lines").over(Window.partitionBy("uri").orderBy("split"))
    offsets_df = (
        lines_df.groupBy("uri", "split")
        .agg(count("*").alias("n_lines"), F.max("scan_id").alias("last_id"))
        .select("uri", "split", (cumulative_lines - col("last_id")).alias("shift"))
    )
    numbered_df = lines_df.join(offsets_df, ["uri", "split"]).selectExpr(
        "uri", "scan_id + shift AS line_no", "line"
    )
    return _label(numbered_df, files, labels)


def get_read_session(spark: SparkSession, files: Iterable[SourceFile]) -> SparkSession:
    """Return ``spark``, or a clone that does not split ``.zstd`` files if there are any.

    Spark decompresses ``.zstd`` files but, unlike ``.zst``, treats them as splittable, and then
    fails on any file larger than one split.
    """
    zstd_sizes = [file.size for file in files if file.path.endswith(".zstd")]
    conf_keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    no_split_conf = dict.fromkeys(conf_keys, str(max([*zstd_sizes, 1 << 27])))
    return clone_session(spark, no_split_conf) if zstd_sizes else spark


def split_fields(
    lines_df: DataFrame, fields: ColumnTypes, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split tab-separated lines into typed columns, failing on a wrong field count or invalid value.

    Empty fields become null, and quotes and spaces are treated literally. Unlike the CSV reader,
    this keeps rows whose fields are all empty.
    """
    parts = split("line", "\t")
    error_message = format_string(
        f"%s: expected {len(fields)} tab-separated fields in line: %s",
        "file_path",
        "line",
    )
    validated_parts = when(size(parts) == len(fields), parts).otherwise(
        raise_error(error_message)
    )
    cast_exprs = [
        f"CAST(nullif(parts[{index}], '') AS {data_type}) AS {name}"
        for index, (name, data_type) in enumerate(fields.items())
    ]
    non_empty_df = lines_df.filter("line != ''")
    return non_empty_df.withColumn(
        "parts", prevent_inlining(validated_parts)
    ).selectExpr(*keep_cols, *cast_exprs)
