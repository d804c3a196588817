"""Read and write headerless TSV files with no quoting or trimming. Empty fields represent nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators.ranking import with_file_row_number


def cast_fields(fields_col: str, schema: StructType) -> list[Column]:
    """Cast an array column of raw fields to the schema's columns."""
    return [
        F.expr(
            f"CAST(nullif({fields_col}[{index}], '') AS {field.dataType.simpleString()}) AS {field.name}"
        )
        for index, field in enumerate(schema)
    ]


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_number_col: str | None = None,
) -> DataFrame:
    """Read a TSV file or directory, failing on any line that does not match the schema.

    If ``line_number_col`` is set, prepend a column of 1-based line numbers, with files ordered by name.
    """
    lines = spark.read.text(path)
    leading_cols = []
    if line_number_col:
        lines = with_file_row_number(lines, line_number_col, start=1)
        leading_cols = [line_number_col]
    fields = F.split("value", "\t")
    error_message = F.concat(
        F.lit(f"expected {len(schema)} fields in {path}, found: "), "value"
    )
    validated = F.when(F.size(fields) == len(schema), fields).otherwise(
        F.raise_error(error_message)
    )
    return lines.withColumn("fields", validated).select(
        *leading_cols, *cast_fields("fields", schema)
    )


def write_tsv(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write ``df`` as TSV files in a new directory.

    If ``order_by`` is set, rows are globally sorted by that column when the files are read in name order.
    The sort column is not written.
    """
    fields = [
        F.expr(f"coalesce(string(`{name}`), '')")
        for name in df.columns
        if name != order_by
    ]
    ordered = df.orderBy(order_by) if order_by else df
    ordered.select(F.concat_ws("\t", *fields)).write.text(path)
