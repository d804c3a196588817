"""Label encoding and count encoding for categorical columns.

A *dictionary* has one row per ``column_name`` and ``category`` (the value as a string). Fitting is
separate from applying, so one dictionary can be reused across tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import salted_join, find_hot_keys
from cohortcast.operators.profiling import INTEGER_BITS
from cohortcast.operators.ranking import with_row_number
from cohortcast.runtime import materialize

BROADCAST_BYTES_PER_COLUMN = 8 << 20
_BYTES_PER_ENTRY = 64


def value_counts(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute the frequency ``n`` of each non-null value in string or integer columns, in a single scan.

    ``number`` holds the numeric value of an integer category. Each row is weighted by the ``weight`` expression.
    """
    dtypes = dict(df.dtypes)
    entries = ", ".join(
        f"named_struct('column_name', '{name}', 'category', string(`{name}`), "
        f"'number', bigint({f'`{name}`' if dtypes[name] in INTEGER_BITS else 'NULL'}))"
        for name in columns
    )
    unpivoted = df.selectExpr(f"inline(array({entries}))", f"{weight} AS n").filter(
        "category IS NOT NULL"
    )
    return unpivoted.groupBy("column_name", "category", "number").agg(
        F.sum("n").alias("n")
    )


def fit_dictionary(
    df: DataFrame, columns: Sequence[str], weight: str = "1", keep_numbers: bool = False
) -> DataFrame:
    """Build a dictionary with each value's frequency ``n`` and its index in sort order as ``code``.

    Strings sort by code point and integers by value. With ``keep_numbers``, an integer is used as its own code.
    """
    counts = value_counts(df, columns, weight)
    dictionary = with_row_number(
        counts, ["number", "category"], within="column_name", name="code"
    )
    if keep_numbers:
        dictionary = dictionary.withColumn("code", F.coalesce("number", "code"))
    return dictionary.drop("number")


def pool_rare_values(dictionary: DataFrame, min_count: int = 2) -> DataFrame:
    """Add ``pooled_code``: 0 for values too rare to learn from (``n < min_count``), otherwise ``code + 1``."""
    return dictionary.withColumn(
        "pooled_code", F.when(F.col("n") < min_count, 0).otherwise(F.col("code") + 1)
    )


def scale_counts(dictionary: DataFrame) -> DataFrame:
    """Add ``scaled_count``: the frequency of each ``pooled_code``, min-max scaled within its column.

    The result is null for columns whose codes all have the same frequency.
    """
    is_rare = F.col("pooled_code") == 0
    observed = dictionary.filter("n > 0")
    rare_total = F.sum(F.when(is_rare, F.col("n")))
    common_count = F.when(~is_rare, F.col("n"))
    column_stats = observed.groupBy("column_name").agg(
        rare_total.alias("pool"),
        F.least(F.min(common_count), rare_total).alias("low"),
        F.greatest(F.max(common_count), rare_total).alias("high"),
    )
    frequency = F.when(is_rare, F.col("pool")).otherwise(F.col("n"))
    scaled = F.try_divide(frequency - F.col("low"), F.col("high") - F.col("low"))
    joined = observed.join(F.broadcast(column_stats), "column_name")
    return joined.select(*dictionary.columns, scaled.alias("scaled_count"))


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    targets: Mapping[str, str],
    field_suffixes: Mapping[str, str],
) -> DataFrame:
    """Encode columns by dictionary lookup; nulls and unseen values map to null.

    ``targets`` maps each input column to its output name, and ``field_suffixes`` maps dictionary
    columns to a suffix for that name. The join strategy depends on the measured size of each column's
    entries: low-cardinality columns share one broadcast, and the rest use shuffle joins.
    """
    entries = materialize(
        dictionary.select(
            "column_name",
            F.concat("column_name", F.lit("="), "category").alias("entry"),
            F.struct(*field_suffixes).alias("found"),
        )
    )
    sizes = entries.groupBy("column_name").agg(
        F.sum(F.octet_length("entry") + _BYTES_PER_ENTRY).alias("bytes")
    )
    large_columns = [
        row.column_name
        for row in sizes.filter(F.col("bytes") > BROADCAST_BYTES_PER_COLUMN).collect()
    ]
    broadcast_entries = F.broadcast(
        entries.filter(~F.col("column_name").isin(large_columns)).drop("column_name")
    )

    keyed = df.selectExpr(
        "*",
        *[f"concat('{name}=', string(`{name}`)) AS _entry_{name}" for name in targets],
    )
    joined = keyed
    for name in targets:
        join_key = f"_entry_{name}"
        result_col = f"_found_{name}"
        if name in large_columns:
            column_entries = entries.filter(F.col("column_name") == name).drop(
                "column_name"
            )
            joined = salted_join(
                joined,
                column_entries.toDF(join_key, result_col),
                join_key,
                hot=find_hot_keys(keyed, join_key),
            )
        else:
            joined = joined.join(
                broadcast_entries.toDF(join_key, result_col), join_key, "left"
            )

    output_exprs = {name: f"`{name}`" for name in df.columns}
    for field, suffix in field_suffixes.items():
        output_exprs |= {
            target + suffix: f"_found_{name}.{field}"
            for name, target in targets.items()
        }
    return joined.selectExpr(
        *[f"{expr} AS `{name}`" for name, expr in output_exprs.items()]
    )


def label_encode(
    df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Replace each value with its index in sort order. Encodes all string columns by default."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    columns = [name for name in columns if name not in exclude]
    return apply_dictionary(
        df, fit_dictionary(df, columns), dict(zip(columns, columns)), {"code": ""}
    )


def count_encode(
    df: DataFrame, targets: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Add each column's pooled code as ``<target>`` and its scaled frequency as ``<target>_count``.

    Use ``weight`` to encode a dimension table as if it had been joined to its fact table.
    """
    dictionary = scale_counts(
        pool_rare_values(fit_dictionary(df, list(targets), weight, keep_numbers=True))
    )
    return apply_dictionary(
        df, dictionary, targets, {"pooled_code": "", "scaled_count": "_count"}
    )


def build_id_codes(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of an id column, with their index in sort order as ``<key>_enc``."""
    return with_row_number(df.select(key).dropna().distinct(), [key], name=f"{key}_enc")
