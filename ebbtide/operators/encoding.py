"""Label encoding for strings. Dictionaries are DataFrames, so they can be as large as the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.sources.scratch import broadcast_if_small, stored

NULL_LABEL = "None"


def _label(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_LABEL))


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def label_dictionary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Assign a zero-based ID to each distinct ``label`` per ``column_name``, in code point order.

    ``columns`` defaults to all string columns. Nulls map to the label ``"None"``.
    """
    pairs = explode_rows(
        {"column_name": name, "label": _label(name)}
        for name in columns or _text_columns(df)
    )
    labels_df = df.select(pairs).distinct()
    return GlobalOrder.by_value(labels_df, "label", by=["column_name"]).numbered(
        "label_id"
    )


def encode_labels(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Label-encode string columns and return the result with its :func:`label_dictionary`.

    The broadcast size check runs per column, so only high-cardinality columns require a shuffle.
    """
    columns = columns or _text_columns(df)
    dictionary_df = stored(label_dictionary(df, columns))
    for name in columns:
        ids_df = dictionary_df.filter(F.col("column_name") == name).select(
            F.col("label").alias("_label"), F.col("label_id").alias("_id")
        )
        joined_df = df.withColumn("_label", _label(name)).join(
            broadcast_if_small(ids_df), "_label"
        )
        df = joined_df.withColumn(name, F.col("_id")).select(df.columns)
    return df, dictionary_df


def domain_dictionary(df: DataFrame) -> DataFrame:
    """Map each distinct ``domain_code`` to a ``domain_id``. Materialize this before joining."""
    dictionary_df = label_dictionary(df, ["domain_code"])
    return dictionary_df.select("label_id", "label").toDF("domain_id", "domain_code")


def decode_labels(
    df: DataFrame, dictionary_df: DataFrame, output_col: str = "domain_code"
) -> DataFrame:
    """Add the domain code for each ``domain_id`` as ``output_col``, or null for unknown IDs.

    Spark broadcasts a materialized dictionary only if its files are small. Otherwise both sides
    are shuffled, and adaptive query execution splits the skewed partitions.
    """
    codes_df = dictionary_df.select("domain_id", F.col("domain_code").alias(output_col))
    return df.join(codes_df, "domain_id", "left").select(*df.columns, output_col)
