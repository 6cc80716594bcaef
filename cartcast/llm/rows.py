"""DataFrame helpers that preserve the caller's columns and avoid column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.draws import uniform
from cartcast.operators.skew import join_lookup_table

# Every operator treats null text as an empty string.
TEXT = "coalesce(text, '')"


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return `base_name`, with underscores appended until it no longer collides with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key, so that nulls match each other and nothing else."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unused_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join a (key, value) lookup table with unique keys, adding the value as `name`, or null if unmatched.

    The table is broadcast only if its measured size is small. Otherwise hot keys are joined separately.
    """
    key_name = unused_column_name(df, "lookup_key")
    keyed_df = df.withColumn(key_name, key).drop(name)
    return join_lookup_table(
        keyed_df, lookup_df.toDF(key_name, name), key_name, "left"
    ).drop(key_name)


def sample_texts(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample about `n` rows by text, adding the uniform random value as `draw`. Duplicate texts are sampled together.

    Apply a limit to the result for a hard cap. A limit alone would send `n` rows from every partition to one task.
    """
    df_with_draw = df.withColumn("draw", F.expr(uniform("text", seed, "'sample'")))
    return df_with_draw.filter(F.col("draw") < n / max(df.count(), 1))


def pack_original_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into the `original` struct, alongside working columns derived from them."""
    return df.select(
        F.struct("*").alias("original"),
        *[column.alias(name) for name, column in working_columns.items()]
    )


def restore_original_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo `pack_original_columns`, keeping the working columns named in `added_columns`."""
    names = [
        name
        for name in df.schema["original"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *[F.col("original")[name].alias(name) for name in names], *added_columns
    )
