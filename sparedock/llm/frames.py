"""DataFrame helpers shared by the operators: document keys, document filtering and salting of skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode_outer,
    lit,
    pmod,
    row_number,
    split,
    xxhash64,
)

from sparedock.functions.sql import quoted
from sparedock.operators.joins import skew_safe_join
from sparedock.runtime.sizing import core_count, is_small

# Both fields are nullable, as after a table read. A nullability mismatch in a join adds a cast and an extra shuffle.
DOC_KEY_TYPE = "struct<id: long, digest: long>"


def column(name: str) -> Column:
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a struct of ``id`` and ``digest`` that identifies a document even if its id is null or not unique."""
    return F.struct(
        column(id_col).cast("long"), xxhash64(text_or_empty(text_col))
    ).cast(DOC_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str, *reserved: str) -> str:
    """Return a temporary column name that does not collide with existing columns or reserved names."""
    used_names = {existing.lower() for existing in (*df.columns, *reserved)}
    while name in used_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns. Downstream filters on them do not re-evaluate the struct."""
    return with_renamed_struct_fields(df, struct, {name: name for name in field_names})


def with_renamed_struct_fields(
    df: DataFrame, struct: Column, field_to_column: Mapping[str, str]
) -> DataFrame:
    """Like ``with_struct_fields``, but take a mapping from field name to output column name."""
    struct_col = unique_column_name(df, "found", *field_to_column.values())
    # Catalyst inlines a projection's expressions into downstream filters, but not a generator's.
    exploded_df = df.select("*", explode_outer(array(struct)).alias(struct_col))
    return exploded_df.withColumns(
        {name: col(struct_col)[field] for field, name in field_to_column.items()}
    ).drop(struct_col)


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` column, sent as a single string to avoid one JVM call per element."""
    csv_values = ",".join(map(str, values))
    return (split(lit(csv_values), ",") if csv_values else array()).cast("array<long>")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for one split per core. Larger inputs are not shuffled."""
    return df.repartition(core_count(df)) if is_small(df) else df


def keep_documents(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each of the distinct ``document_key`` values in ``keys_df``'s ``doc`` column."""
    key_col = unique_column_name(docs, "doc")
    row_number_col = unique_column_name(docs, "place")
    tiebreaker = F.struct(
        *(column(name) for name in docs.columns if name != text_col)
    ).cast("string")
    dedup_window = Window.partitionBy(key_col).orderBy(
        column(text_col).isNull(), tiebreaker
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    deduped_df = keyed_df.withColumn(
        row_number_col, row_number().over(dedup_window)
    ).where(col(row_number_col) == 1)
    # A semi join would be pushed below the window, where it would need an extra shuffle of the texts.
    return deduped_df.join(
        keys_df.select(col("doc").alias(key_col)).hint("merge"), key_col
    ).drop(key_col, row_number_col)


def salt_skewed_keys(
    df: DataFrame, key: str, rows_per_bucket: int, salt: Column, min_rows: int = 1
) -> DataFrame:
    """Hash each key's rows into ``parts`` buckets of up to about ``rows_per_bucket`` rows, indexed by ``part``.

    Rows with the same key and salt share a bucket. Keys with fewer than ``min_rows`` rows are dropped.
    """
    key_counts_df = df.groupBy(key).count().where(col("count") >= min_rows)
    joined_df = skew_safe_join(
        df,
        key_counts_df.select(key, ceil(col("count") / rows_per_bucket).alias("parts")),
        [key],
    )
    return joined_df.withColumn("part", pmod(xxhash64(salt), col("parts")))
