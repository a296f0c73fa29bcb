"""Column selection, casting and reshaping helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.dates import format_month
from cardmill.functions.sql_text import (
    Scalar,
    finite,
    literal,
    quote_identifier,
    to_sql_array,
)


def select_by_name(
    columns: Iterable[str], contains: str = "", exclude: Iterable[str] = ()
) -> list[str]:
    """Return the column names that contain the given substring and are not excluded, preserving order."""
    excluded = set(exclude)
    return [
        column for column in columns if contains in column and column not in excluded
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but for SQL expressions. Existing columns keep their position and new ones are appended."""
    select_exprs = {column: quote_identifier(column) for column in df.columns}
    select_exprs |= {
        column: f"{expression} AS {quote_identifier(column)}"
        for column, expression in expressions.items()
    }
    return df.selectExpr(*select_exprs.values())


def cast_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types. NaN becomes null."""
    casts = {
        column: f"CAST({quote_identifier(column)} AS {dtype})"
        for column, dtype in schema.items()
    }
    casts |= {
        column: f"nanvl({casts[column]}, NULL)"
        for column, dtype in schema.items()
        if dtype == "double"
    }
    return df.selectExpr(
        *(f"{cast} AS {quote_identifier(column)}" for column, cast in casts.items())
    )


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, Scalar]) -> DataFrame:
    """Replace each column's sentinel value for "unknown" with null."""
    return with_expressions(
        df,
        {
            column: f"nullif({quote_identifier(column)}, {literal(sentinel)})"
            for column, sentinel in sentinels.items()
        },
    )


def stamp_month(df: DataFrame, output_col: str = "date_of_data") -> DataFrame:
    """Replace the `month` index with its yyyyMM label, keeping the column position."""
    return df.withColumn("month", format_month()).withColumnRenamed("month", output_col)


def conform_output(df: DataFrame) -> DataFrame:
    """Apply the standard feature table layout: customer, month label, then features with decimals cast to double."""
    decimal_casts = {
        name: f"double({quote_identifier(name)})"
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    typed_df = with_expressions(df, decimal_casts) if decimal_casts else df
    return typed_df.select(
        "customer_id",
        format_month().alias("date_of_data"),
        F.expr("* EXCEPT (customer_id, month)"),
    )


def to_finite_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing non-finite values with null."""
    return F.expr(f"array({', '.join(map(finite, columns))})")


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot `value_cols` into `place` (the column's index in the list) and `value` (null unless finite).

    An index is cheaper to group and shuffle by than a name. Use `name_at_index` to map it back afterwards.
    """
    value_exprs = ", ".join(
        f"double({quote_identifier(column)})" for column in value_cols
    )
    long_df = df.selectExpr(
        *id_cols, f"posexplode(array({value_exprs})) AS (place, value)"
    )
    return long_df.selectExpr(*id_cols, "place", f"{finite('value')} AS value")


def name_at_index(names: Sequence[str], index_expr: str = "place") -> Column:
    """Look up a name by its zero-based index, given as a SQL expression."""
    return F.expr(f"{to_sql_array(names)}[{index_expr}]")
