"""Foreign key lookups that never drop or duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from loadbay.functions.names import column
from loadbay.operators.skew import salted_join


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key ``column`` and the table it references.

    The table may have several rows per ``key``, which defaults to the column's name. ``attributes``
    come from the row that ranks highest by ``newest_by``, with ties broken by the attributes.
    """

    column: str
    table: DataFrame
    key: str | None = None
    attributes: Sequence[str] = ()
    newest_by: Sequence[str] = ()


def resolve_foreign_key(
    df: DataFrame, reference: ForeignKey, dangling_flag: str | None = None
) -> DataFrame:
    """Left join the referenced row's attributes and set unmatched foreign keys to null.

    ``dangling_flag`` names a boolean column that distinguishes unmatched keys from keys that were
    already null.
    """
    foreign_key = column(reference.column)
    referenced_key = column(reference.key or reference.column)
    order_columns = map(
        column, dict.fromkeys([*reference.newest_by, *reference.attributes])
    )
    match_agg = F.max(struct(*order_columns)) if reference.attributes else count("*")
    grouped = reference.table.filter(referenced_key.isNotNull()).groupBy(
        referenced_key.alias(reference.column)
    )
    joined_df = salted_join(
        df, grouped.agg(match_agg.alias("_match")), [reference.column], "left"
    )

    is_matched = col("_match").isNotNull()
    output_columns = {name: column(name) for name in df.columns}
    output_columns[reference.column] = when(is_matched, foreign_key)
    output_columns |= {name: col("_match")[name] for name in reference.attributes}
    if dangling_flag:
        output_columns[dangling_flag] = foreign_key.isNotNull() & ~is_matched
    return joined_df.select(
        *(value.alias(name) for name, value in output_columns.items())
    )
