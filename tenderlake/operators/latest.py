"""Latest-wins deduplication of staged rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct

from tenderlake.operators.joins import (
    repartition_by_keys,
    key_hash,
    lookup_join,
    select_flagged_keys,
    union_by_name,
)


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Collection[str] | None = None,
    headers: DataFrame | None = None,
    near: bool = False,
    **flags: DataFrame,
) -> DataFrame:
    """Return the latest row per key by `period`, then by the greatest other columns, left to right.

    Deduplication uses an aggregate, so duplicates of a hot key are combined map-side. If only some
    `columns` are requested, those to the right of the last one cannot affect the result and are
    neither read nor shuffled. Each entry in `flags` adds a boolean column indicating whether the
    key also exists in that DataFrame. `headers`, which must be unique on a subset of the keys, is
    inner-joined and adds its columns. The flags and the header join reuse the shuffle of `rows`.

    With `near`, for tables that satisfy `can_colocate`, that shuffle colocates adjacent keys, and
    the result can be used as `headers` without another shuffle.
    """
    order_cols = [
        "period",
        *(name for name in rows.columns if name not in (*keys, "period")),
    ]
    output_cols = [name for name in order_cols if columns is None or name in columns]
    if not output_cols and not flags and headers is None and not near:
        return rows.select(*keys).distinct()
    compare_cols = order_cols[: max(map(order_cols.index, output_cols), default=0) + 1]
    projected_df = rows.select(*keys, *compare_cols)
    versions_df = union_by_name(
        [
            projected_df,
            *(
                select_flagged_keys(flag_df, keys, flag)
                for flag, flag_df in flags.items()
            ),
        ]
    )
    group_cols, header_cols = list(keys), []
    if headers is not None:
        join_keys = [key for key in keys if key in headers.columns]
        header_cols = [name for name in headers.columns if name not in join_keys]
        versions_df = lookup_join(versions_df, headers, join_keys, "inner", near)
        # Grouping by all of the join's partition keys avoids a shuffle, unless it split a hot key.
        group_cols.append(key_hash(join_keys, near))
    elif near:
        versions_df = repartition_by_keys(versions_df, keys, near)
        group_cols.insert(0, key_hash(keys, near))
    latest_df = versions_df.groupBy(*group_cols).agg(
        F.max(struct(*compare_cols)).alias("row"),
        *((count(flag) > 0).alias(flag) for flag in flags),
        *(first(name).alias(name) for name in header_cols),
    )
    if flags:
        # Staged rows always have a period, so a key without one exists only in a flag DataFrame.
        latest_df = latest_df.filter(col("row.period").isNotNull())
    return latest_df.select(
        *keys, *(f"row.{name}" for name in output_cols), *flags, *header_cols
    )
