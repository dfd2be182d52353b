"""Schema evolution: promote new source fields from rescued data to columns of the raw table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    struct,
    when,
)

from loadlens.functions import json_text
from loadlens.operators.cleaning import RAW_COLUMNS
from loadlens.sources.landing import RECORD_FIELDS

FIXED_COLUMNS = (*RAW_COLUMNS, "rescued_fields")
# Exceeding this limit suggests that data values are being used as field names, which should not become columns.
MAX_FIELD_NAMES = 10_000


def get_promoted_columns(raw: DataFrame) -> list[str]:
    """Return the columns previously added to the raw table by schema evolution."""
    return [name for name in raw.columns if name not in FIXED_COLUMNS]


def find_promotable_fields(raw: DataFrame) -> list[str]:
    """Return the rescued field names that can be promoted to columns.

    Column names are case-insensitive. A field stays rescued if its name is empty or collides with a known field
    or column. Among new names that differ only by case, the one that sorts last is promoted.
    """
    fields = json_text.object_fields(col("rescued_data"))
    rescued_keys = raw.dropna(subset="rescued_data").select(explode(map_keys(fields)))
    names = sorted(
        row[0] for row in rescued_keys.distinct().limit(MAX_FIELD_NAMES + 1).collect()
    )
    if len(names) > MAX_FIELD_NAMES:
        raise ValueError(
            f"the rescued data holds more than {MAX_FIELD_NAMES} different names"
        )
    reserved = {
        name.lower()
        for name in (
            "",
            json_text.CORRUPT_RECORD,
            *RECORD_FIELDS,
            *FIXED_COLUMNS,
            *raw.columns,
        )
    }
    return sorted(
        {name.lower(): name for name in names if name.lower() not in reserved}.values()
    )


def promote_rescued_fields(raw: DataFrame) -> DataFrame:
    """Move each new field out of ``rescued_data`` into its own string column, across all rows.

    Previously promoted fields also move to their columns. Rescued data that is not a JSON object is left unchanged.
    """
    existing_columns = get_promoted_columns(raw)
    names = [*existing_columns, *find_promotable_fields(raw)]
    rescued = col("rescued_data")
    members = col("members")
    remaining = col("rest")
    is_corrupt = members.isNull()

    def build_promoted_column(name: str) -> Column:
        rescued_value = json_text.member_value(members[name])
        return (
            coalesce(col("row")[name], rescued_value)
            if name in existing_columns
            else rescued_value
        ).alias(name)

    members_expr = when(
        json_text.object_fields(rescued).isNotNull(), json_text.members(rescued)
    ).alias("members")
    parsed = raw.filter(rescued.isNotNull()).select(
        struct("*").alias("row"), rescued, members_expr
    )
    promoted = parsed.withColumn(
        "rest", map_filter(members, lambda name, _: ~name.isin(names))
    ).select(
        *[f"row.{name}" for name in RAW_COLUMNS if name != "rescued_data"],
        when(is_corrupt, rescued)
        .when(size(remaining) > 0, json_text.to_json_object(remaining))
        .alias("rescued_data"),
        when(is_corrupt, json_text.CORRUPT_RECORD)
        .when(size(remaining) > 0, array_join(sort_array(map_keys(remaining)), ","))
        .alias("rescued_fields"),
        *map(build_promoted_column, names),
    )
    # The JSON expressions do not support codegen, so the many rows without rescued data bypass them.
    passthrough = raw.filter(rescued.isNull()).drop("rescued_fields")
    return promoted.unionByName(passthrough, allowMissingColumns=True)


def unpivot_promoted_columns(
    raw: DataFrame, id_columns: Sequence[str] = ("source_file", "respondent", "period")
) -> DataFrame:
    """Unpivot the promoted columns into one row per non-null value.

    A raw row with no such values produces a single row with a null column name and value.
    """
    names = get_promoted_columns(raw)
    values = array(*[col("row")[name] for name in names]).cast("array<string>")
    values_by_name = map_from_arrays(lit(names).cast("array<string>"), values)
    non_null_values = map_filter(values_by_name, lambda _, value: value.isNotNull())
    rows = raw.select(*id_columns, "rescued_fields", struct("*").alias("row"))
    has_value = coalesce(
        *[col("row")[name].cast("string") for name in names], lit(None)
    ).isNotNull()
    entry = explode_outer(non_null_values).alias("column_name", "column_value")
    unpivoted = rows.filter(has_value).select(*id_columns, entry, "rescued_fields")
    return unpivoted.unionByName(
        rows.filter(~has_value).drop("row"), allowMissingColumns=True
    )
