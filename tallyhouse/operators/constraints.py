"""Row validation against a table's value, foreign key and unique constraints.

Large dimensions are joined only to distinct foreign key values, and the rows are joined only to
the values found missing. Violations are collected by row id and joined back to the full rows on
that id, which cannot be skewed. This takes no shuffle in a healthy load, and one otherwise. If the
violations are too large to broadcast, table validation first tries to avoid the shuffle by joining
only the duplicate key violations and recomputing the row-level ones inline.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.frames import all_of, union_by_name
from tallyhouse.operators.joins import fits_in_broadcast, is_small, lookup
from tallyhouse.operators.repeats import with_duplicate_stats
from tallyhouse.schema import TABLES, Field, Table
from tallyhouse.sources.scratch import compacted, stage
from tallyhouse.sources.warehouse import Warehouse

# Column holding a rejected row's violations, as an array of "kind:column".
REASONS = "reasons"
_DUPLICATE_PREFIX = "duplicate:"

# Maps each foreign key column to the name of its dimension.
ForeignKeys = Mapping[str, str]


class ValidationResult(NamedTuple):
    """Valid rows (``sound``) and rejected rows (``refused``), the latter with their ``reasons``."""

    sound: DataFrame
    refused: DataFrame


def get_rule_violation(field: Field) -> Column | None:
    """Return the kind of rule a value violates (null if valid), or None if the field has no rules."""
    conditions = {
        "required": field.required and f"{field.name} IS NULL",
        "length": field.max_length and f"length({field.name}) > {field.max_length}",
        "range": field.check and f"NOT ({field.check})",
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{kind}'"
        for kind, condition in conditions.items()
        if condition
    )
    return expr(f"CASE {cases} END") if cases else None


def get_match_flag_name(key: str) -> str:
    """Return the name of the flag ``probe_small_dimensions`` adds: true on a match, else null."""
    return f"_{key}_is_known"


def probe_small_dimensions(
    df: DataFrame, keys: ForeignKeys, dimensions: Warehouse
) -> tuple[DataFrame, ForeignKeys]:
    """Flag matches in broadcastable dimensions, and return the rows and the unchecked keys."""
    large_dim_keys = {
        key: name for key, name in keys.items() if not dimensions.is_small(name)
    }
    for key, name in keys.items():
        if key not in large_dim_keys:
            select_exprs = (
                f"{TABLES[name].id_column} {key}",
                f"true {get_match_flag_name(key)}",
            )
            df = df.join(
                broadcast(dimensions[name].selectExpr(*select_exprs)), key, "left"
            )
    return df, large_dim_keys


def _build_key_struct_sql(key: str, value: str) -> str:
    return f"named_struct('column_name', '{key}', 'missing_id', {value})"


def find_missing_ids(
    df: DataFrame, keys: ForeignKeys, dimensions: Warehouse
) -> DataFrame:
    """Like ``find_unmatched_keys``, but in one scan that aggregates values before the anti join."""
    key_values = df.selectExpr(
        f"inline(array({', '.join(_build_key_struct_sql(key, key) for key in keys)}))"
    )
    dimension_ids = union_by_name(
        dimensions[name].selectExpr(
            f"'{key}' column_name", f"{TABLES[name].id_column} missing_id"
        )
        for key, name in keys.items()
    )
    counts = key_values.groupBy(key_values.columns).agg(count("*").alias("row_count"))
    return counts.join(dimension_ids, key_values.columns, "left_anti")


def find_unmatched_keys(
    warehouse: Warehouse, table: str, keys: Iterable[str]
) -> DataFrame:
    """Return a table's foreign key values, including null, that have no match in their dimension.

    The result has ``column_name``, ``missing_id`` and ``row_count``. All the small dimensions are
    probed in one scan, and all the large ones in another.
    """
    df, keys = warehouse[table], {key: TABLES[table].foreign_keys[key] for key in keys}
    flagged_df, large_dim_keys = probe_small_dimensions(df, keys, warehouse)
    results = (
        [find_missing_ids(df, large_dim_keys, warehouse)] if large_dim_keys else []
    )
    if small_dim_keys := [key for key in keys if key not in large_dim_keys]:
        missing_exprs = [
            f"if({get_match_flag_name(key)}, NULL, {_build_key_struct_sql(key, key)})"
            for key in small_dim_keys
        ]
        unmatched_df = flagged_df.where(
            " OR ".join(f"{get_match_flag_name(key)} IS NULL" for key in small_dim_keys)
        )
        missing_ids = unmatched_df.selectExpr(
            f"inline(array({', '.join(missing_exprs)}))"
        ).dropna("all")
        results.append(
            missing_ids.groupBy(missing_ids.columns).agg(count("*").alias("row_count"))
        )
    return union_by_name(results)


def _flag_foreign_key_matches(
    df: DataFrame,
    fields: Sequence[Field],
    dimensions: Warehouse,
    spread_by: Sequence[str],
) -> tuple[DataFrame, bool]:
    """Return the rows with a match flag per foreign key, and whether that requires a shuffle."""
    keys = {field.name: field.dimension for field in fields if field.dimension}
    flagged_df, large_dim_keys = probe_small_dimensions(df, keys, dimensions)
    if large_dim_keys:
        missing_df = stage(compacted(find_missing_ids(df, large_dim_keys, dimensions)))
    for key in large_dim_keys:
        missing_ids = missing_df.where(col("column_name") == key)
        missing_ids = missing_ids.selectExpr(
            f"missing_id {key}", f"false {get_match_flag_name(key)}"
        )
        if is_small(missing_df):
            flagged_df = flagged_df.join(broadcast(missing_ids), key, "left")
        else:
            flagged_df = lookup(
                flagged_df, missing_ids, [key], spread_by=spread_by, counted_in=df
            )
        flagged_df = flagged_df.fillna({get_match_flag_name(key): True})
    return flagged_df, bool(large_dim_keys) and not is_small(missing_df)


def _with_rejection_reasons(
    flagged_df: DataFrame, fields: Sequence[Field], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and add ``reasons``, each row's value and foreign key violations."""
    reason_exprs = []
    for field in fields:
        key, kind = field.name, get_rule_violation(field)
        if kind is not None:
            reason_exprs.append(concat(kind, lit(f":{key}")))
        if field.dimension:
            is_unknown = f"{key} IS NOT NULL AND {get_match_flag_name(key)} IS NOT TRUE"
            reason_exprs.append(expr(f"if({is_unknown}, 'unknown:{key}', NULL)"))
    reasons_df = flagged_df.select(
        *columns, concat_ws(",", *reason_exprs).alias(REASONS)
    )
    return reasons_df.withColumn(REASONS, expr(f"split(nullif({REASONS}, ''), ',')"))


def find_violations(
    df: DataFrame,
    fields: Iterable[Field],
    dimensions: Warehouse,
    row_key: Sequence[str],
) -> DataFrame:
    """Return the ``row_key`` and ``reasons`` of rows that violate a value or foreign key rule."""
    fields = list(fields)
    flagged_df, _ = _flag_foreign_key_matches(df, fields, dimensions, row_key)
    return _with_rejection_reasons(flagged_df, fields, row_key).dropna(subset=REASONS)


def _split_by_violations(
    df: DataFrame, violations: DataFrame, row_key: Sequence[str]
) -> ValidationResult:
    """Split rows by staged violations. If those cannot be broadcast, stage the join for reuse."""
    tagged_df = df.join(violations, list(row_key), "left").withColumn(
        "_is_sound", isnull(REASONS)
    )
    if not fits_in_broadcast(violations):
        tagged_df = stage(tagged_df, partition_by=["_is_sound"])
    valid_df = tagged_df.where("_is_sound")
    rejected_df = tagged_df.where("NOT _is_sound")
    return ValidationResult(
        valid_df.select(df.columns), rejected_df.select(*df.columns, REASONS)
    )


def _split_by_inline_reasons(
    checked_df: DataFrame, duplicates: DataFrame, row_key: Sequence[str]
) -> ValidationResult:
    """Split rows by their own ``reasons``, falling back to those in a small ``duplicates`` table."""
    tagged_df = checked_df.join(
        duplicates.withColumnRenamed(REASONS, "_lost"), list(row_key), "left"
    )
    tagged_df = tagged_df.withColumn(REASONS, coalesce(REASONS, "_lost")).select(
        checked_df.columns
    )
    return ValidationResult(
        tagged_df.where(isnull(REASONS)).drop(REASONS), tagged_df.dropna(subset=REASONS)
    )


def validate_rows(
    df: DataFrame,
    fields: Iterable[Field],
    dimensions: Warehouse,
    row_key: Sequence[str],
) -> ValidationResult:
    """Validate rows against value and foreign key rules only. ``row_key`` must be unique."""
    violations = stage(compacted(find_violations(df, fields, dimensions, row_key)))
    return _split_by_violations(df, violations, row_key)


def validate_table(
    df: DataFrame, table: Table, dimensions: Warehouse
) -> ValidationResult:
    """Split rows into rejected rows and a valid set that satisfies all the table's constraints.

    Rows that pass the row-level checks are deduplicated on each unique key, keeping the row that
    sorts first for a primary key and the smallest id for a business key. ``copies`` is the number
    of identical rows that a rejected row represents.
    """
    if _is_valid_primary_key(table.primary_key, df):
        df = df.withColumn("copies", lit(1).cast("bigint"))
        row_key, dedup_keys = table.primary_key, table.unique_keys[1:]
    else:
        df = df.groupBy(table.columns).agg(count("*").alias("copies"))
        df = stage(df).withColumn("_row", struct(table.columns))
        row_key, dedup_keys = ["_row"], table.unique_keys

    key_columns = [*row_key, *(name for key in dedup_keys for name in key)]
    flagged_df, requires_shuffle = _flag_foreign_key_matches(
        df, table.fields, dimensions, key_columns
    )
    checked_df = _with_rejection_reasons(flagged_df, table.fields, key_columns)
    for key in dedup_keys:
        checked_df = _reject_duplicates(stage(checked_df), key, row_key)

    violations = stage(
        compacted(checked_df.dropna(subset=REASONS).select(*row_key, REASONS))
    )
    duplicates = None
    if not fits_in_broadcast(violations) and not requires_shuffle:
        duplicates = stage(
            compacted(violations.where(get(REASONS, 0).startswith(_DUPLICATE_PREFIX)))
        )
    if duplicates is not None and fits_in_broadcast(duplicates):
        full_rows_df = _with_rejection_reasons(flagged_df, table.fields, df.columns)
        valid_df, rejected_df = _split_by_inline_reasons(
            full_rows_df, duplicates, row_key
        )
    else:
        valid_df, rejected_df = _split_by_violations(df, violations, row_key)
    exact_duplicates = valid_df.where(col("copies") > 1).withColumns(
        {
            "copies": col("copies") - 1,
            REASONS: _build_duplicate_reason(table.primary_key),
        }
    )
    return ValidationResult(
        valid_df.select(table.columns),
        union_by_name([rejected_df, exact_duplicates]).drop("_row"),
    )


def _is_valid_primary_key(key: Sequence[str], df: DataFrame) -> bool:
    """Check that the key is unique and non-null, in which case it also serves as a compact row id."""
    is_valid = (col("count") == 1) & all_of(map(isnotnull, key))
    return df.groupBy(*key).count().agg(count_if(~is_valid)).first()[0] == 0


def _reject_duplicates(
    checked_df: DataFrame, key: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Among valid rows that share a key, reject all but the one with the smallest ``row_key``."""
    sort_key = struct(*row_key) if len(row_key) > 1 else col(row_key[0])
    valid_df = checked_df.where(isnull(REASONS))
    tagged_df = with_duplicate_stats(
        valid_df, key, spread_by=row_key, _least=F.min(sort_key)
    )
    tagged_df = tagged_df.withColumn(
        REASONS, when(sort_key != col("_least"), _build_duplicate_reason(key))
    )
    return checked_df.dropna(subset=REASONS).union(tagged_df.select(checked_df.columns))


def _build_duplicate_reason(key: Sequence[str]) -> Column:
    return lit([_DUPLICATE_PREFIX + "|".join(key)])
