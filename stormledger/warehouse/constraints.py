"""Validate unique and foreign key constraints, which Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.errors import ConstraintError
from stormledger.functions.columns import label_at
from stormledger.operators.frames import explode_to_rows, union_all
from stormledger.warehouse.tables import ForeignKey, Table


def audit_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the distinct, duplicate and missing values of each declared key in use.

    A value is missing if a foreign key references it but no target row has it. Each row emits its
    unique and foreign key values, so one pre-aggregated shuffle checks all constraints at once and
    avoids skewed joins. Foreign keys from facts to dimensions are deduplicated first. Every
    referenced table must be included in ``tables``.
    """
    keys = [(table, columns) for table in tables for columns in table.keys]

    def build_entry(
        owner: Table, columns: tuple[str, ...], is_owner: bool
    ) -> dict[str, Column]:
        key_no = keys.index((owner, columns)) + 1
        return {
            "key_no": F.lit(key_no),
            "value": _encode_key(columns),
            "is_owner": F.lit(is_owner),
        }

    def build_fk_entries(foreign_keys: list[ForeignKey]) -> list[dict[str, Column]]:
        return [
            build_entry(fk.target, fk.columns, is_owner=False) for fk in foreign_keys
        ]

    def extract_key_values(table: Table) -> DataFrame:
        unique_entries = [
            build_entry(table, columns, is_owner=True) for columns in table.keys
        ]
        copartitioned_fks = [
            fk for fk in table.links if fk.target.partitions == table.partitions
        ]
        dim_fks = [fk for fk in table.links if fk not in copartitioned_fks]
        keys_df = explode_to_rows(
            tables[table], [], unique_entries + build_fk_entries(copartitioned_fks)
        )
        if not dim_fks:
            return keys_df
        fk_df = tables[table].select(*(name for fk in dim_fks for name in fk.columns))
        return keys_df.unionByName(
            explode_to_rows(fk_df.distinct(), [], build_fk_entries(dim_fks))
        )

    key_names = (f"{table.name}({', '.join(columns)})" for table, columns in keys)
    owner_count = F.col("owners")
    return (
        union_all(map(extract_key_values, tables))
        .groupBy("key_no", "value")
        .agg(F.count_if("is_owner").alias("owners"))
        .groupBy(label_at("key_no", key_names).alias("key_name"))
        .agg(
            F.count_if(owner_count > 0).alias("distinct_values"),
            F.count_if(owner_count > 1).alias("repeated_values"),
            F.count_if(owner_count == 0).alias("missing_values"),
        )
    )


def require_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintError`` on duplicate unique keys or orphaned foreign keys."""
    violations = [
        f"{row.key_name}: {row.repeated_values} repeated, {row.missing_values} missing"
        for row in sorted(audit_constraints(tables).collect())
        if row.repeated_values or row.missing_values
    ]
    if violations:
        raise ConstraintError("; ".join(violations))


def _encode_key(columns: tuple[str, ...]) -> Column:
    """Encode a key as one string, length-prefixing composite key parts to avoid collisions."""
    parts = [F.col(name).cast("string") for name in columns]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws(
        ",", *(F.concat_ws(":", F.octet_length(part), part) for part in parts)
    )
