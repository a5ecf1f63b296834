"""Validate a stored star schema against the model's constraints, which Parquet cannot enforce."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count, total
from airside.model import DIMENSIONS, FACT_FLIGHTS, FOREIGN_KEYS, STAR_TABLES, StarTable
from airside.operators.spines import build_label_spine, fill_missing_counts
from airside.sources.star import Star


def unique_keys(star: Star) -> DataFrame:
    """Count duplicates of each table's primary key and each dimension's natural key."""

    def check_uniqueness(
        table: StarTable, key_kind: str, key_cols: Sequence[str]
    ) -> DataFrame:
        rows_per_key = F.col("copies")
        return (
            star[table]
            .groupBy(*key_cols)
            .agg(row_count("copies"))
            .agg(
                F.lit(star.names[table]).alias("table_name"),
                F.lit(key_kind).alias("key_kind"),
                total(rows_per_key).alias("row_count"),
                F.count_if(rows_per_key > 1).alias("repeated_keys"),
                total(rows_per_key - 1).alias("surplus_rows"),
            )
        )

    checks = [check_uniqueness(table, "primary", [table.id]) for table in STAR_TABLES]
    checks += [check_uniqueness(table, "natural", table.key) for table in DIMENSIONS]
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", F.col("surplus_rows") == 0
    )


def foreign_keys(star: Star) -> DataFrame:
    """Count null and dangling references and unused dimension members for each foreign key.

    The fact table is scanned once and aggregated by id before the join, so hot keys cause no skew.
    """
    fk_cols = [fk.column for fk in FOREIGN_KEYS]
    references = star[FACT_FLIGHTS].unpivot([], fk_cols, "column_name", "id")
    reference_counts = references.groupBy("column_name", "id").agg(row_count("facts"))
    dimension_ids = [
        star[fk.dimension].select(
            F.lit(fk.column).alias("column_name"),
            F.col(fk.dimension.id).alias("id"),
            F.lit(True).alias("is_member"),
        )
        for fk in FOREIGN_KEYS
    ]
    fact_count = F.col("facts")
    is_null = F.isnull("id")
    is_dangling = ~is_null & F.isnull("is_member")
    metrics = (
        reference_counts.join(
            reduce(DataFrame.unionByName, dimension_ids), ["column_name", "id"], "full"
        )
        .groupBy("column_name")
        .agg(
            total(F.when(is_null, fact_count)).alias("null_rows"),
            total(F.when(is_dangling, fact_count)).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
            F.count_if(fact_count.isNull()).alias("unused_members"),
        )
    )
    spine = build_label_spine(star[FACT_FLIGHTS].sparkSession, column_name=fk_cols)
    passed = (F.col("null_rows") == 0) & (F.col("dangling_rows") == 0)
    return fill_missing_counts(metrics, spine, *metrics.columns[1:]).withColumn(
        "passed", passed
    )


def _constraint_check_expr(column: str, max_length: int | None = None) -> Column:
    """Build an aggregate that checks ``max_length``, or NOT NULL if no length is given."""
    if max_length is None:
        rule = "mandatory"
        longest = F.lit(None)
        is_violation = F.isnull(column)
    else:
        length = F.char_length(column)
        rule = "length"
        longest = F.max(length)
        is_violation = length > max_length
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.lit(max_length).cast("int").alias("max_length"),
        longest.cast("int").alias("longest"),
        F.count_if(is_violation).alias("violations"),
    )


def column_rules(star: Star) -> DataFrame:
    """Check NOT NULL and maximum length constraints in a single pass per table."""

    def check_table(table: StarTable) -> DataFrame:
        required_cols = [
            table.id,
            *[fk.column for fk in FOREIGN_KEYS if table is FACT_FLIGHTS],
        ]
        check_exprs = [_constraint_check_expr(column) for column in required_cols]
        check_exprs += [
            _constraint_check_expr(column, length)
            for column, length in table.max_lengths.items()
        ]
        summary = star[table].agg(F.array(*check_exprs).alias("findings"))
        return summary.select(
            F.lit(star.names[table]).alias("table_name"), F.inline("findings")
        )

    checks = reduce(DataFrame.unionByName, map(check_table, STAR_TABLES))
    return checks.withColumn("passed", F.col("violations") == 0)
