"""Table-level constraint validation, since Parquet does not enforce constraints on write."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.values import bitmap_bit_mask, bitmap_word_index
from pulsemart.operators.joins import broadcast_if_small, skew_aware_join
from pulsemart.operators.rules import ForeignKey, Rule, TableSpec, sql_text
from pulsemart.operators.summaries import create_label_df

BROKEN_RULES_COL = "broken_rules"
_SEPARATOR = ", "

# Parent tables referenced by foreign keys, by table name. Their keys must be unique.
type Parents = Mapping[str, DataFrame] | None


class ConstraintError(ValueError):
    """Raised when tables violate constraints. ``violations`` maps (table, rule) to a row count."""

    def __init__(self, violations: Mapping[tuple[str, str], int]) -> None:
        self.violations = dict(violations)
        messages = (
            f"{table} breaks {rule} in {n} rows"
            for (table, rule), n in violations.items()
        )
        super().__init__("; ".join(sorted(messages)))


def satisfies_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null predicate for rows that pass all rules. Foreign keys need a join first."""
    return F.expr(f"({_any_violation_sql(rules)}) IS NOT TRUE")


def is_valid() -> Column:
    """Return a predicate for rows in which ``check_rows`` found no violations."""
    return F.expr(f"{BROKEN_RULES_COL} = ''")


def broken_rule_names() -> Column:
    """Split an invalid row's ``broken_rules`` into an array of rule names."""
    return F.split(BROKEN_RULES_COL, _SEPARATOR)


def check_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Parents = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``broken_rules``: the sorted names of the rules a row violates, or an empty string.

    All rules are evaluated in a single pass. ``like`` is forwarded to ``skew_aware_join``.
    """
    broken_rules_expr = f"if({_any_violation_sql(rules)}, {_broken_rules_sql(rules)}, '') AS {BROKEN_RULES_COL}"
    return _join_parents(df, rules, parents, like).selectExpr(
        *df.columns, broken_rules_expr
    )


def get_valid_rows(
    df: DataFrame, rules: Sequence[Rule], parents: Parents = None
) -> DataFrame:
    """Return the rows that pass all rules."""
    return (
        _join_parents(df, rules, parents)
        .filter(satisfies_rules(rules))
        .selectExpr(*df.columns)
    )


def get_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], parents: Parents = None
) -> DataFrame:
    """Return the rows that violate at least one rule, with a ``broken_rules`` column."""
    invalid_df = _join_parents(df, rules, parents).filter(_any_violation_sql(rules))
    return invalid_df.selectExpr(
        *df.columns, f"{_broken_rules_sql(rules)} AS {BROKEN_RULES_COL}"
    )


def explode_violations(
    df: DataFrame, rules: Sequence[Rule], parents: Parents = None
) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule name in ``rule``."""
    invalid_df = get_invalid_rows(df, rules, parents)
    return invalid_df.withColumn("rule", F.explode(broken_rule_names())).drop(
        BROKEN_RULES_COL
    )


def violating_value(rules: Sequence[Rule]) -> Column:
    """Return the value that violates ``rule``, as a string.

    Applies to the output of ``explode_violations`` for single-column rules.
    """
    cases = " ".join(
        f"WHEN {sql_text(rule.name)} THEN string({rule.column})" for rule in rules
    )
    return F.expr(f"CASE rule {cases} END")


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null (``has_null``), with counts in ``rows``."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "has_null", F.expr(" OR ".join(f"{column} IS NULL" for column in key_cols))
        )
        .filter("has_null OR rows > 1")
    )


def count_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return partial counts ``n`` that sum to the number of duplicate rows.

    The first row of each key is not counted, and keys that contain a null are ignored.
    """
    non_null_keys_df = df.select(*key_cols).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    )
    if non_null_keys_df.dtypes == [(key_cols[0], "bigint")]:
        # Stored ids form consecutive runs, so packing 64 per bitmap word keeps the shuffle small.
        group_cols = [bitmap_word_index(key_cols[0])]
        distinct_count = F.bit_count(F.bit_or(bitmap_bit_mask(key_cols[0])))
    else:
        group_cols, distinct_count = key_cols, F.lit(1)
    counts_df = non_null_keys_df.groupBy(*group_cols).agg(
        (F.count("*") - distinct_count).alias("n")
    )
    return counts_df.select("n").filter("n > 0")


def audit_table(spec: TableSpec, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule of a table, with ``table_name``, ``rule`` and a ``violations`` count.

    Each duplicate after the first row of a key is one violation. Null keys are not duplicates.
    """
    df = tables[spec.name]
    count_dfs = [
        explode_violations(df, spec.row_rules, tables).selectExpr("rule", "1L AS n")
    ]
    for rule_name, key_cols in spec.key_rules.items():
        count_dfs.append(
            count_duplicate_rows(df, key_cols).selectExpr(
                f"{sql_text(rule_name)} AS rule", "n"
            )
        )
    rule_names = [*spec.key_rules, *(rule.name for rule in spec.row_rules)]
    count_dfs.append(
        create_label_df(df.sparkSession, "rule", rule_names).selectExpr(
            "rule", "0L AS n"
        )
    )
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("rule")
        .agg(F.sum("n").alias("violations"))
        .selectExpr(f"{sql_text(spec.name)} AS table_name", "rule", "violations")
    )


def enforce_constraints(
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    rows_to_check: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise a ``ConstraintError`` listing all violations if any table violates a rule.

    All tables are validated in one action, and all their keys in one shuffle. Key uniqueness is
    checked on the full table. Row rules are checked on the table's entry in ``rows_to_check``, if
    present, which may contain only new rows or have extra columns that the rules reference.
    """
    row_violation_dfs = []
    encoded_key_dfs = []
    key_rule_structs = []
    for spec in specs:
        df = tables[spec.name]
        table_name_expr = f"{sql_text(spec.name)} AS table_name"
        to_check_df = (rows_to_check or {}).get(spec.name, df)
        invalid_df = explode_violations(to_check_df, spec.row_rules, tables)
        row_violation_dfs.append(invalid_df.selectExpr(table_name_expr, "rule", "1L"))
        for rule_name, key_cols in spec.key_rules.items():
            encoded_key_dfs.append(
                _encode_keys(df, key_cols).withColumn(
                    "key_rule", F.lit(len(key_rule_structs))
                )
            )
            key_rule_structs.append(
                f"struct({table_name_expr}, {sql_text(rule_name)} AS rule)"
            )
    duplicate_counts_df = (
        reduce(DataFrame.union, encoded_key_dfs)
        .groupBy("key_rule", "word", "value")
        .agg((F.count("*") - F.bit_count(F.bit_or("bit"))).alias("n"))
        .filter("n > 0")
        .selectExpr(f"array({', '.join(key_rule_structs)})[key_rule] AS broken", "n")
        .select("broken.*", "n")
    )
    violations_df = reduce(DataFrame.union, row_violation_dfs, duplicate_counts_df)
    if (
        violation_counts := violations_df.groupBy("table_name", "rule")
        .sum("n")
        .collect()
    ):
        raise ConstraintError({(table, rule): n for table, rule, n in violation_counts})


def enforce_primary_key(spec: TableSpec, df: DataFrame) -> None:
    """Raise ``ConstraintError`` if the table has duplicate primary keys."""
    (duplicate_count,) = (
        count_duplicate_rows(df, spec.primary_key).agg(F.sum("n")).first()
    )
    if duplicate_count:
        raise ConstraintError({(spec.name, spec.primary_key_rule): duplicate_count})


def _encode_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Encode non-null keys in a common schema: bigint ids as bitmap bits, other keys as JSON."""
    non_null_keys_df = df.select(*key_cols).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    )
    if non_null_keys_df.dtypes == [(key_cols[0], "bigint")]:
        encoded_cols = [
            bitmap_word_index(key_cols[0]),
            F.lit(""),
            bitmap_bit_mask(key_cols[0]),
        ]
    else:
        # Adding 0 normalizes -0.0 to 0.0, so that equal values serialize identically.
        normalized_cols = (
            F.col(name) + 0 if dtype == "double" else name
            for name, dtype in non_null_keys_df.dtypes
        )
        encoded_cols = [F.lit(0), F.to_json(F.struct(*normalized_cols)), F.lit(1)]
    return non_null_keys_df.select(*encoded_cols).toDF("word", "value", "bit")


def _join_parents(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Parents,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join the parent table of each foreign key rule to add its marker column."""
    joined_df = df
    foreign_keys = [rule for rule in rules if isinstance(rule, ForeignKey)]
    # Run the joins that may shuffle first, while the rows are still narrow.
    for fk in sorted(foreign_keys, key=lambda fk: not fk.parent_grows):
        parent_keys_df = parents[fk.parent].selectExpr(
            fk.column, f"true AS {fk.marker}"
        )
        if fk.parent_grows:
            joined_df = skew_aware_join(
                joined_df,
                parent_keys_df,
                [fk.column],
                "left",
                df if like is None else like,
            )
        else:
            joined_df = joined_df.join(
                broadcast_if_small(parent_keys_df), fk.column, "left"
            )
    return joined_df


def _any_violation_sql(rules: Sequence[Rule]) -> str:
    return " OR ".join(f"({rule.broken})" for rule in rules)


def _broken_rules_sql(rules: Sequence[Rule]) -> str:
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    name_exprs = ", ".join(
        f"if({rule.broken}, {sql_text(rule.name)}, NULL)" for rule in sorted_rules
    )
    return f"concat_ws('{_SEPARATOR}', {name_exprs})"
