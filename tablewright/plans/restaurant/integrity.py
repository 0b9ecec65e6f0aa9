"""Integrity checks of the restaurant tables and the validated write.

The declared rules of the restaurant schema: primary keys, required
columns, unique columns (compared ignoring case and accents), references
between tables and the declared text lengths and amount precision.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import constraints as C
from tablewright.sources.catalog import register_table
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables
from tablewright.session import job_output, scratch_path

PRIMARY_KEYS = {
    "staff": "staff_id",
    "diners": "diner_id",
    "menu_products": "product_id",
    "menu_details": "detail_id",
    "restaurant_orders": "order_id",
}
REQUIRED = {
    "staff": ["name", "tax_id"],
    "diners": ["name"],
    "menu_products": ["name", "price"],
}
UNIQUE = {
    "staff": ["tax_id", "email"],
    "diners": ["tax_id", "email"],
}
# (child table, reference column, parent table)
REFERENCES = [
    ("restaurant_orders", "diner_id", "diners"),
    ("restaurant_orders", "staff_id", "staff"),
    ("restaurant_orders", "product_id", "menu_products"),
    ("menu_details", "product_id", "menu_products"),
]
# Declared text lengths in characters.
PERSON_LIMITS = {"name": 255, "tax_id": 14, "address": 255, "phone": 15, "email": 100}
LENGTHS = {
    "staff": {**PERSON_LIMITS, "role": 100},
    "diners": dict(PERSON_LIMITS),
    "menu_products": {"name": 255, "category": 100},
    "menu_details": {"supplier": 255},
    "restaurant_orders": {"status": 50},
}
# Amounts that must fit decimal(10, 2).
AMOUNTS = {"staff": ["salary"]}


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: getattr(t, name) for name in PRIMARY_KEYS}


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated primary keys in the five tables, with their row counts."""
    tables = _tables(spark, folder)
    return C.union_all(C.primary_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in required columns."""
    return _rule_check(spark, folder, "not_null")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing a value of a unique column with another row (case/accent-blind)."""
    tables = _tables(spark, folder)
    return C.union_all(_unique_violations(tables[t], t) for t in UNIQUE).select(*C.VIOLATION_COLUMNS)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order and detail rows pointing to a missing parent; NULL references pass."""
    return _reference_violations(_tables(spark, folder)).select(*C.VIOLATION_COLUMNS)


def row_rule_predicates(table: str) -> list[tuple[str, str, str]]:
    """The row-local rules of ``table`` as ``(rule, column, SQL predicate that marks a violation)``."""
    rules = [("not_null", c, f"`{c}` IS NULL") for c in REQUIRED.get(table, [])]
    rules += [("type_bounds", c, f"char_length(`{c}`) > {n}")
              for c, n in LENGTHS.get(table, {}).items()]
    rules += [("type_bounds", c, f"abs(`{c}`) >= 100000000") for c in AMOUNTS.get(table, [])]
    return rules


def row_rule_violations(df: DataFrame, table: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rows of ``table`` breaking any of ``rules`` in one scan:
    ``rule, table_name, column_name, row_id, value``."""
    hits = ", ".join(
        f"CASE WHEN coalesce({pred}, false) THEN named_struct('rule', '{rule}', "
        f"'column_name', '{c}', 'value', CAST(`{c}` AS STRING)) END"
        for rule, c, pred in rules)
    return (df.selectExpr(f"CAST(`{PRIMARY_KEYS[table]}` AS BIGINT) AS row_id",
                          f"explode(filter(array({hits}), h -> h IS NOT NULL)) AS h")
            .selectExpr("h.rule", f"'{table}' AS table_name", "h.column_name", "row_id",
                        "h.value"))


def _rule_check(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    tables = _tables(spark, folder)
    parts = []
    for table in PRIMARY_KEYS:
        rules = [r for r in row_rule_predicates(table) if r[0] == rule]
        if rules:
            parts.append(row_rule_violations(tables[table], table, rules))
    return C.union_all(parts).select(*C.VIOLATION_COLUMNS)


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Text longer than declared and amounts too large for decimal(10,2)."""
    return _rule_check(spark, folder, "type_bounds")


def staff_selection(staff: DataFrame, tax_ids: Iterable[str] | None) -> DataFrame:
    if tax_ids is None:
        return staff.filter(F.col("tax_id").isNotNull())
    return staff.filter(F.col("tax_id").isin(list(tax_ids)))


def check_delete_restrict(spark: SparkSession, folder: str,
                          tax_ids: Iterable[str] | None = None) -> DataFrame:
    """Staff rows chosen for deletion (by tax id) that orders still refer to.

    Without ``tax_ids`` every staff row that has one is a candidate, which lists all staff
    members that cannot be removed.
    """
    t = Tables(spark, folder)
    chosen = staff_selection(t.staff, tax_ids)
    return C.referenced_rows(chosen, "staff_id", t.restaurant_orders, "staff_id", "n_orders")


def _unique_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows sharing a unique value with another row, all unique columns in one aggregation."""
    entries = ", ".join(f"named_struct('column_name', '{c}', 'value', CAST(`{c}` AS STRING))"
                        for c in UNIQUE[table])
    values = (df.selectExpr(f"CAST(`{PRIMARY_KEYS[table]}` AS BIGINT) AS row_id",
                            f"explode(array({entries})) AS e")
              .where("e.value IS NOT NULL")
              .selectExpr("row_id", "e.column_name", "e.value",
                          "collate(e.value, 'UNICODE_CI_AI') AS _k"))
    repeated = values.groupBy("column_name", "_k").count().where("count > 1")
    return (values.join(repeated, ["column_name", "_k"], "left_semi")
            .selectExpr("'unique' AS rule", f"'{table}' AS table_name", "column_name", "row_id",
                        "value"))


def _reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """References to missing parents: one anti join each, so small parents can be broadcast."""
    parts = []
    for child, fk, parent in REFERENCES:
        rows = tables[child].where(f"`{fk}` IS NOT NULL").selectExpr(
            f"CAST(`{PRIMARY_KEYS[child]}` AS BIGINT) AS row_id", f"`{fk}` AS ref")
        known = tables[parent].selectExpr(f"`{PRIMARY_KEYS[parent]}` AS ref")
        parts.append(rows.join(known, "ref", "left_anti").selectExpr(
            "'foreign_key' AS rule", f"'{child}' AS table_name", f"'{fk}' AS column_name",
            "row_id", "CAST(ref AS STRING) AS value"))
    return C.union_all(parts)


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of every rule as one list: ``rule, table_name, column_name, row_id, value``.

    Per table, the row-local rules (required values, lengths, amounts) share
    one scan. Keys are counted as numbers; only the text of people's unique
    columns is compared ignoring case and accents.
    """
    tables = _tables(spark, folder)
    parts = []
    for table, id_col in PRIMARY_KEYS.items():
        parts.append(C.primary_key_violations(tables[table], table, id_col).selectExpr(
            "'primary_key' AS rule", "table_name", "column_name", "CAST(NULL AS BIGINT) AS row_id", "value"))
        if table in UNIQUE:
            parts.append(_unique_violations(tables[table], table))
        rules = row_rule_predicates(table)
        if rules:
            parts.append(row_rule_violations(tables[table], table, rules))
    parts.append(_reference_violations(tables))
    return C.union_all(parts)


class IntegrityError(RuntimeError):
    """Raised when tables break their declared rules; the report names each violation."""


def write_validated_tables(spark: SparkSession, folder: str, target: str,
                           review_path: str | None = None) -> DataFrame:
    """Write the restaurant tables to ``target`` only when they break no rule.

    The violation list is always written to ``review_path`` first (a table
    for review), then read back; if it has any row the write is refused.
    """
    review = review_path or f"{target.rstrip('/')}/_violations"
    write_parquet(integrity_violations(spark, folder), review)
    report = spark.read.parquet(review)
    if report.limit(1).count() > 0:
        raise IntegrityError(f"restaurant tables break their rules; see {review}")
    for name, df in _tables(spark, folder).items():
        write_parquet(df, f"{target.rstrip('/')}/{name}")
    return report


def restaurant_integrity_report(spark: SparkSession, folder: str, out: str | None = None,
                                table: str = "restaurant_integrity_review") -> DataFrame:
    """Write the violation list as a review table and return it from the written copy.

    The list is registered in the catalog as ``table``;
    ``write_validated_tables`` uses the same list to refuse a write.
    """
    path = out or job_output(spark, folder, "restaurant", "integrity_review")
    write_parquet(integrity_violations(spark, folder), path)
    register_table(spark, table, path)
    return spark.read.parquet(path)


def _with_reasons(df: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``reasons``: the rules that each row breaks, given the ``accepted`` parent rows."""
    key = PRIMARY_KEYS[table]
    columns = df.columns
    reasons = [F.expr(f"CASE WHEN {broken} THEN '{rule}: {c}' END")
               for rule, c, broken in row_rule_predicates(table)]
    for c in UNIQUE.get(table, []):
        clashes = C.repeats_of_earlier(df.select(key, c), key, c).select(key, F.lit(True).alias(f"_clash_{c}"))
        df = df.join(clashes, key, "left")
        reasons.append(F.when(F.col(f"_clash_{c}"), F.lit(f"unique: {c}")))
    for child, fk, parent in REFERENCES:
        if child == table:
            known = accepted[parent].select(F.col(PRIMARY_KEYS[parent]).alias(fk), F.lit(True).alias(f"_has_{fk}"))
            df = df.join(known, fk, "left")
            reasons.append(F.when(F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull(), F.lit(f"foreign_key: {fk}")))
    found = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return df.select(*columns, found.alias("reasons"))


def load_restaurant_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the rows that comply with the declared rules and set the others aside.

    Of rows that share a unique value, the one with the smallest id has it. A
    row that refers to a rejected row is rejected too, so parents are loaded
    first. ``target`` gets ``accepted/<table>`` with unchanged rows and
    ``rejected/<table>`` with the rows and their ``reasons``. Returns the verdict on
    every row.
    """
    path = target or job_output(spark, folder, "restaurant", "loaded")
    accepted: dict[str, DataFrame] = {}
    verdicts = []
    parents_first = sorted(PRIMARY_KEYS, key=lambda name: any(child == name for child, _, _ in REFERENCES))
    for name in parents_first:
        table = _tables(spark, folder)[name]
        staged = scratch_path(spark, f"checked_{name}")
        write_parquet(_with_reasons(table, name, accepted), staged)
        checked = spark.read.parquet(staged)
        write_parquet(checked.where("size(reasons) = 0").drop("reasons"), f"{path}/accepted/{name}")
        write_parquet(checked.where("size(reasons) > 0"), f"{path}/rejected/{name}")
        accepted[name] = spark.read.parquet(f"{path}/accepted/{name}")
        verdicts.append(checked.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"),
                                       (F.size("reasons") == 0).alias("accepted")))
    return C.union_all(verdicts)
