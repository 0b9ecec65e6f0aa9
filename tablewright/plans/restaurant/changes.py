"""Changes to restaurant tables: updates, deletes, the change-feed merge, backups and ids.

Each change returns the complete new table. Jobs that persist a change
write it as a new version of a dataset (``VersionedDataset``), so readers of
the old version are never disturbed and a rerun is harmless.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.changes import latest_changes, merge_changes, set_null_where, update_where
from tablewright.operators.constraints import repeats_of_earlier
from tablewright.operators.graph import components
from tablewright.operators.windows import consecutive_index, number_states
from tablewright.plans.restaurant.integrity import check_delete_restrict, staff_selection
from tablewright.plans.restaurant.lookups import COMPLETED
from tablewright.session import job_output, kept_output, scratch_path
from tablewright.sources.files import VersionedDataset, write_parquet, write_parquet_if_absent
from tablewright.sources.tables import Tables

log = logging.getLogger(__name__)

# The change that wins per order: latest time, then the larger update id.
CHANGE_ORDER = ["changed_at", "update_id"]


def _tax_id_target(staff: DataFrame, tax_id: str | None) -> Column:
    """The tax id literal, or (by default) that of staff member 4 as a scalar subquery."""
    if tax_id is not None:
        return F.lit(tax_id)
    return staff.filter(F.col("staff_id") == 4).agg(F.min("tax_id")).scalar()


def update_staff_by_tax_id(spark: SparkSession, folder: str, tax_id: str | None = None,
                           role: str = "Garçonete",
                           salary: Decimal = Decimal("2700.00")) -> DataFrame:
    """Give the staff row(s) with ``tax_id`` a new role and salary; other rows unchanged.

    Without ``tax_id`` the example change targets the tax id of staff member 4.
    """
    staff = Tables(spark, folder).staff
    hit = F.col("tax_id") == _tax_id_target(Tables(spark, folder).staff, tax_id)
    return update_where(staff, hit, {"role": F.lit(role), "salary": F.lit(salary)})


def complete_orders_before_date(spark: SparkSession, folder: str,
                                cutoff: dt.date = dt.date(2024, 7, 6)) -> DataFrame:
    """Mark every order dated before ``cutoff`` as completed (NULL dates untouched)."""
    orders = Tables(spark, folder).restaurant_orders
    return update_where(orders, F.col("order_date") < F.lit(cutoff),
                        {"status": F.lit(COMPLETED)})


def cancel_orders(spark: SparkSession, folder: str,
                  order_ids: Iterable[int] = (6,)) -> DataFrame:
    """Cancel orders by clearing their status; unknown ids change nothing."""
    orders = Tables(spark, folder).restaurant_orders
    return set_null_where(orders, F.col("order_id").isin(list(order_ids)), "status")


def delete_staff_restricted(spark: SparkSession, folder: str,
                            tax_ids: Iterable[str] | None = None,
                            blocked_report: str | None = None) -> DataFrame:
    """Staff rows left after deleting those with ``tax_ids`` that no order refers to.

    Referenced rows stay and are reported: the ``check_delete_restrict`` rows
    are written to ``blocked_report`` (a review table) and their number is
    logged. Without ``tax_ids`` every staff row that has one is a candidate; a row
    with no tax id is never deleted.
    """
    t = Tables(spark, folder)
    staff = t.staff
    chosen = staff_selection(staff, tax_ids)
    path = blocked_report or job_output(spark, folder, "restaurant", "blocked_staff_deletes")
    write_parquet(check_delete_restrict(spark, folder, tax_ids), path)
    blocked = spark.read.parquet(path).select("staff_id")
    log.info("staff deletion blocked for %d rows still referenced by orders", blocked.count())
    deletable = chosen.select("staff_id").join(blocked, "staff_id", "left_anti")
    return staff.join(deletable, "staff_id", "left_anti").select(*staff.columns)


def backup_orders(spark: SparkSession, folder: str, backup_path: str | None = None,
                  table_name: str | None = None) -> DataFrame:
    """Copy the orders table to a backup unless the backup already exists.

    A backup exists once its files are committed, whatever the session or
    catalog; it is then left exactly as it was, and a copy that was interrupted
    is made again. With ``table_name`` it is also registered as a catalog table.
    """
    path = backup_path or kept_output(spark, folder, "restaurant", "orders_backup")
    write_parquet_if_absent(Tables(spark, folder).restaurant_orders, path)
    if table_name:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def merged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table with the whole change feed applied."""
    t = Tables(spark, folder)
    return merge_changes(t.restaurant_orders, t.order_updates, "order_id", CHANGE_ORDER)


def apply_order_updates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the change feed into the orders and write the result as a new version.

    The previous version stays readable until the new one is committed; the
    same feed always yields the same table, so a rerun or a resumed run is
    safe. Returns the written version.
    """
    path = target or kept_output(spark, folder, "restaurant", "orders")
    dataset = VersionedDataset(spark, path)
    version = dataset.write(merged_orders(spark, folder))
    return dataset.read(version)


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive new order ids for feed upserts of orders not yet in the table.

    New rows are ordered by change time, then update id, and numbered after
    the largest existing order id (from 1 if there is none) with no gaps. The numbering is spread over
    all tasks (see ``consecutive_index``) instead of one global sort.
    """
    t = Tables(spark, folder)
    orders = t.restaurant_orders
    fresh = (t.order_updates.filter(F.col("op") == "upsert")
             .join(orders.select("order_id"), "order_id", "left_anti")
             .groupBy("update_id").agg(F.min("changed_at").alias("changed_at")))
    numbered = consecutive_index(fresh, ["changed_at", "update_id"], "position")
    top = orders.agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    return numbered.select("update_id", (top + F.col("position")).alias("new_order_id"))


def append_new_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The orders table with the feed's new orders appended under fresh consecutive ids.

    New orders are upserts of order ids that the table lacks. ``target`` holds the
    versions of the enlarged table and, in each, which update made which order: a
    rerun starts from the latest version and appends only updates that it lacks.
    """
    t = Tables(spark, folder)
    dataset = VersionedDataset(spark, target or scratch_path(spark, "appended_orders"))
    columns = t.restaurant_orders.columns
    latest = dataset.latest_version()
    orders = (t.restaurant_orders.withColumn("update_id", F.lit(None).cast("bigint")) if latest is None
              else dataset.read(latest))
    fresh = (t.order_updates.filter(F.col("op") == "upsert").dropDuplicates(["update_id"])
             .join(t.restaurant_orders.select("order_id"), "order_id", "left_anti")
             .join(orders.select("update_id").filter("update_id IS NOT NULL"), "update_id", "left_anti"))
    numbered = consecutive_index(fresh, ["changed_at", "update_id"], "position")
    top = orders.agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    added = numbered.withColumn("order_id", top + F.col("position")).select(*columns, "update_id")
    version = dataset.write(orders.select(*columns, "update_id").unionByName(added))
    return dataset.read(version).select(*columns)


def compare_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The orders that the change feed adds, removes or changes, with the columns that differ.

    Only the orders that the feed names are compared: all others stay as they are.
    """
    t = Tables(spark, folder)
    values = [c for c in t.restaurant_orders.columns if c != "order_id"]
    row = F.struct(*values)
    new = latest_changes(t.order_updates, "order_id", CHANGE_ORDER, ["op", *values]).select(
        "order_id", F.when(F.col("op") != "delete", row).alias("new"))
    old = t.restaurant_orders.select("order_id", row.alias("old"))
    both = new.join(old, "order_id", "left")
    differs = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)))
    change = (F.when(F.col("old").isNull(), F.when(F.col("new").isNotNull(), "added"))
              .when(F.col("new").isNull(), "removed").when(F.size(differs) > 0, "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "order_id", "change", F.when(F.col("change") == "changed", differs).alias("changed_columns"))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that every order has had, with the time span in which it was valid.

    The first state of an order in the table has no ``valid_from``; each upsert
    of the feed starts another one. The next change, a delete included, ends a
    state. The states without ``valid_to`` are the orders after all changes.
    """
    t = Tables(spark, folder)
    values = [c for c in t.restaurant_orders.columns if c != "order_id"]
    stored = t.restaurant_orders.select(
        "order_id", F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("bigint").alias("update_id"), F.lit(True).alias("is_state"), *values)
    changes = t.order_updates.dropDuplicates(["update_id"]).select(
        "order_id", F.col("changed_at").alias("valid_from"), "update_id",
        (F.col("op") == "upsert").alias("is_state"), *values)
    states = number_states(stored.unionByName(changes), "order_id", "valid_from",
                           ["valid_from", "update_id"], "is_state")
    return states.where("is_state").select("order_id", "version", "valid_from", "valid_to", *values)


def merge_duplicate_diners(spark: SparkSession, folder: str, orders_out: str | None = None) -> DataFrame:
    """The person behind every diner row, and the orders moved to that person's first row.

    Rows with the same tax id or the same email (ignoring case and accents) are
    one person, through any chain of such matches; NULL and empty text match
    nothing. The orders are written to ``orders_out``.
    """
    t = Tables(spark, folder)
    matches = [repeats_of_earlier(t.diners.where(F.col(c) != ""), "diner_id", c) for c in ("tax_id", "email")]
    person = (components(matches[0].union(matches[1]))
              .select(F.col("node").alias("diner_id"), F.col("component").alias("person_id"))
              .where("diner_id <> person_id"))
    moved = F.coalesce("person_id", "diner_id")
    orders = t.restaurant_orders.join(person, "diner_id", "left").withColumn("diner_id", moved)
    write_parquet(orders.select(t.restaurant_orders.columns),
                  orders_out or job_output(spark, folder, "restaurant", "orders_by_person"))
    return t.diners.select("diner_id").join(person, "diner_id", "left").select(
        "diner_id", moved.alias("person_id"))
