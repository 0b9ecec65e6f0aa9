"""Building small restaurant folders for tests.

All names, tax ids, emails, phones and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablewright.sources.tables import SCHEMAS, table_path

D = dt.date(2024, 1, 10)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each list of rows as ``<folder>/<name>.parquet`` with the declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
            table_path(folder, name))
    return folder


def staff_row(i, tax_id, email=None, name="Ana", salary=Decimal("1000.00")):
    return (i, name, tax_id, D, "Rua 1", "11999990000", email, "role", salary, D)


def diner_row(i, email=None, name="Bia", tax_id=None):
    return (i, name, tax_id, D, "Rua 2", "11988880000", email, D)


def menu_row(i, price=Decimal("10.00"), name="Prato", category="Entrada"):
    return (i, name, "desc", price, category)


def order_row(i, diner, staff, product, qty=1, status="Pendente", date=D):
    return (i, diner, staff, product, qty, Decimal("10.00"), date, status)
