"""A catalog view of sales that shows each user the regions granted to them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_secured_view(spark: SparkSession, view: str, sales: str, grants: str) -> None:
    """Create or replace ``view``: the rows of the catalog table ``sales`` that whoever reads the view may see.

    ``grants`` is a catalog table with user_email, role, region and status. Active admins see every row, active region
    managers those of their regions, and all others, access admins included, none. New grants count at once. Both
    subqueries give one value per query, so the sales are filtered in the scan and not joined. Users must have the
    right to read the view but not the tables beneath it.
    """
    own = f"FROM {_quoted(grants)} WHERE user_email = current_user() AND lower(trim(status)) = 'active'"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {_quoted(view)} AS SELECT * FROM {_quoted(sales)}
        WHERE (SELECT count(*) {own} AND role = 'Admin') > 0
           OR array_contains((SELECT collect_set(region) {own} AND role = 'RegionManager'), region)""")
