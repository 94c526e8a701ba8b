"""The secured view as the current user, with made-up grants."""

from __future__ import annotations

import uuid

import pytest

from storepulse.operators.access import create_secured_view


@pytest.mark.parametrize("grants, seen", [
    ([("Admin", None, " active ")], {1, 2, 3}), ([("RegionManager", "North", "Active")], {1}),
    ([("RegionManager", "North", "Active"), ("RegionManager", "South", "Revoked")], {1}),
    ([("RegionManager", None, "Active")], set()), ([("AccessAdmin", "North", "Active")], set()), ([], set())])
def test_each_role_sees_its_rows(spark, grants, seen):
    me, name = spark.sql("SELECT current_user()").first()[0], f"t{uuid.uuid4().hex}"
    others = [("someone@else", "Admin", None, "Active"), ("someone@else", "RegionManager", "South", "Active")]
    spark.createDataFrame([(1, "North"), (2, "South"), (3, None)], "id int, region string").write.saveAsTable(f"{name}_sales")
    spark.createDataFrame([(me, *g) for g in grants] + others, "user_email string, role string, region string, status string"
                          ).write.saveAsTable(f"{name}_grants")
    try:
        create_secured_view(spark, f"default.{name}_view", f"{name}_sales", f"{name}_grants")
        assert {r.id for r in spark.table(f"{name}_view").collect()} == seen
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {name}_view")
        for table in ("sales", "grants"):
            spark.sql(f"DROP TABLE {name}_{table}")
