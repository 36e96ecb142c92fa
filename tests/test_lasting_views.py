"""Report views in the shared catalog, read from other sessions."""

from __future__ import annotations

import os

from larder import queries
from larder.plans import views
from larder.sources import sinks, snapshots


def test_other_sessions_see_each_load(spark, small_dir, odd_dir, scratch):
    table, database = os.path.join(scratch, "inventory"), "lasting_views_test"
    for k, folder in enumerate((small_dir, odd_dir)):
        inv = queries.table_scan(spark, folder)
        sinks.table_full_refresh(inv, table, check=False)
        views.publish_lasting_views(spark, table, database, os.path.join(scratch, "database"))
        other = spark.newSession()
        for name, report in views.VIEWS.items():
            seen, want = other.table(f"{database}.{name}"), report(inv)
            assert sorted(map(str, seen.select(*want.columns).collect())) == sorted(map(str, want.collect())), name


def test_a_load_in_the_making_changes_no_view(spark, small_dir, scratch):
    table, database = os.path.join(scratch, "inventory"), "lasting_views_stopped"
    inv = queries.table_scan(spark, small_dir)
    sinks.table_full_refresh(inv, table, check=False)
    views.publish_lasting_views(spark, table, database, os.path.join(scratch, "database"))
    snapshots.write_load(inv.limit(3), table, inv.schema)
    assert spark.newSession().table(f"{database}.vw_inventory_shelf_life_analysis_").count() == inv.count()
