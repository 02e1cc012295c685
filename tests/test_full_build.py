"""A first deployment stores every table with the rows of its own query, and with column descriptions."""

from kinsight import queries
from kinsight.plans.full_build import full_build
from kinsight.sources.tables import Sources


def test_full_build_counts_each_table(spark, sf0001, tmp_path):
    rows = {r.table_name: r for r in full_build(spark, Sources(spark, sf0001), str(tmp_path), queries.run_date()).collect()}
    assert len(rows) == 14
    for name, row in rows.items():
        assert row.row_count == getattr(queries, name)(spark, sf0001).count(), name
    assert rows["identity_bridge"].failed_checks == 0
    for table in ("profiles/purchase_mart", "profiles/media_mart", "exposure/bridge", "segments/household_segments"):
        stored = spark.read.parquet(str(tmp_path / table))
        assert stored.schema["household_id"].metadata["comment"], table
