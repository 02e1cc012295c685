"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from kinsight import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exposure_plan_is_jvm_only_and_has_no_cartesian(spark, sf001):
    text = plan_text(queries.campaign_exposure(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_spine_part_reads_only_needed_profile_columns(spark, sf001):
    df = queries.spine_gender(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "consumer_profiles" in line]
    assert scans
    joined = " ".join(scans)
    assert "sex_male" in joined and "p2_gender" in joined
    assert "income_code" not in joined and "int_reading" not in joined


def test_bridge_type_filter_reaches_the_scan(spark, sf001):
    from kinsight.operators.identity import identity_bridge
    from kinsight.sources.tables import Sources
    text = plan_text(identity_bridge(Sources(spark, sf001).id_links))
    assert "PushedFilters: [In(id_type" in text or "PushedFilters: [IsNotNull(id_type), In(id_type" in text


def test_no_query_plan_uses_python_udfs(spark, sf001):
    for name in ("impression_resolution", "conversion_resolution", "household_segments",
                 "segment_dictionary", "household_spine", "category_overlap_matrix"):
        text = plan_text(getattr(queries, name)(spark, sf001))
        assert "EvalPython" not in text, name


def test_full_log_rows_shuffle_once_by_transaction(spark, sf001):
    """Without broadcasts (as at full scale) the winner join keys on the transaction alone."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from kinsight.operators import attribution as att
        m = queries.Model(spark, sf001)
        df = att.resolved_impression_rows(m.src.ad_impressions, m.bridge, m.spine_state)
        text = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    joins = [line for line in text.splitlines() if "SortMergeJoin" in line and "transaction_id" in line]
    assert joins and all("coalesce" not in line for line in joins)


def test_flagged_winners_shuffle_once_by_transaction(spark, sf001):
    """Without broadcasts, the flagged winners meet the log rows in the partitions that grouped them."""
    from kinsight.operators import attribution as att
    m = queries.Model(spark, sf001)
    inputs = (m.src.ad_impressions, m.bridge, m.spine_state, None, att.IMPRESSION_COLUMNS, m.conversions_resolved)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(att.resolved_impression_rows(*inputs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert text.count("Exchange hashpartitioning(transaction_id") == 2  # the probes and the log rows
