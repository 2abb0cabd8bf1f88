"""Plans keep filters at the scan, read only needed columns and stay JVM-side."""

from listpanel.plans import demographics, reports
from tests.conftest import tables_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_columns_reach_the_scan(spark):
    df = demographics.overall_monthly_stats(spark, tables_dir("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(Effective_Snapshot_Date), GreaterThanOrEqual(Effective_Snapshot_Date" in text
    assert "Load_Ts" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_in_report_plans(spark):
    for job in (reports.region_change, reports.payment_decile_trend, demographics.population_age_bands):
        text = plan_text(job(spark, tables_dir("sf0.001")))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def final_plan(df):
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_no_single_partition_over_fact_rows(spark):
    from listpanel.plans import attribution, panel

    sf = tables_dir("sf0.001")
    jobs = (demographics.practice_monthly_percentages, demographics.overall_financial_year_stats,
            demographics.population_age_bands, attribution.catchment_shares, attribution.practice_deprivation,
            panel.enriched_panel, panel.size_cohorts, reports.region_trend)
    for job in jobs:
        assert "SinglePartition" not in final_plan(job(spark, sf)), job.__name__


def test_attribution_reads_the_catchment_once(spark):
    from listpanel.plans import attribution

    text = final_plan(attribution.practice_deprivation(spark, tables_dir("sf0.001")))
    assert text.count("practice_catchment.parquet") == 1


def test_attribution_date_bound_reaches_the_catchment_scan(spark):
    from listpanel.plans import attribution

    text = plan_text(attribution.practice_deprivation(spark, tables_dir("sf0.001")))
    scan = [line for line in text.split("\n") if "practice_catchment.parquet" in line]
    assert scan and all("GreaterThanOrEqual(Effective_Snapshot_Date,2017-01-01)" in line for line in scan)
    assert all("Load_Ts" not in line.split("ReadSchema:")[-1] for line in scan)


def test_payment_bounds_read_only_codes_and_dates_of_the_patient_list(spark):
    from listpanel.plans import panel

    plan = plan_text(panel.payment_decile_bounds_approx(spark, tables_dir("sf0.001")))
    reads = [line for line in plan.split("\n") if "patient_list" in line]
    assert reads and all("ReadSchema: struct<GP_Practice_Code:string,Effective_Snapshot_Date:date>" in r for r in reads)


def test_attribution_joins_the_practice_rows_once_and_without_a_window(spark):
    from listpanel.plans import attribution

    plan = attribution.practice_deprivation(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    above = plan.split("practice_catchment")[0] if "practice_catchment" in plan else plan.split("GP_Practice_Code")[0]
    assert above.count("Join LeftOuter") + above.count("Join RightOuter") == 1
