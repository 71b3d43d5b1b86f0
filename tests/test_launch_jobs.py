import os

import pytest

from linkstats.operators.relational import MissingColumnError, NoRecordsFoundError, conform_schema, require_non_empty
from linkstats.plans import launch_jobs as J
from linkstats.sources.sinks import current_table
from tests.compare import assert_same, duck
from tests.conftest import data_root

JOBS = [
    (J.launch_sites, J.LAUNCH_SITES_SQL),
    (J.nasa_payload_total, J.NASA_PAYLOAD_TOTAL_SQL),
    (J.f9_v11_payload_average, J.F9_V11_PAYLOAD_AVERAGE_SQL),
    (J.first_ground_pad_landing, J.FIRST_GROUND_PAD_LANDING_SQL),
    (J.launch_row_count, J.LAUNCH_ROW_COUNT_SQL),
    (J.launch_site_prefix_rows, J.LAUNCH_SITE_PREFIX_ROWS_SQL),
    (J.ground_pad_landings, J.GROUND_PAD_LANDINGS_SQL),
    (J.customer_launches_guarded, J.CUSTOMER_LAUNCHES_GUARDED_SQL),
    (J.conform_launch_schema, J.CONFORM_LAUNCH_SCHEMA_SQL),
    (J.launch_dedup, J.LAUNCH_DEDUP_SQL),
    (J.launches_per_site_year, J.LAUNCHES_PER_SITE_YEAR_SQL),
    (J.landing_outcome_counts, J.LANDING_OUTCOME_COUNTS_SQL),
    (J.payload_stats_by_orbit, J.PAYLOAD_STATS_BY_ORBIT_SQL),
    (J.customer_payload_totals, J.CUSTOMER_PAYLOAD_TOTALS_SQL),
    (J.launch_cadence, J.LAUNCH_CADENCE_SQL),
    (J.booster_reuse, J.BOOSTER_REUSE_SQL),
    (J.success_rate_by_family_year, J.SUCCESS_RATE_BY_FAMILY_YEAR_SQL),
    (J.monthly_payload_rollup, J.MONTHLY_PAYLOAD_ROLLUP_SQL),
    (J.site_outcome_matrix, J.SITE_OUTCOME_MATRIX_SQL),
    (J.launch_value_variants, J.LAUNCH_VALUE_VARIANTS_SQL),
    (J.launch_table_curation, J.LAUNCH_TABLE_CURATION_SQL),
    (J.landing_outcome_rules, J.LANDING_OUTCOME_RULES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, folder, job, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_sample_is_ordered(spark):
    tables = os.path.join(data_root(), "odd")
    assert_same(J.cca_launch_sample(spark, tables), duck(tables), J.CCA_LAUNCH_SAMPLE_SQL, ordered=True)


def test_prefix_is_literal(spark):
    df = spark.createDataFrame([("C%A",), ("CXA",), ("C_A",), (None,)], "s string")
    from linkstats.operators.relational import filter_prefix

    assert sorted(r.s for r in filter_prefix(df, "s", "C%").collect()) == ["C%A"]
    assert sorted(r.s for r in filter_prefix(df, "s", "C_").collect()) == ["C_A"]


def test_guard_raises_on_empty(spark):
    tables = os.path.join(data_root(), "sf0.001")
    with pytest.raises(NoRecordsFoundError):
        J.customer_launches_guarded(spark, tables, prefix="no such customer")
    one_null_row = spark.createDataFrame([(None,)], "x int")
    assert require_non_empty(one_null_row, "nulls").count() == 1


def test_conform_fails_on_missing_column_without_reading(spark):
    df = spark.createDataFrame([("a",)], "LAUNCH_SITE string")
    with pytest.raises(MissingColumnError):
        conform_schema(df, J.LAUNCH_RECORD)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_landing_streaks(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(J.landing_streaks(spark, tables), duck(tables), J.LANDING_STREAKS_SQL)


def test_streaks_across_days(spark):
    from pyspark.sql import functions as F

    from linkstats.operators.streaks import longest_runs

    # Made-up outcomes: site A has runs of 3 (days 1-2), then 4 (days 3-5); site B none.
    rows = [("A", 1, 1, True), ("A", 1, 2, True), ("A", 2, 1, True), ("A", 2, 2, False), ("A", 3, 1, True),
            ("A", 4, 1, True), ("A", 4, 2, True), ("A", 5, 1, True), ("A", 5, 2, False), ("A", 5, 3, True),
            ("B", 1, 1, False), ("C", 1, 1, True), ("C", 1, 2, False), ("C", 1, 3, True), ("C", 1, 4, True),
            ("C", 1, 5, False)]
    df = spark.createDataFrame(rows, "site string, day int, k int, ok boolean")
    got = {r.site: (r.longest_streak, r.streak_start) for r in
           longest_runs(df, "site", "day", [F.col("k")], F.col("ok")).collect()}
    assert got == {"A": (4, 3), "B": (0, None), "C": (2, 1)}


def test_a_rerun_replaces_the_curated_table(spark, odd_dir, scratch):
    table = os.path.join(scratch, "launches")
    first = J.launch_table_curation(spark, odd_dir, table)
    again = J.curated_launches(first.drop("copies"))
    assert again.count() == first.count() and again.where("copies > 1").isEmpty()
    J.launch_table_curation(spark, odd_dir, table)
    assert current_table(spark, table).count() == first.count()
