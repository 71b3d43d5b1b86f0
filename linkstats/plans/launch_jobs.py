"""Jobs over the launch table.

Strings are compared and grouped exactly as stored; case and edge spaces make different
values, and nulls form their own group. Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from linkstats.functions.launches import booster_family
from linkstats.operators import relational as R
from linkstats.session import fresh_dir
from linkstats.sources.sinks import replace_table
from linkstats.sources.tables import read_table

LAUNCH_COLUMNS = [
    "launch_date", "launch_time", "booster_version", "launch_site", "payload",
    "payload_mass__kg_", "orbit", "customer", "mission_outcome", "landing__outcome",
]

# The launch record that downstream reports bind to, in its declared order.
LAUNCH_RECORD = StructType([
    StructField("launch_site", StringType()),
    StructField("launch_date", DateType()),
    StructField("booster_version", StringType()),
    StructField("customer", StringType()),
    StructField("payload_mass__kg_", LongType()),
    StructField("landing__outcome", StringType()),
])

SITE_PREFIX = "CCA"
CUSTOMER_PREFIX = "NASA"
BOOSTER_PREFIX = "F9 v1.1"
GROUND_PAD = "Success (ground pad)"
DRONE_SHIP = "Success (drone ship)"
NO_ATTEMPT = "No attempt"
SAMPLE_ROWS = 5


def _launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "launches")


def launch_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct launch sites; also the query that gates the connections report."""
    return R.distinct_values(_launches(spark, tables_dir), "launch_site")


LAUNCH_SITES_SQL = "SELECT DISTINCT launch_site FROM launches"

SAMPLE_ORDER = ["launch_date", "launch_time", "booster_version", "payload"]
SAMPLE_ORDER += [c for c in LAUNCH_COLUMNS if c not in SAMPLE_ORDER]


def cca_launch_sample(spark: SparkSession, tables_dir: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """Up to five whole rows whose site starts with the prefix, in a fixed order."""
    rows = R.filter_prefix(_launches(spark, tables_dir), "launch_site", prefix)
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]).limit(SAMPLE_ROWS)


CCA_LAUNCH_SAMPLE_SQL = (
    f"SELECT * FROM launches WHERE starts_with(launch_site, '{SITE_PREFIX}') ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in SAMPLE_ORDER)
    + f" LIMIT {SAMPLE_ROWS}"
)


def nasa_payload_total(spark: SparkSession, tables_dir: str, prefix: str = CUSTOMER_PREFIX) -> DataFrame:
    """Total payload mass for customers starting with the prefix (null when no mass)."""
    rows = R.filter_prefix(_launches(spark, tables_dir), "customer", prefix)
    return rows.agg(R.sum_as_bigint("payload_mass__kg_", "total_mass"))


NASA_PAYLOAD_TOTAL_SQL = (
    f"SELECT sum(payload_mass__kg_)::BIGINT AS total_mass FROM launches WHERE starts_with(customer, '{CUSTOMER_PREFIX}')"
)


def f9_v11_payload_average(spark: SparkSession, tables_dir: str, prefix: str = BOOSTER_PREFIX) -> DataFrame:
    """Mean payload mass, as a fraction, of boosters whose version starts with the prefix."""
    rows = R.filter_prefix(_launches(spark, tables_dir), "booster_version", prefix)
    return rows.agg(F.avg(F.col("payload_mass__kg_").cast("double")).alias("average_mass"))


F9_V11_PAYLOAD_AVERAGE_SQL = (
    "SELECT avg(payload_mass__kg_)::DOUBLE AS average_mass FROM launches "
    f"WHERE starts_with(booster_version, '{BOOSTER_PREFIX}')"
)


def first_ground_pad_landing(spark: SparkSession, tables_dir: str, outcome: str = GROUND_PAD) -> DataFrame:
    """Earliest launch date whose landing outcome equals the literal exactly."""
    rows = R.filter_equals(_launches(spark, tables_dir), "landing__outcome", outcome)
    return rows.agg(F.min("launch_date").alias("first_date"))


FIRST_GROUND_PAD_LANDING_SQL = (
    f"SELECT min(launch_date) AS first_date FROM launches WHERE landing__outcome = '{GROUND_PAD}'"
)


def launch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of launch rows as read."""
    return R.count_rows(_launches(spark, tables_dir))


LAUNCH_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM launches"


def launch_site_prefix_rows(spark: SparkSession, tables_dir: str, prefix: str = SITE_PREFIX) -> DataFrame:
    """All rows whose site starts with the prefix, repeats kept."""
    return R.filter_prefix(_launches(spark, tables_dir), "launch_site", prefix)


LAUNCH_SITE_PREFIX_ROWS_SQL = f"SELECT * FROM launches WHERE starts_with(launch_site, '{SITE_PREFIX}')"


def ground_pad_landings(spark: SparkSession, tables_dir: str, outcome: str = GROUND_PAD) -> DataFrame:
    """All rows whose landing outcome equals the literal; null outcomes never match."""
    return R.filter_equals(_launches(spark, tables_dir), "landing__outcome", outcome)


GROUND_PAD_LANDINGS_SQL = f"SELECT * FROM launches WHERE landing__outcome = '{GROUND_PAD}'"


def customer_launches_guarded(spark: SparkSession, tables_dir: str, prefix: str = CUSTOMER_PREFIX) -> DataFrame:
    """Rows for a customer prefix; raises NoRecordsFoundError instead of an empty table."""
    rows = R.filter_prefix(_launches(spark, tables_dir), "customer", prefix)
    return R.require_non_empty(rows, f"customer launches with prefix {prefix!r}")


CUSTOMER_LAUNCHES_GUARDED_SQL = f"SELECT * FROM launches WHERE starts_with(customer, '{CUSTOMER_PREFIX}')"


def conform_launch_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch rows bound by name to the launch record type, reordered and widened."""
    return R.conform_schema(_launches(spark, tables_dir), LAUNCH_RECORD)


CONFORM_LAUNCH_SCHEMA_SQL = (
    "SELECT launch_site, launch_date, booster_version, customer, payload_mass__kg_::BIGINT AS payload_mass__kg_, "
    "landing__outcome FROM launches"
)


def launch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct launch row with its number of copies."""
    return R.count_copies(_launches(spark, tables_dir).select(*LAUNCH_COLUMNS))


LAUNCH_DEDUP_SQL = (
    "SELECT *, count(*)::BIGINT AS copies FROM launches GROUP BY ALL"
)


def _mass_sum(alias: str = "total_mass"):
    return R.sum_as_bigint("payload_mass__kg_", alias)


def launches_per_site_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches, payload mass and rows without mass per site and calendar year."""
    df = _launches(spark, tables_dir)
    return df.groupBy("launch_site", F.year("launch_date").alias("year")).agg(
        F.count(F.lit(1)).alias("launches"),
        _mass_sum(),
        F.count_if(F.col("payload_mass__kg_").isNull()).alias("missing_mass"),
    )


LAUNCHES_PER_SITE_YEAR_SQL = """
SELECT launch_site, year(launch_date)::INTEGER AS year, count(*)::BIGINT AS launches,
       sum(payload_mass__kg_)::BIGINT AS total_mass, count(*) FILTER (WHERE payload_mass__kg_ IS NULL)::BIGINT AS missing_mass
FROM launches GROUP BY 1, 2"""


def landing_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each landing outcome occurs, with its first and last dates."""
    return _launches(spark, tables_dir).groupBy("landing__outcome").agg(
        F.count(F.lit(1)).alias("launches"),
        F.min("launch_date").alias("first_date"),
        F.max("launch_date").alias("last_date"),
    )


LANDING_OUTCOME_COUNTS_SQL = """
SELECT landing__outcome, count(*)::BIGINT AS launches, min(launch_date) AS first_date, max(launch_date) AS last_date
FROM launches GROUP BY 1"""


def payload_stats_by_orbit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload mass summary per target orbit."""
    mass = F.col("payload_mass__kg_")
    agg = _launches(spark, tables_dir).groupBy("orbit").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count(mass).alias("with_mass"),
        _mass_sum(),
        F.min(mass).alias("min_mass"),
        F.max(mass).alias("max_mass"),
    )
    return agg.withColumn("avg_mass", F.col("total_mass").cast("double") / F.col("with_mass").cast("double"))


PAYLOAD_STATS_BY_ORBIT_SQL = """
SELECT orbit, count(*)::BIGINT AS launches, count(payload_mass__kg_)::BIGINT AS with_mass,
       sum(payload_mass__kg_)::BIGINT AS total_mass, min(payload_mass__kg_) AS min_mass,
       max(payload_mass__kg_) AS max_mass, avg(payload_mass__kg_)::DOUBLE AS avg_mass
FROM launches GROUP BY 1"""


def customer_payload_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload mass and launch count per customer value."""
    return _launches(spark, tables_dir).groupBy("customer").agg(F.count(F.lit(1)).alias("launches"), _mass_sum())


CUSTOMER_PAYLOAD_TOTALS_SQL = """
SELECT customer, count(*)::BIGINT AS launches, sum(payload_mass__kg_)::BIGINT AS total_mass FROM launches GROUP BY 1"""


def launch_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive launch days at each site.

    Rows are first reduced to one per (site, day), so the window per site holds at most
    one row per calendar day, however many launches a site has.
    """
    days = _launches(spark, tables_dir).groupBy("launch_site", "launch_date").agg(
        F.count(F.lit(1)).alias("launches")
    )
    w = Window.partitionBy("launch_site").orderBy("launch_date")
    return days.withColumn("gap_days", F.date_diff("launch_date", F.lag("launch_date").over(w)).cast("int"))


LAUNCH_CADENCE_SQL = """
SELECT launch_site, launch_date, launches,
       (launch_date - lag(launch_date) OVER (PARTITION BY launch_site ORDER BY launch_date))::INTEGER AS gap_days
FROM (SELECT launch_site, launch_date, count(*)::BIGINT AS launches FROM launches GROUP BY 1, 2)"""


def booster_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, active period, sites and landings of every booster."""
    return _launches(spark, tables_dir).groupBy("booster_version").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("launch_date").alias("first_date"),
        F.max("launch_date").alias("last_date"),
        F.count_distinct("launch_site").alias("sites"),
        F.count_if(F.col("landing__outcome").startswith("Success")).alias("landed"),
    )


BOOSTER_REUSE_SQL = """
SELECT booster_version, count(*)::BIGINT AS flights, min(launch_date) AS first_date, max(launch_date) AS last_date,
       count(DISTINCT launch_site)::BIGINT AS sites,
       count(*) FILTER (WHERE starts_with(landing__outcome, 'Success'))::BIGINT AS landed
FROM launches GROUP BY 1"""


def success_rate_by_family_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing success rate per booster family and year over attempted landings."""
    outcome = F.col("landing__outcome")
    attempted = outcome.isNotNull() & (outcome != NO_ATTEMPT)
    agg = _launches(spark, tables_dir).groupBy(
        booster_family().alias("family"), F.year("launch_date").alias("year")
    ).agg(
        F.count_if(attempted).alias("attempts"),
        F.count_if(attempted & outcome.startswith("Success")).alias("successes"),
    )
    rate = F.when(F.col("attempts") > 0, F.col("successes").cast("double") / F.col("attempts"))
    return agg.withColumn("rate", rate)


SUCCESS_RATE_BY_FAMILY_YEAR_SQL = f"""
SELECT family, year, attempts, successes, CASE WHEN attempts > 0 THEN successes / attempts END AS rate
FROM (SELECT CASE WHEN position(' ' IN booster_version) > 0
                  THEN regexp_extract(booster_version, '^(.*) ', 1) ELSE booster_version END AS family,
             year(launch_date)::INTEGER AS year,
             count(*) FILTER (WHERE landing__outcome IS NOT NULL AND landing__outcome <> '{NO_ATTEMPT}')::BIGINT AS attempts,
             count(*) FILTER (WHERE landing__outcome IS NOT NULL AND landing__outcome <> '{NO_ATTEMPT}'
                               AND starts_with(landing__outcome, 'Success'))::BIGINT AS successes
      FROM launches GROUP BY 1, 2)"""


def monthly_payload_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches and mass by (year, month), yearly subtotals and a grand total (ROLLUP)."""
    df = _launches(spark, tables_dir)
    return df.rollup(F.year("launch_date").alias("year"), F.month("launch_date").alias("month")).agg(
        F.count(F.lit(1)).alias("launches"), _mass_sum()
    )


MONTHLY_PAYLOAD_ROLLUP_SQL = """
SELECT year(launch_date)::INTEGER AS year, month(launch_date)::INTEGER AS month, count(*)::BIGINT AS launches,
       sum(payload_mass__kg_)::BIGINT AS total_mass
FROM launches GROUP BY ROLLUP (year(launch_date), month(launch_date))"""


def site_outcome_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch counts per site for the main landing outcomes, the rest as ``other``.

    Written as conditional counts: one aggregation pass with a fixed set of columns,
    instead of a pivot that first scans for the distinct outcomes.
    """
    o = F.col("landing__outcome")
    return _launches(spark, tables_dir).groupBy("launch_site").agg(
        F.count_if(o == GROUND_PAD).alias("ground_pad"),
        F.count_if(o == DRONE_SHIP).alias("drone_ship"),
        F.count_if(o == NO_ATTEMPT).alias("no_attempt"),
        F.count_if(o.isNull() | ~o.isin(GROUND_PAD, DRONE_SHIP, NO_ATTEMPT)).alias("other"),
    )


SITE_OUTCOME_MATRIX_SQL = f"""
SELECT launch_site,
       count(*) FILTER (WHERE landing__outcome = '{GROUND_PAD}')::BIGINT AS ground_pad,
       count(*) FILTER (WHERE landing__outcome = '{DRONE_SHIP}')::BIGINT AS drone_ship,
       count(*) FILTER (WHERE landing__outcome = '{NO_ATTEMPT}')::BIGINT AS no_attempt,
       count(*) FILTER (WHERE landing__outcome IS NULL
                        OR landing__outcome NOT IN ('{GROUND_PAD}', '{DRONE_SHIP}', '{NO_ATTEMPT}'))::BIGINT AS other
FROM launches GROUP BY 1"""


def landing_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive successful landings at each site, and when it began.

    Launches of a site are ordered by date, time (nulls first), booster and payload, the
    other columns breaking ties; a landing succeeds when its outcome starts with
    'Success'.
    """
    from linkstats.operators.streaks import longest_runs

    df = _launches(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in SAMPLE_ORDER if c != "launch_date"]
    success = F.coalesce(F.col("landing__outcome").startswith("Success"), F.lit(False))
    return longest_runs(df, "launch_site", "launch_date", order, success)


LANDING_STREAKS_SQL = (
    """
WITH o AS (
  SELECT launch_site, launch_date, coalesce(starts_with(landing__outcome, 'Success'), false) AS s,
         row_number() OVER (PARTITION BY launch_site ORDER BY """
    + ", ".join(f"{c} ASC NULLS FIRST" for c in SAMPLE_ORDER)
    + """) AS r
  FROM launches),
g AS (SELECT *, sum(CASE WHEN s THEN 0 ELSE 1 END) OVER (PARTITION BY launch_site ORDER BY r) AS f FROM o),
runs AS (SELECT launch_site, f, count(*) AS len, min(launch_date) AS start FROM g WHERE s GROUP BY 1, 2),
best AS (SELECT launch_site, max(len) AS m FROM runs GROUP BY 1),
first_best AS (SELECT runs.launch_site, min(start) AS start FROM runs JOIN best
               ON runs.launch_site = best.launch_site AND len = m GROUP BY 1)
SELECT sites.launch_site, coalesce(m, 0)::INTEGER AS longest_streak, first_best.start AS streak_start
FROM (SELECT DISTINCT launch_site FROM launches) sites
LEFT JOIN best ON best.launch_site = sites.launch_site
LEFT JOIN first_best ON first_best.launch_site = sites.launch_site"""
)


VARIANT_COLUMNS = ["launch_site", "customer", "orbit", "mission_outcome", "landing__outcome"]


def launch_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of launch values: for each text field and each value once
    trimmed and lower-cased, the raw spellings seen (when more than one) and their rows.

    ``collect_set`` is combined on the map side, so a busy value carries only its few
    spellings through the shuffle, never its rows.
    """
    long = _launches(spark, tables_dir).unpivot([], VARIANT_COLUMNS, "field", "value").where(
        F.col("value").isNotNull()
    )
    grouped = long.groupBy("field", F.lower(F.trim("value")).alias("key")).agg(
        F.array_sort(F.collect_set("value")).alias("variants"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.where(F.size("variants") > 1)


LAUNCH_VALUE_VARIANTS_SQL = (
    "SELECT field, lower(trim(value)) AS key, list_sort(list_distinct(list(value))) AS variants, "
    "count(*)::BIGINT AS rows FROM (UNPIVOT launches ON "
    + ", ".join(VARIANT_COLUMNS)
    + " INTO NAME field VALUE value) WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) > 1"
)


def curated_launches(launches: DataFrame) -> DataFrame:
    """The launches with one spelling per text value, equal rows merged into one, and
    ``copies``, the rows it stands for.

    Values that are equal once trimmed and lower-cased take the commonest trimmed spelling
    of their column, the smallest on ties. Equal rows are merged before the spellings are
    looked up, and the spellings are written first, so that the planner knows their size
    and decides whether a lookup needs a shuffle."""
    spark = launches.sparkSession
    rows = launches.groupBy(*LAUNCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    long = rows.unpivot(["copies"], VARIANT_COLUMNS, "field", "value").where(F.col("value").isNotNull())
    spelt = long.groupBy("field", F.trim("value").alias("spelling")).agg(F.sum("copies").alias("rows"))
    chosen = spelt.groupBy("field", F.lower("spelling").alias("key")).agg(
        F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("chosen")
    )
    path = fresh_dir(spark, "launch-spellings")
    chosen.write.parquet(path)
    for field in VARIANT_COLUMNS:
        of_field = spark.read.parquet(path).where(F.col("field") == field).select("key", "chosen")
        joined = rows.join(of_field, F.lower(F.trim(field)) == of_field["key"], "left")
        rows = joined.withColumn(field, F.col("chosen")).drop("key", "chosen")
    return rows.groupBy(*LAUNCH_COLUMNS).agg(F.sum("copies").alias("copies"))


def launch_table_curation(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the curated launch table and return it. ``table`` is its folder, a new one if
    none is given; each run adds a version there, which replaces the earlier ones for
    readers."""
    return replace_table(curated_launches(_launches(spark, tables_dir)), table or fresh_dir(spark, "curated-launches"))


LAUNCH_TABLE_CURATION_SQL = (
    "WITH "
    + ", ".join(
        f"s_{c} AS (SELECT DISTINCT ON (lower(s)) lower(s) AS key, s FROM (SELECT trim({c}, ' ') AS s, count(*) AS n FROM launches "
        f"WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY lower(s), n DESC, s)"
        for c in VARIANT_COLUMNS
    )
    + " SELECT "
    + ", ".join(f"s_{c}.s AS {c}" if c in VARIANT_COLUMNS else f"l.{c}" for c in LAUNCH_COLUMNS)
    + ", count(*)::BIGINT AS copies FROM launches l "
    + " ".join(f"LEFT JOIN s_{c} ON s_{c}.key = lower(trim(l.{c}, ' '))" for c in VARIANT_COLUMNS)
    + " GROUP BY ALL"
)


RULE_CONDITIONS = ["year", "launch_site", "orbit", "customer"]


def landing_outcome_rules(spark: SparkSession, tables_dir: str, support_percent: int = 1, confidence_percent: int = 50) -> DataFrame:
    """Which combinations of year, site, orbit and customer mostly lead to one landing outcome.

    A rule fixes one or more of them; the others are null. It needs ``support_percent`` of all
    launches with a known outcome, and ``confidence_percent`` of those that meet its condition.
    Every launch counts for each of its 15 conditions, in partial sums before the shuffle."""
    launches = read_table(spark, tables_dir, "launches").where("landing__outcome is not null")
    plain = [F.lower(F.trim(c)).alias(c) for c in ["launch_site", "orbit", "customer", "landing__outcome"]]
    rows = launches.select(F.year("launch_date").alias("year"), *plain)
    known = rows.groupBy("landing__outcome", *RULE_CONDITIONS).agg(F.count("*").alias("n"))
    fixed = F.filter(F.array(*[F.when(F.col(c).isNotNull(), F.lit(1 << i)) for i, c in enumerate(RULE_CONDITIONS)]), lambda bit: bit.isNotNull())
    held = F.aggregate(fixed, F.lit(0), lambda a, b: a + b)
    chosen = known.withColumn("held", held).withColumn("fixed", F.explode(F.sequence(F.lit(1), F.lit(15))))
    chosen = chosen.where(F.col("fixed").bitwiseAND(F.col("held")) == F.col("fixed"))
    kept = [F.when(F.col("fixed").bitwiseAND(1 << i) > 0, F.col(c)).alias(c) for i, c in enumerate(RULE_CONDITIONS)]
    counts = chosen.select("landing__outcome", *kept, "n").groupBy(*RULE_CONDITIONS, "landing__outcome").agg(F.sum("n").alias("launches"))
    meeting = F.sum("launches").over(Window.partitionBy(*RULE_CONDITIONS))
    outcomes = rows.groupBy("landing__outcome").agg(F.count("*").alias("of_outcome"))
    total = rows.agg(F.count("*").alias("total"))
    rules = counts.withColumn("meeting", meeting).join(F.broadcast(total)).where(
        (100 * F.col("launches") >= support_percent * F.col("total")) & (100 * F.col("launches") >= confidence_percent * F.col("meeting")))
    confidence = F.col("launches") / F.col("meeting")
    return rules.join(outcomes, "landing__outcome").select(
        *RULE_CONDITIONS, "landing__outcome", "launches", confidence.alias("confidence"), (confidence * F.col("total") / F.col("of_outcome")).alias("lift"))


LANDING_OUTCOME_RULES_SQL = """
WITH l AS (
  SELECT year(launch_date)::INTEGER AS year, lower(trim(launch_site, ' ')) AS launch_site, lower(trim(orbit, ' ')) AS orbit,
         lower(trim(customer, ' ')) AS customer, lower(trim(landing__outcome, ' ')) AS landing__outcome
  FROM launches WHERE landing__outcome IS NOT NULL),
n AS (SELECT count(*) AS n FROM l),
c AS (
  SELECT year, launch_site, orbit, customer, landing__outcome, count(*) AS launches,
         grouping(year) AS gy, grouping(launch_site) AS gs, grouping(orbit) AS go, grouping(customer) AS gc
  FROM l GROUP BY landing__outcome, CUBE (year, launch_site, orbit, customer)
  HAVING (gy = 1 OR year IS NOT NULL) AND (gs = 1 OR launch_site IS NOT NULL) AND (go = 1 OR orbit IS NOT NULL)
     AND (gc = 1 OR customer IS NOT NULL) AND gy + gs + go + gc < 4),
m AS (SELECT *, sum(launches) OVER (PARTITION BY gy, gs, go, gc, year, launch_site, orbit, customer) AS meeting FROM c)
SELECT year, launch_site, orbit, customer, landing__outcome, launches::BIGINT AS launches, launches / meeting AS confidence,
       launches / meeting * n / (SELECT count(*) FROM l WHERE l.landing__outcome = m.landing__outcome) AS lift
FROM m, n WHERE 100 * launches >= n AND 2 * launches >= meeting"""
