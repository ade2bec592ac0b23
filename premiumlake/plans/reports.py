"""Dashboard and business reports over the insurance fact and the customer mart.

Amounts are converted to soles: USD at 3.79, PEN at 1, and other currencies
add nothing.  Every report aggregates first (map-side combine) and only then
ranks or windows over the small aggregated rows.

A dashboard report is a function of the fact, the mart or the scores, stored
or not; the function of (spark, source_dir) below it builds these first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RATES, FLAG_COLUMNS, INDIVIDUAL_SEXES, MONEY, TIER_HIGH
from premiumlake.functions.bands import channel_label, to_base_or_zero
from premiumlake.functions.cleansing import normalize_code
from premiumlake.functions.text import month_index, parse_dmy, period_from_index
from premiumlake.operators.profile import geo_lookup
from premiumlake.operators.ranking import top_k
from premiumlake.plans import common
from premiumlake.plans.segment import checkpointed_fact, mart_of, rfm_scores, scores_from_fact

FORECAST_HORIZON = 6


def premium_soles(col: str = "total_premium") -> Column:
    return to_base_or_zero(col, "currency", DEFAULT_RATES)


def money_sum(col: Column) -> Column:
    return F.sum(col).cast(MONEY)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return common.fact(common.inputs_of(spark, source_dir))


def _total_over_groups(col: str) -> Column:
    """Sum of ``col`` over all rows of an aggregated result (a handful of groups)."""
    return F.sum(col).over(Window.partitionBy())


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(None).cast("double")).otherwise(
        part.cast("double") / whole.cast("double"))


def share_by_channel(fact: DataFrame) -> DataFrame:
    """Share of fact rows (transactions) written through each sales channel."""
    per = fact.groupBy("channel_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per.select("channel_code", channel_label("channel_code").alias("channel"), "rows",
                      (F.col("rows") / _total_over_groups("rows")).cast("double").alias("share"))


def channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of transactions by sales channel."""
    return share_by_channel(_fact(spark, source_dir))


def rank_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by converted premium with their share of the total."""
    per = fact.groupBy("product_code").agg(money_sum(premium_soles()).alias("premium"))
    names = (products.select(
        normalize_code("product_code").alias("_code"), "product_name"))
    ranked = per.withColumn("share", _share(F.col("premium"), _total_over_groups("premium"))) \
        .withColumn("rank", F.rank().over(Window.orderBy(F.col("premium").desc())).cast("int"))
    return ranked.join(names, F.col("product_code") == F.col("_code"), "left").select(
        "product_code", "product_name", "premium", "share", "rank")


def product_premium_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by premium."""
    inputs = common.inputs_of(spark, source_dir)
    return rank_products(common.fact(inputs), inputs.product_master)


def monthly_premium(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Converted premium per month (and group) over every month from the first to
    the last fact period, months without rows at 0.  Columns: *by, period, t, premium.

    The month range comes from the aggregated rows (a few per month and group);
    each group then expands over the whole range and meets its sums.
    """
    per = (fact.groupBy(*by, "period").agg(money_sum(premium_soles()).alias("premium"))
           .withColumn("_m", month_index("period")))
    everywhere = Window.partitionBy()
    ranges = (per.select(*by, F.min("_m").over(everywhere).alias("_lo"),
                         F.max("_m").over(everywhere).alias("_hi"))
              .distinct())
    months = ranges.select(*by, "_lo", F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    return (months.join(per.drop("period"), [*by, "_m"], "left")
            .select(*by, period_from_index("_m").alias("period"),
                    (F.col("_m") - F.col("_lo")).cast("int").alias("t"),
                    F.coalesce("premium", F.lit(0).cast(MONEY)).alias("premium")))


def premium_trend(fact: DataFrame) -> DataFrame:
    """Converted premium per month, change from the previous month and the mean change."""
    per = monthly_premium(fact)
    change = (F.col("premium") - F.lag("premium").over(Window.orderBy("t"))).cast(MONEY)
    out = per.withColumn("change", change)
    return out.select("period", "premium", "change",
                      F.avg(F.col("change").cast("double")).over(Window.partitionBy()).alias("mean_change"))


def monthly_premium_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium month by month."""
    return premium_trend(_fact(spark, source_dir))


def _forecast(per: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Least-squares line premium = a + b t per group, projected over the next months."""
    fit = per.groupBy(*by).agg(
        F.regr_slope(F.col("premium").cast("double"), F.col("t").cast("double")).alias("b"),
        F.avg(F.col("premium").cast("double")).alias("_my"),
        F.avg(F.col("t").cast("double")).alias("_mt"),
        F.max("t").alias("_last_t"),
        F.max(month_index("period")).alias("_last_m"))
    fit = fit.withColumn("b", F.coalesce("b", F.lit(0.0))) \
        .withColumn("a", F.col("_my") - F.col("b") * F.col("_mt"))
    ahead = fit.select(*by, "a", "b", "_last_t", "_last_m",
                       F.explode(F.sequence(F.lit(1), F.lit(FORECAST_HORIZON))).alias("_k"))
    return ahead.select(*by,
                        period_from_index(F.col("_last_m") + F.col("_k")).alias("period"),
                        (F.col("_last_t") + F.col("_k")).cast("int").alias("t"),
                        (F.col("a") + F.col("b") * (F.col("_last_t") + F.col("_k"))).alias("forecast"))


def project_premium(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Converted premium projected six months past the data, one straight-line trend per group."""
    return _forecast(monthly_premium(fact, by), by)


def forecast_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total premium of the coming months."""
    return project_premium(_fact(spark, source_dir))


def forecast_premium_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium of the coming months per sales channel."""
    return project_premium(_fact(spark, source_dir), ("channel_code",))


def premium_by_district(fact: DataFrame, geo: DataFrame) -> DataFrame:
    """Converted premium and distinct customers by district, province, department and in total.

    Rows whose district ``geo`` lacks are left out.
    """
    # One row per district and customer is left before each is counted at four levels.
    sums = fact.groupBy("geo_code", "customer_id").agg(F.sum(premium_soles()).alias("premium"))
    rows = sums.join(geo_lookup(geo), F.col("geo_code") == F.col("_geo"))
    level = (F.grouping("department") + F.grouping("province") + F.grouping("district")).cast("int")
    return (rows.rollup("department", "province", "district")
            .agg(money_sum(F.col("premium")).alias("premium"),
                 F.count_distinct("customer_id").cast("bigint").alias("customers"),
                 level.alias("level"))
            .select("department", "province", "district", "level", "premium", "customers"))


def geo_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium on the map."""
    inputs = common.inputs_of(spark, source_dir)
    return premium_by_district(common.fact(inputs), common.dimensions(inputs).df("geo"))


def premium_by_channel_and_agency(fact: DataFrame) -> DataFrame:
    """Converted premium by channel and agency, by channel, by agency and in total, with ranks."""
    pairs = (fact.groupBy("channel_code", "agency_code")
             .agg(F.sum(premium_soles()).alias("premium")))
    gid = F.grouping_id("channel_code", "agency_code")
    cube = (pairs.cube("channel_code", "agency_code")
            .agg(money_sum(F.col("premium")).alias("premium"), gid.alias("_g")))
    # Pairs rank within their channel; channels, agencies and the total within their grouping.
    part = F.when(F.col("_g") == 0, F.col("channel_code"))
    w = Window.partitionBy("_g", part).orderBy(F.col("premium").desc())
    return cube.select("channel_code", "agency_code", "premium",
                       F.rank().over(w).cast("int").alias("rank"))


def channel_agency_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium by channel and agency."""
    return premium_by_channel_and_agency(_fact(spark, source_dir))


def _distinct_customers_metrics(mart: DataFrame, by: list[str]) -> DataFrame:
    return mart.select(*by, "customer_id", "recency", "frequency", "monetary").distinct()


def profile_vips(mart: DataFrame) -> DataFrame:
    """Customers and mean RFM metrics by VIP flag and employment status."""
    rows = _distinct_customers_metrics(mart, ["flag_vip", "employment"])
    return rows.groupBy("flag_vip", "employment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"))


def vip_employment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """VIP customers by employment status."""
    return profile_vips(mart_of(spark, source_dir))


def missing_products(mart: DataFrame) -> DataFrame:
    """Top-tier customers and each bank product flag they do not hold."""
    flags = mart.where(F.col("tier") == TIER_HIGH).select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(c).alias("value")) for c in FLAG_COLUMNS])).alias("f"))
    return (flags.where(~(F.col("f.value") == "1") | F.col("f.value").isNull())
            .select("customer_id", F.col("f.flag").alias("flag")).distinct())


def cross_sell_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whom to offer which bank product."""
    return missing_products(mart_of(spark, source_dir))


def valuable_at_risk(scores: DataFrame) -> DataFrame:
    """High-value individuals at risk: monetary score at least 4 and recency score at most 2."""
    return (scores.where((F.col("m_score") >= 4) & (F.col("r_score") <= 2))
            .select("customer_id", "recency", "monetary", "r_score", "m_score", "tier"))


def retention_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whom to keep from leaving."""
    return valuable_at_risk(rfm_scores(spark, source_dir))


def coverage(fact: DataFrame, geo_master: DataFrame) -> DataFrame:
    """Distinct customers, individuals, months, and master districts and departments reached.

    The fact is read once and shrinks to its different combinations before they
    are counted.
    """
    geo = geo_master.select(normalize_code("geo_code").alias("_geo"), "department")
    rows = fact.select("customer_id", "sex", "period", "geo_code").distinct()
    return rows.join(geo, F.col("geo_code") == F.col("_geo"), "left").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct(F.when(F.col("sex").isin(*INDIVIDUAL_SEXES), F.col("customer_id")))
         .cast("bigint").alias("individuals"),
        F.count_distinct("period").cast("bigint").alias("months"),
        F.count_distinct("department").cast("bigint").alias("departments"),
        F.count_distinct("_geo").cast("bigint").alias("districts"))


def coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the warehouse reaches."""
    inputs = common.inputs_of(spark, source_dir)
    return coverage(common.fact(inputs), inputs.geo_master)


def agency_monthly_top(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` agencies with most converted premium in each month."""
    inputs = common.inputs_of(spark, source_dir)
    per = common.fact(inputs).groupBy("period", "agency_code").agg(
        money_sum(premium_soles()).alias("premium"))
    top = top_k(per, k, [F.col("premium").desc(), F.col("agency_code").asc()], by=("period",))
    names = (inputs.agency_master.select(
        normalize_code("agency_code").alias("_code"), "agency_name"))
    return top.join(names, F.col("agency_code") == F.col("_code"), "left").select(
        "period", "rank", "agency_code", "agency_name", "premium")


def segment_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and converted premium by commercial segment."""
    inputs = common.inputs_of(spark, source_dir)
    per = common.fact(inputs).groupBy("segment_code").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        money_sum(premium_soles()).alias("premium"))
    seg = common.dimensions(inputs).df("segment").select(
        normalize_code("segment_code").alias("_code"), "segment_name", "segment_group")
    return per.join(seg, F.col("segment_code") == F.col("_code"), "left").select(
        "segment_code", "segment_name", "segment_group", "customers", "premium")


def band_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and converted premium for each age band and income band pair."""
    return _fact(spark, source_dir).groupBy("age_band_id", "income_band_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        money_sum(premium_soles()).alias("premium"))


def commission_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted premium and commission per month and channel, with their ratio."""
    per = _fact(spark, source_dir).groupBy("period", "channel_code").agg(
        money_sum(premium_soles()).alias("premium"),
        money_sum(premium_soles("total_commission")).alias("commission"))
    return per.withColumn("ratio", _share(F.col("commission"), F.col("premium")))


def unknown_currency_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and unconverted premium in currencies without a rate, per month and currency."""
    known = [code for code, _ in DEFAULT_RATES.to_base]
    return (_fact(spark, source_dir).where(~F.col("currency").isin(*known))
            .groupBy("period", "currency")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 money_sum(F.col("total_premium")).alias("premium")))


def policy_expiry_by_month(spark: SparkSession, source_dir: str, months_ahead: int = 12) -> DataFrame:
    """Policies of the last month that expire within the next months, per end month."""
    end = parse_dmy("end_date", None)
    ahead = month_index(F.date_format(end, "yyyyMM")) - month_index("period")
    # Counted for every month at once, so that the fact is worked out only once; few rows are left to find the last month in.
    per = (_fact(spark, source_dir).groupBy("period", F.when(ahead.between(1, months_ahead), F.date_format(end, "yyyyMM")).alias("end_month"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("policies"), money_sum(premium_soles()).alias("premium")))
    last = F.max("period").over(Window.partitionBy())
    return (per.withColumn("_last", last).where((F.col("period") == F.col("_last")) & F.col("end_month").isNotNull())
            .select("end_month", "policies", "premium"))


def tier_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct individuals per department and RFM tier, from the mart."""
    return mart_of(spark, source_dir).groupBy("department", "tier").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"))


def tier_by_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct individuals per generation and RFM tier, from the mart."""
    return mart_of(spark, source_dir).groupBy("generation", "tier").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"))


def product_mix_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted premium per product within each RFM tier, with its share of the tier."""
    fact = checkpointed_fact(spark, source_dir)
    tiers = scores_from_fact(fact).select("customer_id", "tier")
    sums = fact.groupBy("customer_id", "product_code").agg(F.sum(premium_soles()).alias("premium"))
    per = (sums.join(tiers, "customer_id").groupBy("tier", "product_code")
           .agg(money_sum(F.col("premium")).alias("premium")))
    tier_total = F.sum("premium").over(Window.partitionBy("tier"))
    return per.withColumn("share", _share(F.col("premium"), tier_total))

