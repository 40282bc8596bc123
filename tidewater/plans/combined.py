"""Jobs that bring several warehouses together: exports against customs, prices in foreign
currencies, and the checks that facts must pass before they are stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import strip
from tidewater.operators.joins import with_known_size
from tidewater.plans import customs, exports, fx, prices, tariffs

# ---------------------------------------------------------------- exports and customs


def reconcile_exports(export_facts: DataFrame, customs_facts: DataFrame, since: str = exports.DEFAULT_CUTOFF) -> DataFrame:
    """Export value of both sources per month, country and 11-digit code, and the difference.

    Both sides are summed in one aggregate, so keys that only one source knows stay in. A
    side without rows for a key is NULL and counts as 0 in the difference.
    """
    ours = export_facts.select(F.col("export_date").alias("period_date"), "country_code", "hs_11_code", F.col("value_thb").alias("export_value"), F.lit(None).cast("decimal(20,2)").alias("customs_value"))
    theirs = customs_facts.filter((F.col("fact") == "country") & (F.col("trade_type") == "EXPORT")).select(
        "period_date", F.upper(strip("country_code")).alias("country_code"), F.concat("hs_code", "stat_code").alias("hs_11_code"),
        F.lit(None).cast(exports.MONEY).alias("export_value"), F.col("value_thb").alias("customs_value"),
    )
    both = ours.unionByName(theirs).filter(F.col("period_date") >= F.lit(since).cast("date"))
    sums = both.groupBy("period_date", "country_code", "hs_11_code").agg(
        F.sum("export_value").cast("decimal(38,4)").alias("export_value_thb"), F.sum("customs_value").cast("decimal(38,4)").alias("customs_value_thb")
    )
    difference = F.coalesce("export_value_thb", F.lit(0)) - F.coalesce("customs_value_thb", F.lit(0))
    return sums.withColumn("difference_thb", difference.cast("decimal(38,4)"))


def export_customs_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Where the export warehouse and the customs office disagree on what was exported."""
    return reconcile_exports(exports.export_warehouse_refresh(spark, folder), customs.load_restated(spark, folder))


# ---------------------------------------------------------------- prices in a currency


def busiest_currency(fact: DataFrame) -> Column:
    """The currency with the most daily rates, the smallest code on a tie, found inside the plan."""
    counts = fact.groupBy("currency_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("currency_code", F.struct(-F.col("n"), F.col("currency_code")))).scalar()


def convert_prices(price_fact: DataFrame, rates: DataFrame, currencies: DataFrame, currency: Column) -> DataFrame:
    """Every price with the latest earlier or same-day rate above 0 of one currency.

    The rate of a day is looked up once for each calendar day that has a price, so the
    ordered window sees days only and the price fact joins on equal dates.
    """
    known = fx.mid_rates(rates).filter((F.col("currency_code") == currency) & (F.col("mid_rate") > 0))
    known = known.join(currencies.select("currency_code", "unit_multiplier"), "currency_code", "left")
    per_unit = F.col("mid_rate").cast("double") / F.coalesce("unit_multiplier", F.lit(1))
    quoted = known.select(F.col("rate_date").alias("day"), F.struct("rate_date", per_unit.alias("baht_per_unit")).alias("rate"))
    days = price_fact.select(F.col("price_date").alias("day")).distinct()
    seen = quoted.unionByName(days.withColumn("rate", F.lit(None).cast(quoted.schema["rate"].dataType)))
    calendar = seen.groupBy("day").agg(F.max("rate").alias("rate"))
    latest = F.last("rate", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_day = with_known_size(calendar.select(F.col("day").alias("price_date"), latest.alias("rate")).select("price_date", "rate.*"))
    out = price_fact.join(by_day, "price_date", "left")
    return out.select(
        "price_date", "product_id", "price_avg", currency.alias("currency_code"), "rate_date", "baht_per_unit",
        (F.col("price_avg").cast("double") / F.col("baht_per_unit")).alias("price_in_currency"),
    )


def price_in_currency(spark: SparkSession, folder: str, currency: str | None = None) -> DataFrame:
    """Daily commodity prices in a foreign currency (default: the one with the most rates)."""
    rates = with_known_size(fx.load_history_fact(spark, folder))
    chosen = busiest_currency(rates) if currency is None else F.lit(currency)
    return convert_prices(prices.load_backfill_fact(spark, folder), rates, fx.load_currency_dimension(spark, folder), chosen)


# ---------------------------------------------------------------- constraints

# Longest codes that the fact tables hold, and the first value beyond their measures.
CODE_LENGTHS = {"currency_code": 3, "country_code": 10, "hs_11_code": 11}
MEASURE_LIMIT = 10**14


def with_broken_rules(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Facts with ``broken_rules``: the declared rules each one breaks, empty for a good fact.

    ``members`` holds the dimension's keys in a column ``key``; letter case does not matter.
    """
    known = with_known_size(members.select(F.upper(key).alias("_member")).distinct())
    joined = facts.join(known, F.upper(facts[key]) == F.col("_member"), "left")
    too_long, too_large = F.lit(False), F.lit(False)
    for name, most in CODE_LENGTHS.items():
        if name in facts.columns:
            too_long = too_long | F.coalesce(F.char_length(name) > most, F.lit(False))
    if "value_thb" in facts.columns:
        for name in exports.MEASURES:
            too_large = too_large | F.coalesce(F.col(name) >= F.lit(MEASURE_LIMIT), F.lit(False))
    rules = F.array_compact(F.array(
        F.when(F.col("_member").isNull(), F.lit("unknown_member")), F.when(too_long, F.lit("too_long")), F.when(too_large, F.lit("out_of_range"))
    ))
    return joined.withColumn("broken_rules", rules).drop("_member")


def facts_to_check(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, DataFrame, str]]:
    """The price, exchange-rate and export facts, each with its members and their key."""
    return {
        "price": (prices.load_backfill_fact(spark, folder), prices.load_product_dimension(spark, folder), "product_id"),
        "fx": (fx.load_history_fact(spark, folder), fx.load_currency_dimension(spark, folder), "currency_code"),
        "export": (exports.load_history_facts(spark, folder), tariffs.load_hs11_dimension(spark, folder), "hs_11_code"),
    }


def checked_facts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The price, exchange-rate and export facts with the rules that each row breaks."""
    return {name: with_broken_rules(*parts) for name, parts in facts_to_check(spark, folder).items()}


def rejected_facts(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per fact row and broken rule, over all facts of ``checked_facts``."""
    columns = {"price": ("price_date", "product_id"), "fx": ("rate_date", "currency_code"), "export": ("export_date", "country_code")}
    parts = [
        facts.select(
            F.lit(name).alias("fact"), F.col(columns[name][0]).alias("fact_date"), F.col(columns[name][1]).alias("member_code"),
            (F.col("hs_11_code") if name == "export" else F.lit(None).cast("string")).alias("hs_11_code"), F.explode("broken_rules").alias("rule"),
        )
        for name, facts in checked.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fact_constraint_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that their tables' declared keys, lengths and ranges refuse, with the rule."""
    return rejected_facts(checked_facts(spark, folder))
