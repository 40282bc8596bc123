"""What the warehouse held at a date: tariff versions, restated figures and growth over a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.codes import zero_fill
from tidewater.functions.text import blank_to_null
from tidewater.operators.joins import with_known_size
from tidewater.operators.storage import stage
from tidewater.operators.versions import changed_rows, store_version
from tidewater.plans import customs, exports, prices
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

OPEN_END = "9999-01-01"
TARIFF_VALUES = ["description_th", "description_en", "unit_code", "unit_name"]


def tariff_versions(structure: DataFrame) -> DataFrame:
    """Versions of each 11-digit code: its texts and units with the dates they were in force.

    A revision holds from its 1 January until the next one begins. Successive revisions that
    leave a code's values alone are one version; a revision without the code ends it.
    """
    rows = structure.where("level = 11 and revision is not null").select(zero_fill("hs_code", 11).alias("hs_11_code"), F.col("revision").cast("int").alias("revision"), "line_no", *[blank_to_null(c).alias(c) for c in TARIFF_VALUES])
    # The few revisions themselves decide when each of them ends.
    ends = rows.select("revision").distinct().withColumn("next_revision", F.lead("revision", 1, 9999).over(Window.orderBy("revision")))
    held = rows.groupBy("hs_11_code", "revision").agg(F.max_by(F.struct(*TARIFF_VALUES), "line_no").alias("held")).join(with_known_size(ends), "revision")
    by_code = Window.partitionBy("hs_11_code").orderBy("revision")
    goes_on = (F.lag("next_revision").over(by_code) == F.col("revision")) & F.lag("held").over(by_code).eqNullSafe(F.col("held"))
    numbered = held.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(by_code))
    spans = numbered.groupBy("hs_11_code", "version").agg(F.first("held").alias("held"), F.min("revision").alias("since"), F.max("next_revision").alias("until"))
    return spans.select("hs_11_code", "held.*", F.make_date("since", F.lit(1), F.lit(1)).alias("valid_from"), F.make_date("until", F.lit(1), F.lit(1)).alias("valid_to"))


def with_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each export fact with the version of its code that was valid on its date, if any."""
    facts, versions = facts.alias("f"), versions.alias("v")
    valid = (F.col("f.hs_11_code") == F.col("v.hs_11_code")) & (F.col("f.export_date") >= F.col("valid_from")) & (F.col("f.export_date") < F.col("valid_to"))
    return facts.join(versions, valid, "left").select("f.export_date", "f.country_code", "f.hs_11_code", *[f"v.{c}" for c in TARIFF_VALUES], "valid_from", "valid_to", "f.quantity", "f.value_thb")


def export_tariff_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every export fact with the tariff text and unit in force on its date."""
    versions = stage(spark, tariff_versions(read_table(spark, folder, "hs_structure")), "dim_tariff_version")
    return with_versions(exports.export_warehouse_refresh(spark, folder), versions)


REVISED = ["country_code", "transport_code", "port_name", "office_name", "hs_code", "stat_code"]


def revisions(mapped: DataFrame) -> DataFrame:
    """Figures that each restated customs file added, cancelled or corrected.

    The files that cover a month replace each other in landing order, so what a file deletes
    is what the one before it held there. Which file follows which is settled on the small
    table of file periods; only lines of such pairs are summed.
    """
    periods = with_known_size(customs.file_periods(mapped))
    months = F.when(F.col("scope_month").isNull(), F.sequence(F.lit(1), F.lit(12))).otherwise(F.array("scope_month"))
    cover = customs.scope_of(periods).select("source_file", "fact", "trade_type", "period_year", F.explode(months).alias("period_month"), "ord")
    before = F.lag("source_file").over(Window.partitionBy("fact", "trade_type", "period_year", "period_month").orderBy("ord"))
    pairs = cover.withColumn("replaced", before).join(periods.select(F.col("source_file").alias("replaced"), "period_year", "period_month"), ["replaced", "period_year", "period_month"], "left_semi")
    pairs = with_known_size(pairs.select("source_file", "replaced", "period_year", "period_month"))

    # A file's rows of a month count for itself and for the file that replaces it there.
    own = pairs.select("source_file", "period_year", "period_month", F.col("source_file").alias("reviser"), F.lit(True).alias("after"))
    old = pairs.select(F.col("replaced").alias("source_file"), "period_year", "period_month", F.col("source_file").alias("reviser"), F.lit(False).alias("after"))
    sides = own.unionByName(old)
    lines = customs.lines_of(mapped, sides.select(*customs.FILE_PERIOD).distinct(), "period_year", "period_month")
    sums = lines.groupBy(*customs.FILE_PERIOD, "fact", "trade_type", "period_date", *REVISED).agg(F.sum("value_thb").alias("value"))
    compared = sums.join(sides, customs.FILE_PERIOD).groupBy("reviser", "fact", "trade_type", "period_date", *REVISED).agg(
        F.sum(F.when(~F.col("after"), F.col("value"))).cast("decimal(38,2)").alias("value_before"),
        F.sum(F.when(F.col("after"), F.col("value"))).cast("decimal(38,2)").alias("value_after"),
    )
    return compared.where(~F.col("value_before").eqNullSafe(F.col("value_after"))).withColumnRenamed("reviser", "source_file")


def customs_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """How restated customs files changed trade values already published."""
    return revisions(customs.load_mapped_lines(spark, folder))


PERIOD_BRANCH = ["fact", "period_year", "period_month"]


def delivery_changes(spark: SparkSession, mapped: DataFrame) -> DataFrame:
    """Customs facts that the newest landing day added to the warehouse or took out of it.

    The facts before and after that day are stored as two versions by fact and month; only
    months whose checksums differ are read again. A file that repeats a figure changes
    nothing, whatever its name and line numbers.
    """
    day = F.to_date("landed_at")
    newest = mapped.agg(F.max(day)).scalar()
    earlier = mapped.where(F.coalesce(day < newest, F.lit(True)))
    paths = []
    for label, lines in (("facts-before", earlier), ("facts-after", mapped)):
        paths.append(new_run_dir(spark, label))
        facts = customs.restate(lines, "period_year", "period_month").drop("source_file", "line_no")
        store_version(spark, facts, paths[-1], PERIOD_BRANCH)
    return changed_rows(spark, *paths, PERIOD_BRANCH).select("fact", "period_date", "trade_type", *REVISED, "quantity", "value_thb", "copies")


def customs_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customs facts added (positive ``copies``) or removed by the newest delivery."""
    return delivery_changes(spark, customs.load_mapped_lines(spark, folder))


def growth_drivers(facts: DataFrame) -> DataFrame:
    """Change of export value against a year earlier by volume, dollar price and exchange rate.

    A code with quantity and both values in both months is split into the three effects; for
    any other code, new and ended ones among them, the whole change is ``other_effect``.
    """
    monthly = stage(facts.sparkSession, facts.groupBy("export_date", "hs_11_code").agg(F.sum("quantity").alias("q"), F.sum("value_usd").alias("u"), F.sum("value_thb").alias("b")), "monthly_codes")
    months = monthly.select("export_date").distinct()
    a_year_on = F.add_months("export_date", 12).alias("export_date")
    compared = with_known_size(months.join(months.select(a_year_on), "export_date", "left_semi"))
    earlier = monthly.select(a_year_on, "hs_11_code", *[F.col(c).alias(f"{c}0") for c in "qub"])
    both = monthly.join(earlier, ["export_date", "hs_11_code"], "full_outer").join(compared, "export_date", "left_semi")
    zero = F.lit(0).cast("decimal(38,4)")
    both = both.select("export_date", F.left("hs_11_code", F.lit(2)).alias("chapter"), *[F.coalesce(F.col(c).cast("decimal(38,4)"), zero).alias(c) for c in ("q", "u", "b", "q0", "u0", "b0")])
    q, u, b, q0, u0, b0 = (F.col(c).cast("double") for c in ("q", "u", "b", "q0", "u0", "b0"))
    split = F.least("q", "u", "b", "q0", "u0", "b0") > 0
    effects = {"volume_effect": b0 * q / q0 - b0, "price_effect": b0 * u / u0 - b0 * q / q0, "currency_effect": b - b0 * u / u0}
    sums = [F.coalesce(F.sum(F.when(split, effect)), F.lit(0.0)).alias(name) for name, effect in effects.items()]
    other = F.coalesce(F.sum(F.when(~split, F.col("b") - F.col("b0"))).cast("double"), F.lit(0.0)).alias("other_effect")
    return both.groupBy("export_date", "chapter").agg(F.sum("b").cast("decimal(38,4)").alias("value_thb"), F.sum("b0").cast("decimal(38,4)").alias("previous_value_thb"), *sums, other)


def export_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What drove each month's change in export value, per tariff chapter."""
    return growth_drivers(exports.export_warehouse_refresh(spark, folder))


def inflation(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly price ratios per month for groups, categories and all products.

    Each product is compared with itself a year earlier and weighs the same (geometric mean).
    """
    monthly = fact.where("price_avg > 0").groupBy(F.trunc("price_date", "month").alias("month_start"), "product_id").agg(F.avg(F.col("price_avg").cast("double")).alias("price"))
    monthly = stage(fact.sparkSession, monthly, "monthly_prices")
    earlier = monthly.select(F.add_months("month_start", 12).alias("month_start"), "product_id", F.col("price").alias("earlier"))
    names = [F.coalesce(c, F.lit("Other")).alias(c) for c in ("category_name", "group_name")]
    ratios = monthly.join(earlier, ["month_start", "product_id"]).join(products.select("product_id", "category_name", "group_name"), "product_id", "left").select("month_start", *names, F.ln(F.col("price") / F.col("earlier")).alias("change"))
    keys = ["month_start", "category_name", "group_name"]
    sets = [[F.col(c) for c in keys[:n]] for n in (3, 2, 1)]
    return ratios.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias("products"), F.exp(F.avg("change")).alias("price_ratio"))


def price_inflation_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much dearer commodities became within a year."""
    return inflation(prices.price_monthly_sync(spark, folder), prices.load_product_dimension(spark, folder))
