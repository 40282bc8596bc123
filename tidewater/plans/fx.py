"""Exchange-rate warehouse: the daily rate fact (three rate measures per date and currency)
and the currency dimension, loaded from the long history and the monthly wide files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_dmy, parse_mdy
from tidewater.functions.numbers import exact_mean, parse_decimal, to_scale
from tidewater.functions.text import blank_to_null, strip
from tidewater.operators.merge import upsert_overwrite
from tidewater.operators.pick import first_per_key, with_arrival_ordinal
from tidewater.sources.tables import read_table

RATES = ["buying_sight_bill", "buying_transfer", "selling"]
FX_KEY = ["rate_date", "currency_code"]
RATE = "decimal(12,4)"

# Thai rate-type labels of the history file and the measure each feeds
# (sight bill; three spellings of transfer; selling). The mid rate is not loaded.
TYPE_LABELS = {
    "ซื้อตั๋วเงิน": "buying_sight_bill",
    "ซื้อเงินโอน": "buying_transfer",
    "ซื้อเงินโอน 1/": "buying_transfer",
    "ซื้อ": "buying_transfer",
    "ขาย": "selling",
}


def history_fact(history: DataFrame) -> DataFrame:
    """One row per (date, currency): per measure the first non-NULL value in file order."""
    label = strip("type_label")
    measure = F.coalesce(*[F.when(label == k, F.lit(v)) for k, v in TYPE_LABELS.items()])
    rows = with_arrival_ordinal(history).select(
        F.upper(blank_to_null("currency_id")).alias("currency_code"),
        parse_mdy("rate_date").alias("rate_date"),
        measure.alias("measure"),
        to_scale(parse_decimal("rate_value", commas=False), 12, 4).alias("value"),
        "ord",
    ).filter(F.col("currency_code").isNotNull() & F.col("rate_date").isNotNull() & F.col("measure").isNotNull() & F.col("value").isNotNull())
    # Fixed-value pivot in one aggregate: the ordering key is NULL outside the measure, and
    # min_by skips rows whose ordering key is NULL.
    wide = rows.groupBy(*FX_KEY).agg(*[F.min_by("value", F.when(F.col("measure") == m, F.col("ord"))).alias(m) for m in RATES])
    return wide.select(*FX_KEY, *[F.col(m).cast(RATE).alias(m) for m in RATES])


def load_history_fact(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["source_file", "line_no", "currency_id", "type_label", "rate_value", "rate_date"]
    return history_fact(read_table(spark, folder, "fx_history_long", cols))


def fx_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rate fact from the long exchange-rate history."""
    return load_history_fact(spark, folder)


def currency_dimension(history: DataFrame) -> DataFrame:
    """Currency members from the labels: country, currency name and unit multiplier.

    'X : Y (100 Y) (ABC)' gives country X, name Y and multiplier 100.
    """
    ordered = history.select("currency_id", "currency_label", F.struct("source_file", "line_no").alias("ord"))
    first = ordered.groupBy("currency_id").agg(F.min_by(F.struct("currency_label", "ord"), "ord").alias("w"))
    first = first.select(strip("currency_id").alias("currency_code"), strip("w.currency_label").alias("label"), F.col("w.ord").alias("ord"))
    first = first.filter((F.coalesce(F.col("currency_code"), F.lit("")) != "") & (F.coalesce(F.col("label"), F.lit("")) != ""))
    first = first_per_key(first, ["currency_code"], ["ord"], ["label"])
    has_sep = F.instr("label", " : ") > 0
    country = F.when(has_sep, F.substring_index("label", " : ", 1)).otherwise(F.col("label"))
    rest = F.when(has_sep, F.expr("substr(label, instr(label, ' : ') + 3)")).otherwise(F.col("label"))
    n = F.regexp_replace(F.regexp_extract(rest, r"\(([0-9][0-9,]*)\s+[^)]*\)", 1), ",", "").try_cast("int")
    name = F.regexp_replace(rest, r"\s*\([A-Z]{3}\)\s*$", "")
    name = strip(F.regexp_replace(name, r"\s*\([0-9][0-9,]*\s+[^)]*\)", ""))
    return first.select(
        "currency_code",
        strip(country).alias("country_name"),
        name.alias("currency_name"),
        F.when(n > 1, n).otherwise(F.lit(1)).cast("int").alias("unit_multiplier"),
    )


def load_currency_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return currency_dimension(read_table(spark, folder, "fx_history_long", ["source_file", "line_no", "currency_id", "currency_label"]))


def dim_currency_build(spark: SparkSession, folder: str) -> DataFrame:
    """The currency dimension built from the history labels."""
    return load_currency_dimension(spark, folder)


def monthly_rows(monthly: DataFrame) -> DataFrame:
    """Conformed monthly wide rows: upper-cased code, day/month/year date, decimal rates."""
    return monthly.select(
        "source_file",
        "line_no",
        F.upper(strip("currency_code")).alias("currency_code"),
        parse_dmy("rate_date").alias("rate_date"),
        *[to_scale(parse_decimal(m, commas=False), 12, 4).alias(m) for m in RATES],
    ).filter(F.col("rate_date").isNotNull())


def apply_monthly(fact: DataFrame, monthly: DataFrame, currencies: DataFrame) -> DataFrame:
    """Upsert monthly rows of known currencies; the last row per key replaces all three rates."""
    rows = monthly_rows(monthly).join(currencies.select("currency_code"), "currency_code", "left_semi")
    return upsert_overwrite(fact, rows, FX_KEY, RATES, ["source_file", "line_no"])


def load_monthly_fact(spark: SparkSession, folder: str) -> DataFrame:
    return apply_monthly(
        load_history_fact(spark, folder), read_table(spark, folder, "fx_monthly_wide"), load_currency_dimension(spark, folder)
    )


def fx_monthly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rate fact after applying every monthly file over the history."""
    return load_monthly_fact(spark, folder)


def unknown_currencies(monthly: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per monthly file, codes that are not dimension members and how many rows they drop."""
    code = F.coalesce(F.upper(strip("currency_code")), F.lit(""))
    rows = monthly.select("source_file", code.alias("currency_code"))
    unknown = rows.join(currencies.select("currency_code"), "currency_code", "left_anti")
    return unknown.groupBy("source_file", "currency_code").agg(F.count(F.lit(1)).alias("rows"))


def fx_unknown_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown currency codes per monthly rate file."""
    return unknown_currencies(read_table(spark, folder, "fx_monthly_wide"), load_currency_dimension(spark, folder))


def mid_rates(fact: DataFrame) -> DataFrame:
    """(transfer + selling) / 2, half-even to 4 places; NULL if either side is NULL."""
    mid = F.bround((F.col("buying_transfer") + F.col("selling")) / 2, 4).cast(RATE)
    return fact.select(*FX_KEY, mid.alias("mid_rate"))


def fx_mid_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mid rate per currency from the history fact."""
    return mid_rates(load_history_fact(spark, folder))


def latest_rates(fact: DataFrame, dim: DataFrame, codes: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` newest rate rows (date descending, then code) for the listed currencies."""
    joined = fact.join(dim.select("currency_code", "currency_name"), "currency_code", "inner")
    if codes is not None:
        joined = joined.filter(F.col("currency_code").isin(list(codes)))
    return (
        joined.select("rate_date", "currency_code", "currency_name", "buying_transfer", "selling")
        .orderBy(F.col("rate_date").desc(), F.col("currency_code").asc())
        .limit(k)
    )


def latest_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest rate rows across all currencies of the dimension."""
    return latest_rates(load_history_fact(spark, folder), load_currency_dimension(spark, folder))


def spot_stats(fact: DataFrame, dim: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Per listed member currency: fact rows, date span and mean transfer and selling rates."""
    members = dim.select("currency_code")
    if codes is not None:
        members = members.filter(F.col("currency_code").isin(list(codes)))
    joined = members.join(fact, "currency_code", "left")
    return joined.groupBy("currency_code").agg(
        F.count("rate_date").alias("row_count"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        exact_mean("buying_transfer").alias("avg_transfer"),
        exact_mean("selling").alias("avg_selling"),
    )


def currency_spot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Spot statistics for every member currency."""
    return spot_stats(load_history_fact(spark, folder), load_currency_dimension(spark, folder))


def monthly_currency_rate(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (month, currency): mean mid rate of the month divided by the unit multiplier."""
    mids = mid_rates(fact).join(dim.select("currency_code", "unit_multiplier"), "currency_code", "inner")
    monthly = mids.groupBy(F.trunc("rate_date", "month").alias("export_date"), "currency_code", "unit_multiplier").agg(
        exact_mean("mid_rate").alias("mean_mid")
    )
    return monthly.select("export_date", "currency_code", (F.col("mean_mid") / F.col("unit_multiplier").cast("double")).alias("monthly_rate"))
