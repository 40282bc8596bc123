"""Monthly food-export warehouse: facts from the long history feed and from service answers,
plus the reports the loaders print.

Fact grain: (export_date, country_code, hs_11_code), export_date the first of a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.codes import zero_fill
from tidewater.functions.dates import month_start, parse_iso_prefix
from tidewater.functions.numbers import parse_decimal, to_scale
from tidewater.functions.text import blank_to_null, strip
from tidewater.operators.joins import with_known_size
from tidewater.operators.merge import purge_rows, upsert_overwrite
from tidewater.operators.pick import last_per_key
from tidewater.sources.payloads import body_kind, measure_or_zero, trade_json_rows as parse_trade_json
from tidewater.sources.tables import read_table

MEASURES = ["quantity", "value_usd", "value_thb"]
FACT_KEY = ["export_date", "country_code", "hs_11_code"]
DEFAULT_CUTOFF = "2018-01-01"
MONEY = "decimal(24,4)"

# Measure labels of the long feed, lower-cased, and the fact column each feeds.
TYPE_TO_MEASURE = {"quantity": "quantity", "value_usd": "value_usd", "value_baht": "value_thb"}


# ---------------------------------------------------------------- history feed


def history_lines(trade_long: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Conformed lines of the long export history that become facts.

    Left out are lines with a bad country or date, from before ``cutoff``, of an unknown type
    or with a value that is no number above zero.
    """
    kind = F.lower(strip("type"))
    measure = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in TYPE_TO_MEASURE.items()])
    return trade_long.select(
        F.upper(blank_to_null("country_code")).alias("country_code"),
        zero_fill("hs_11_digit", 11).alias("hs_11_code"),
        parse_iso_prefix("date").alias("export_date"),
        measure.alias("measure"),
        parse_decimal("value", commas=True).alias("value"),
    ).filter(
        F.col("country_code").isNotNull()
        & F.col("export_date").isNotNull()
        & (F.col("export_date") >= F.lit(cutoff).cast("date"))
        & F.col("measure").isNotNull()
        & (F.col("value") > 0)
    )


def history_facts(trade_long: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Pivot the long export history (one line per measure) into monthly facts.

    Lines are filtered *before* the pivot; repeated lines are summed. The pivot is a hash
    aggregate with a fixed value list, so a hot country is combined map-side.
    """
    rows = history_lines(trade_long, cutoff)
    # A fixed-value pivot as conditional sums: one aggregate, one shuffle (``pivot`` would
    # plan a second aggregate and exchange).
    pivoted = rows.groupBy(*FACT_KEY).agg(*[F.sum(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES])
    return pivoted.select(
        "export_date",
        F.year("export_date").alias("export_year"),
        F.month("export_date").alias("export_month"),
        "country_code",
        "hs_11_code",
        *[F.coalesce(to_scale(F.col(m), 24, 4), F.lit(0).cast(MONEY)).alias(m) for m in MEASURES],
    )


HISTORY_COLUMNS = ["country_code", "hs_11_digit", "type", "value", "date"]


def load_history_facts(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return history_facts(read_table(spark, folder, "trade_export_long", HISTORY_COLUMNS), cutoff)


def export_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly export facts from the long history feed (cut-off 2018-01-01)."""
    return load_history_facts(spark, folder)


# ---------------------------------------------------------------- reports over the fact


def yearly_summary(facts: DataFrame) -> DataFrame:
    """Per year: rows, distinct codes and countries, THB and USD totals in billions."""
    return facts.groupBy("export_year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hs_11_code").alias("distinct_codes"),
        F.count_distinct("country_code").alias("distinct_countries"),
        (F.sum("value_thb").cast("double") / 1e9).alias("value_thb_billion"),
        (F.sum("value_usd").cast("double") / 1e9).alias("value_usd_billion"),
    ).orderBy("export_year")


def yearly_export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The load's closing report: per export year, rows, codes, countries and totals."""
    return yearly_summary(load_history_facts(spark, folder))


def monthly_breakdown(facts: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per (year, month): exact rows and distinct codes and countries.

    With ``approximate`` the distinct counts come from HyperLogLog++ sketches
    (``rsd`` relative standard deviation), which merge map-side and never hold the sets.
    """
    if approximate:
        codes = F.approx_count_distinct("hs_11_code", rsd)
        countries = F.approx_count_distinct("country_code", rsd)
    else:
        codes = F.count_distinct("hs_11_code")
        countries = F.count_distinct("country_code")
    return facts.groupBy("export_year", "export_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        codes.cast("bigint").alias("distinct_codes"),
        countries.cast("bigint").alias("distinct_countries"),
    )


def monthly_export_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per export year and month: fact rows, distinct codes, distinct countries."""
    return monthly_breakdown(load_history_facts(spark, folder))


def approx_monthly_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly breakdown with sketch-based distinct counts for very large facts."""
    return monthly_breakdown(load_history_facts(spark, folder), approximate=True, rsd=0.01)


def period_verification(facts: DataFrame, year: int | Column | None = None, month: int | Column | None = None) -> DataFrame:
    """Exactly one row for one month: rows, distinct codes and countries, THB billions (2 places).

    Without a period the newest month in the fact is verified (found inside the plan).
    """
    if year is None or month is None:
        newest = facts.agg(F.max("export_date").alias("d"))
        scoped = facts.join(newest, facts.export_date == F.col("d"), "left_semi")
    else:
        scoped = facts.filter((F.col("export_year") == year) & (F.col("export_month") == month))
    total = F.sum("value_thb")
    return scoped.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hs_11_code").alias("distinct_codes"),
        F.count_distinct("country_code").alias("distinct_countries"),
        F.round(total / F.lit(1e9).cast("decimal(10,0)"), 2).cast("decimal(20,2)").alias("value_thb_billion"),
    )


def export_period_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the newest loaded month of the export fact."""
    return period_verification(load_history_facts(spark, folder))


def next_period(dates: DataFrame, date_col: str, empty_default: str = "2026-07-01") -> DataFrame:
    """The month after the newest date (``empty_default`` when there is none), first and last day."""
    newest = dates.agg(F.max(date_col).alias("d"))
    start = F.coalesce(F.add_months(F.trunc("d", "month"), 1), F.lit(empty_default).cast("date"))
    return newest.select(start.alias("period_start")).select(
        F.year("period_start").alias("year"),
        F.month("period_start").alias("month"),
        "period_start",
        F.last_day("period_start").alias("period_end"),
    )


def export_next_period(spark: SparkSession, folder: str) -> DataFrame:
    """The month the next export fetch should ask for."""
    return next_period(load_history_facts(spark, folder), "export_date")


def yoy_growth(facts: DataFrame) -> DataFrame:
    """Per country and year: value, previous year's value and growth."""
    yearly = facts.groupBy("country_code", "export_year").agg(F.sum("value_thb").cast("decimal(38,4)").alias("value_thb"))
    prev = yearly.select("country_code", (F.col("export_year") + 1).alias("export_year"), F.col("value_thb").alias("prev_value_thb"))
    out = yearly.join(prev, ["country_code", "export_year"], "left")
    growth = F.when(F.col("prev_value_thb").isNull() | (F.col("prev_value_thb") == 0), None).otherwise(
        F.col("value_thb").cast("double") / F.col("prev_value_thb").cast("double") - 1
    )
    return out.select("country_code", "export_year", "value_thb", "prev_value_thb", growth.alias("growth"))


def export_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of export value per country."""
    return yoy_growth(load_history_facts(spark, folder))


def top_countries(facts: DataFrame, k: int = 3) -> DataFrame:
    """Per (code, year) the ``k`` largest countries by value, ties by country code.

    The aggregate runs first, so the ranking window sees one row per (code, year,
    country): a hot country never makes one window partition large.
    """
    sums = facts.groupBy("hs_11_code", "export_year", "country_code").agg(F.sum("value_thb").cast("decimal(38,4)").alias("value_thb"))
    w = Window.partitionBy("hs_11_code", "export_year").orderBy(F.col("value_thb").desc(), F.col("country_code").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("hs_11_code", "export_year", "rank", "country_code", "value_thb")


def top_countries_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest destinations by export value per tariff code and year."""
    return top_countries(load_history_facts(spark, folder))


def group_view(facts: DataFrame, members: DataFrame, group_key: str | None = None) -> DataFrame:
    """Facts joined to active group members; a code in two groups appears twice."""
    active = members.filter(F.col("is_active").cast("int") == 1)
    if group_key is not None:
        active = active.filter(F.col("group_key") == group_key)
    active = active.select("hs_11_code", "group_key", "group_name")
    joined = facts.join(active, "hs_11_code", "inner")
    return joined.select(
        "group_key", "group_name", "export_date", "export_year", "export_month", "country_code", "hs_11_code", *MEASURES
    )


def purge_zero_facts(facts: DataFrame) -> DataFrame:
    """Drop facts whose three measures are all zero or all NULL; negative rows stay."""
    return purge_rows(facts, MEASURES)


# ---------------------------------------------------------------- service answers


def trade_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every export/import answer exploded into one row per returned country record."""
    return parse_trade_json(read_table(spark, folder, "landed_responses"))


API_VALUES = [
    "country_name_th", "country_name_en", "quantity", "acc_quantity", "value_usd", "acc_value_usd",
    "value_thb", "acc_value_thb", "unit_code",
]


def api_rows_with_position(responses: DataFrame) -> DataFrame:
    """Fact-shaped rows of the export service's list answers, before duplicates are resolved.

    Objects with a ``data`` list and blank bodies count as empty here, as in the backfill.
    """
    ok = responses.filter((F.col("feed") == "export_api") & (F.col("http_status") == 200) & (body_kind("body") == "list"))
    rows = parse_trade_json(ok)
    code = strip("country_code")
    rows = rows.filter(code.isNotNull() & (code != ""))
    return rows.select(
        "response_id",
        "position",
        month_start(F.col("request_year"), F.col("request_month")).alias("export_date"),
        F.substring(code, 1, 10).alias("country_code"),
        F.col("hs_code").alias("hs_11_code"),
        blank_to_null("country_name_th").alias("country_name_th"),
        blank_to_null("country_name_en").alias("country_name_en"),
        measure_or_zero("quantity").alias("quantity"),
        measure_or_zero("acc_quantity").alias("acc_quantity"),
        measure_or_zero("value_usd").alias("value_usd"),
        measure_or_zero("acc_value_usd").alias("acc_value_usd"),
        measure_or_zero("value_baht").alias("value_thb"),
        measure_or_zero("acc_value_baht").alias("acc_value_thb"),
        strip("unit_code").alias("unit_code"),
    )


def api_facts_with_position(responses: DataFrame) -> DataFrame:
    """``api_facts`` keeping the winning row's (response_id, position)."""
    return last_per_key(api_rows_with_position(responses), FACT_KEY, ["response_id", "position"], [*API_VALUES, "response_id", "position"])


def api_facts(responses: DataFrame) -> DataFrame:
    """Full fact rows (with year-to-date twins and zero rows); the last row per key wins."""
    return api_facts_with_position(responses).drop("response_id", "position")


def trade_api_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Export facts as the backfill sync maps them from list answers."""
    return api_facts(read_table(spark, folder, "landed_responses"))


def valid_answer(kind: Column) -> Column:
    """Monthly-load rule: status 200 with a list or an object body (an object without data is empty)."""
    return (F.col("http_status") == 200) & kind.isin("list", "object")


def answers_in_force(responses: DataFrame, feed: str, order: list[str]) -> DataFrame:
    """Per (year, month, code) request the valid answer that comes last in ``order``."""
    cand = responses.filter(F.col("feed") == feed).withColumn("kind", body_kind("body"))
    cand = cand.filter(valid_answer(F.col("kind")))
    return last_per_key(cand, ["request_year", "request_month", "hs_code"], order, ["response_id", "body"])


def nonzero_rows(answers: DataFrame, date_name: str = "export_date") -> DataFrame:
    """Country rows of chosen answers: upper-cased non-empty code, missing measures 0,
    kept when any measure is above 0; a later list position wins per country."""
    rows = parse_trade_json(answers.withColumn("feed", F.lit("export_api")))
    code = F.upper(strip("country_code"))
    shaped = rows.select(
        "position",
        month_start(F.col("request_year"), F.col("request_month")).alias(date_name),
        code.alias("country_code"),
        F.col("hs_code").alias("hs_11_code"),
        measure_or_zero("quantity").alias("quantity"),
        measure_or_zero("value_usd").alias("value_usd"),
        measure_or_zero("value_baht").alias("value_thb"),
    ).filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    shaped = shaped.filter((F.col("quantity") > 0) | (F.col("value_usd") > 0) | (F.col("value_thb") > 0))
    return last_per_key(shaped, [date_name, "country_code", "hs_11_code"], ["position"], MEASURES)


def monthly_ingest_rows(responses: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Rows the monthly export load upserts, for one month or (by default) every month."""
    scoped = responses
    if year is not None and month is not None:
        scoped = responses.filter((F.col("request_year") == year) & (F.col("request_month") == month))
    answers = answers_in_force(scoped, "export_api", ["attempt", "received_at", "response_id"])
    return nonzero_rows(answers)


def export_monthly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Nonzero country rows of the answers in force, for every requested month."""
    return monthly_ingest_rows(read_table(spark, folder, "landed_responses"))


def refresh(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """The export fact with the answers of every month laid over it.

    A returned row replaces all three measures of its key, zeros included; facts without
    one stay. Requests without a code or a real month are left out.
    """
    incoming = monthly_ingest_rows(responses).filter(F.col("export_date").isNotNull() & F.col("hs_11_code").isNotNull())
    merged = upsert_overwrite(facts.select(*FACT_KEY, *MEASURES), incoming, FACT_KEY, MEASURES, MEASURES)
    return merged.select("export_date", F.year("export_date").alias("export_year"), F.month("export_date").alias("export_month"), "country_code", "hs_11_code", *MEASURES)


def export_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The export fact brought up to date: the history, then every landed monthly answer."""
    return refresh(load_history_facts(spark, folder), read_table(spark, folder, "landed_responses"))


def request_outcomes(responses: DataFrame, feed: str = "export_api") -> DataFrame:
    """Per request: the first attempt with a valid answer, and how many attempts were made."""
    r = responses.filter(F.col("feed") == feed).withColumn("kind", body_kind("body"))
    return r.groupBy("request_year", "request_month", "hs_code").agg(
        F.min(F.when(valid_answer(F.col("kind")), F.col("attempt"))).alias("first_valid_attempt"),
        F.max("attempt").alias("max_attempt"),
    )


def retry_passes(responses: DataFrame, max_passes: int = 3) -> DataFrame:
    """Per export request: the pass that first obtained a valid answer, and passes run."""
    o = request_outcomes(responses)
    resolved = F.when(F.col("first_valid_attempt") <= max_passes, F.col("first_valid_attempt"))
    tried = F.least(F.col("max_attempt"), F.lit(max_passes))
    return o.select(
        F.col("request_year").cast("int").alias("year"),
        F.col("request_month").cast("int").alias("month"),
        "hs_code",
        resolved.cast("int").alias("resolved_pass"),
        F.coalesce(resolved, tried).cast("int").alias("passes_run"),
    )


def export_retry_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Pass at which each export request was first answered validly (three passes)."""
    return retry_passes(read_table(spark, folder, "landed_responses"))


def scorecard(responses: DataFrame) -> DataFrame:
    """Per requested month: targets, first-pass success, recovered, unresolved, traded codes."""
    outcomes = request_outcomes(responses)
    traded = (
        monthly_ingest_rows(responses)
        .select(F.year("export_date").alias("request_year"), F.month("export_date").alias("request_month"), F.col("hs_11_code").alias("hs_code"))
        .distinct()
        .withColumn("has_trade", F.lit(1))
    )
    joined = outcomes.join(traded, ["request_year", "request_month", "hs_code"], "left")
    agg = joined.groupBy("request_year", "request_month").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("first_valid_attempt") == 1).alias("pass1_ok"),
        F.count_if(F.col("first_valid_attempt") > 1).alias("recovered"),
        F.count_if(F.col("has_trade") == 1).alias("traded"),
    )
    unresolved = F.col("targets") - F.col("pass1_ok") - F.col("recovered")
    return agg.select(
        F.col("request_year").cast("int").alias("year"),
        F.col("request_month").cast("int").alias("month"),
        "targets",
        "pass1_ok",
        "recovered",
        unresolved.alias("unresolved"),
        "traded",
        (F.col("targets") - F.col("traded") - unresolved).alias("zero_trade"),
        (F.col("pass1_ok").cast("double") / F.col("targets").cast("double")).alias("success_rate"),
        F.when(unresolved > 0, F.lit("PARTIAL")).otherwise(F.lit("SUCCESS")).alias("status"),
    )


def ingestion_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of export requests: the monthly load's scorecard."""
    return scorecard(read_table(spark, folder, "landed_responses"))


def done_keys(responses: DataFrame) -> DataFrame:
    """Requests answered validly for the backfill: status 200 and a list or blank body."""
    r = responses.filter((F.col("feed") == "export_api") & (F.col("http_status") == 200))
    r = r.filter(body_kind("body").isin("list", "blank"))
    return r.select(
        F.col("request_year").cast("int").alias("year"),
        F.col("request_month").cast("int").alias("month"),
        F.col("hs_code").alias("hs_11_code"),
    ).distinct()


def failure_retry_set(spark: SparkSession, folder: str) -> DataFrame:
    """Failed export requests not yet resolved, with their latest error and failure count."""
    failures = read_table(spark, folder, "fetch_failures").filter(F.col("feed") == "export_api")
    done = done_keys(read_table(spark, folder, "landed_responses")).withColumnRenamed("hs_11_code", "hs_code")
    grouped = failures.groupBy("year", "month", "hs_code").agg(
        F.max_by("error_msg", F.struct("failed_at", "error_msg")).alias("last_error"),
        F.count(F.lit(1)).alias("failures"),
    )
    open_keys = grouped.join(done, (grouped.year.eqNullSafe(done.year)) & (grouped.month.eqNullSafe(done.month)) & (grouped.hs_code.eqNullSafe(done.hs_code)), "left_anti")
    return open_keys.select(F.col("year").cast("int"), F.col("month").cast("int"), "hs_code", "last_error", "failures")


def ytd_reconcile(api: DataFrame) -> DataFrame:
    """Source year-to-date values against running monthly totals per country, code and year."""
    w = (
        Window.partitionBy("country_code", "hs_11_code", F.year("export_date"))
        .orderBy("export_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    computed = F.sum("value_thb").over(w).cast("decimal(38,4)")
    out = api.select("export_date", "country_code", "hs_11_code", "acc_value_thb", computed.alias("computed_acc_value_thb"))
    return out.withColumn("diff", (F.col("acc_value_thb") - F.col("computed_acc_value_thb")).cast("decimal(38,4)"))


def export_ytd_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the services' year-to-date values with running totals of monthly values."""
    return ytd_reconcile(api_facts(read_table(spark, folder, "landed_responses")))


def purge_zero_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """History facts with backfill rows laid over them, minus all-zero and all-NULL rows."""
    history = load_history_facts(spark, folder).select(*FACT_KEY, *MEASURES)
    api = api_facts(read_table(spark, folder, "landed_responses")).select(*FACT_KEY, *MEASURES)
    combined = history.join(api.select(*FACT_KEY), FACT_KEY, "left_anti").unionByName(api)
    return purge_zero_facts(combined)


def pending_work(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Candidate (year, month, code) requests minus those already answered validly."""
    return candidates.join(done_keys(responses), ["year", "month", "hs_11_code"], "left_anti")


def month_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from ``first`` to ``last`` (inclusive), generated by Spark."""
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(months).alias("m")).select(
        F.year("m").alias("year"), F.month("m").alias("month")
    )


def value_in_currency(facts: DataFrame, monthly_rates: DataFrame, currency: Column) -> DataFrame:
    """Monthly value per country in baht and converted at that month's rate of ``currency``.

    ``monthly_rates`` has (export_date, currency_code, monthly_rate) in baht per unit.
    """
    sums = facts.groupBy("export_date", "country_code").agg(F.sum("value_thb").cast("decimal(38,4)").alias("value_thb"))
    rate = monthly_rates.filter(F.col("currency_code") == currency).select("export_date", "monthly_rate")
    out = sums.join(rate, "export_date", "left")
    return out.select("export_date", "country_code", "value_thb", (F.col("value_thb").cast("double") / F.col("monthly_rate")).alias("value_in_currency"))


def export_value_in_currency(spark: SparkSession, folder: str, currency: str | None = None) -> DataFrame:
    """Monthly export value per country converted into a currency (default: the currency
    with the most daily rates, chosen inside the plan)."""
    from tidewater.plans import fx

    fact = fx.load_history_fact(spark, folder)
    dim = fx.load_currency_dimension(spark, folder)
    if currency is None:
        busiest = fact.groupBy("currency_code").agg(F.count(F.lit(1)).alias("n"))
        chosen = busiest.agg(F.max_by("currency_code", F.struct("n", F.col("currency_code")))).scalar()
    else:
        chosen = F.lit(currency)
    return value_in_currency(load_history_facts(spark, folder), fx.monthly_currency_rate(fact, dim), chosen)


def export_pending_work(spark: SparkSession, folder: str, first: dt.date = dt.date(2018, 1, 1), last: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """(month, code) requests still to do between ``first`` and ``last``."""
    from tidewater.plans import tariffs

    dim = tariffs.load_hs11_dimension(spark, folder)
    years = list(range(first.year, last.year + 1))
    valid = tariffs.valid_for_years(dim, years)
    candidates = month_grid(spark, first, last).join(valid, "year", "inner")
    return pending_work(candidates, read_table(spark, folder, "landed_responses")).select("year", "month", "hs_11_code")


def chapter_extract(facts: DataFrame, countries: DataFrame, codes: DataFrame, chapters: list[str]) -> DataFrame:
    """Facts of the chosen chapters with any measure above 0, enriched with country and
    tariff attributes; facts without both members are left out. Ordered for the extract."""
    chaps = [c.strip().zfill(2) for c in chapters]
    kept = facts.filter((F.col("quantity") > 0) | (F.col("value_usd") > 0) | (F.col("value_thb") > 0))
    c = countries.select("country_code", "country_name", "country_name_th", "country_name_en", "iso_region", "iso_sub_region")
    h = codes.filter(F.col("hs_2_code").isin(chaps)).select(
        "hs_11_code", "hs_11_description_en", "hs_8_code", "hs_4_code", "hs_2_code", "unit_code"
    )
    out = kept.join(c, "country_code", "inner").join(h, "hs_11_code", "inner")
    return out.select(
        "export_date", "country_code", "country_name", "country_name_th", "country_name_en", "iso_region", "iso_sub_region",
        "hs_11_code", "hs_11_description_en", "hs_8_code", "hs_4_code", "hs_2_code", "unit_code", *MEASURES,
    ).orderBy("export_date", "country_code", "hs_11_code")


def chapter_export_extract(spark: SparkSession, folder: str, chapters: list[str] | None = None) -> DataFrame:
    """Enriched export extract for chapters 07, 08 and 20 (by default)."""
    from tidewater.plans import countries, tariffs
    from tidewater.plans.config import EXTRACT_CHAPTERS

    return chapter_extract(
        load_history_facts(spark, folder),
        countries.load_export_country_dimension(spark, folder),
        tariffs.load_hs11_dimension(spark, folder),
        chapters or EXTRACT_CHAPTERS,
    )


def import_extract(responses: DataFrame, codes: DataFrame, countries: DataFrame, chapters: list[str]) -> DataFrame:
    """Denormalised monthly imports of the chosen chapters; unknown countries keep '' attributes."""
    answers = answers_in_force(responses, "import_api", ["attempt", "received_at", "response_id"])
    rows = nonzero_rows(answers, "import_date")
    h = codes.filter(F.col("hs_2_code").isin(chapters)).select("hs_11_code", "hs_11_description_en", "hs_2_code")
    c = countries.select("country_code", F.col("country_name").alias("_name"), F.col("iso_region").alias("_region"), F.lit(True).alias("_known"))
    out = rows.join(h, "hs_11_code", "inner").join(c, "country_code", "left")

    def attr(col: str) -> Column:
        return F.when(F.col("_known"), F.col(col)).otherwise(F.lit(""))

    return out.select(
        "import_date", "country_code", attr("_name").alias("country_name"), attr("_region").alias("iso_region"),
        "hs_11_code", "hs_11_description_en", "hs_2_code", *MEASURES,
    )


def import_monthly_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly import extract for chapters 07, 08 and 20."""
    from tidewater.plans import countries, tariffs
    from tidewater.plans.config import EXTRACT_CHAPTERS

    return import_extract(
        read_table(spark, folder, "landed_responses"),
        tariffs.load_hs11_dimension(spark, folder),
        countries.load_country_dimension(spark, folder),
        EXTRACT_CHAPTERS,
    )


BACKFILL_COLUMNS = ["quantity", "value_usd", "value_thb", "acc_quantity", "acc_value_usd", "acc_value_thb", "unit_code"]


def backfill(history: DataFrame, api: DataFrame) -> DataFrame:
    """History facts with the backfill's answers upserted: answered keys take the
    service's measures, year-to-date twins and unit; history-only keys keep 0 twins."""
    base = history.select(
        *FACT_KEY, *MEASURES,
        *[F.lit(0).cast(MONEY).alias(c) for c in ("acc_quantity", "acc_value_usd", "acc_value_thb")],
        F.lit(None).cast("string").alias("unit_code"),
    )
    incoming = api.select(*FACT_KEY, *BACKFILL_COLUMNS, F.lit(0).alias("_o"))
    return upsert_overwrite(base, incoming, FACT_KEY, BACKFILL_COLUMNS, ["_o"])


def export_backfill_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The export fact after the backfill sync: answers for codes that could be asked for in
    their year are laid, with their full service rows, over the history facts. Requests
    still without a valid answer are the failure ledger's retry set (``failure_retry_set``)."""
    from tidewater.plans import tariffs

    applicable = with_known_size(tariffs.hs_codes_valid_for_year(spark, folder))
    answers = api_facts(read_table(spark, folder, "landed_responses")).withColumn("year", F.year("export_date"))
    return backfill(load_history_facts(spark, folder), answers.join(applicable, ["year", "hs_11_code"], "left_semi"))
