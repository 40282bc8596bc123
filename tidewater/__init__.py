"""tidewater: Spark jobs for a trade, commodity-price and exchange-rate warehouse.

Raw feeds (long and wide rate files, daily price bands, export histories, customs
CSV lines, landed API answers) are conformed with built-in column expressions,
folded into star-schema dimensions and facts, loaded idempotently and reported on.
Every job is a DataFrame -> DataFrame function so that Catalyst plans it whole.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
