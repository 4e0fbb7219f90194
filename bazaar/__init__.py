"""bazaar: retail analytics, feature engineering and forecasting on Spark DataFrames.

The library turns a shop's raw exports (orders, order lines, products, customers,
promotions, payments, shipments, returns, reviews, stock and web traffic) into
audits, a line-level master table, business analyses, machine-learning feature
tables and daily revenue forecasts. Every operator is a function from DataFrames
to a DataFrame so Catalyst plans the whole job; ``bazaar.plans`` wires operators
to tables read from a folder.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
