"""walletshare: card-spend analytics on Spark.

Raw customer and card-transaction feeds are landed with provenance, cleaned
into an accepted fact table plus a quarantine, rolled up into a customer x
month x category spend mart with exact decimal shares, validated, exported,
loaded once into a typed serving table, and queried for each customer's
dominant category, category switchers and spend-versus-visit disagreement.

Every step is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans the whole chain and the work scales with the
cluster.
"""

__version__ = "0.1.0"
