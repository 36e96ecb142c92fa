"""larder: perishable-stock inventory analytics on Apache Spark.

The package ingests inventory exports (Parquet tables or CSV text), profiles
their quality, cleans them (null policy, mode and nearest-neighbour
imputation, de-duplication, date parsing, header normalisation), validates
them against the inventory table contract, publishes them as a table, and
answers supply-chain questions about expiry risk, supplier backorders and
rankings, orders placed after expiry, warehouse health, stock lifetime and
receiving seasonality.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can prune, push down and
partially aggregate the work.
"""

__version__ = "0.1.0"
