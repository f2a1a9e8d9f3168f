"""ticklake: a Spark-native stock-quote warehouse.

It turns intraday snapshot files of four quote feeds into a company
dimension, a tick table and daily open-high-low-close-volume bars, audits
the raw quotes, and answers the dashboard queries (candles with Bollinger
bands, volume and price history, symbol search, ad-hoc SQL) as DataFrame
plans that Spark distributes.

Every operator is a plain ``DataFrame -> DataFrame`` function, so they
compose with ``DataFrame.transform``; ``ticklake.jobs`` wires them to the
input tables of a folder.
"""

__version__ = "0.1.0"
