"""tessera: commerce warehouse and music-stem replacement analytics as Spark DataFrame jobs.

Two data flows share this package:

* the commerce warehouse turns raw customers, products, orders and order lines into a
  star schema (order fact, customer and product dimensions), reports, change histories
  and data-quality audits;
* the stem-replacement flow finds similar tracks of a music catalogue by audio-vector
  cosine within the same key and tempo, pairs up interchangeable instrument stems, and
  scores and ranks those candidates into analytics marts.

Every job is a function from DataFrames to a DataFrame; only ``tessera.sources`` touches
storage. ``tessera.jobs`` wires the functions to tables stored as Parquet files.
"""

__version__ = "0.1.0"
