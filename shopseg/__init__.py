"""shopseg: segment shops by their monthly sales behaviour on Apache Spark.

The library turns a monthly sales history into one behaviour profile per shop
(seasonality, variability, entropy, growth), scales the profiles robustly,
learns a compact representation with an autoencoder trained by parameter
averaging, finds density-based clusters with a distributed HDBSCAN, scores
shops against saved models and reports cluster profiles.

Every step is a DataFrame operator; models are saved as Parquet tables.
"""

__version__ = "0.1.0"
