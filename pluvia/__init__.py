"""pluvia: relate a restaurant chain's sales to nearby rain, as Spark jobs.

Layers: sources → Bronze snapshots → Silver (clean places and readings,
nearest sensor per store, daily rain, sales with rain) → Gold (star
schema, sales forest, predictions) → report measures.
"""

__version__ = "0.1.0"
