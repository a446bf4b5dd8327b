"""Bronze, silver and golden tables for shop sales and grocery baskets, built on PySpark."""

from cartstrata.sources.delimited import RawFolder
from cartstrata.sources.lake import Extract, Lake, Layers

__all__ = ["Extract", "Lake", "Layers", "RawFolder"]
