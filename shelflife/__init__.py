"""Marketplace panel analytics on Spark: seller assortment, market entry and listing exits."""

__version__ = "0.1.0"
