"""Gridlume: carbon intensity and carbon-free share of electricity grids, analysed on Spark."""

__version__ = "0.2.0"
