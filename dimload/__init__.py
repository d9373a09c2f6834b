"""dimload: load a dimensional warehouse with Spark DataFrames.

Layers: staging (files landed as text), operational store (typed, checked, enriched, with a reject log),
warehouse (slowly changing dimensions and facts), plus mapping-driven bronze/silver/gold tables with
data-quality metrics. Every operator is a function from DataFrames to DataFrames; loads that publish a
table write it to shared storage and point a catalog table at it.
"""

__version__ = "0.1.0"
