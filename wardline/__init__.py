"""Hospital encounter analytics on Spark: cleaning, warehousing, reporting and admission prediction."""

__version__ = "0.1.0"
