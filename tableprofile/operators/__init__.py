"""Building blocks over DataFrames, all made of Spark's own functions."""
