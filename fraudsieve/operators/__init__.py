"""DataFrame operators. They take DataFrames as arguments and don't depend on input paths."""
