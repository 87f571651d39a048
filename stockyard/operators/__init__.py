"""Generic DataFrame operators. They take column names and compose with ``DataFrame.transform``."""
