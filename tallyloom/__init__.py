"""tallyloom: word counts with stop lists and key=value loads into keyed
stores, written as Spark DataFrame jobs that scale with the data."""

__version__ = "0.1.0"
