"""arenaloom: a Spark-native loader and report suite for esports records.

Raw records of teams, players, tournaments, squads and match series (as landed
from a wiki data service) are cleaned, matched to each other by name and date,
merged into warehouse tables and reported on.  Every step is a DataFrame
transformation built from Spark's own functions, so Catalyst can push filters
and column pruning down to the Parquet scans and plan the shuffles.
"""

__version__ = "0.1.0"
