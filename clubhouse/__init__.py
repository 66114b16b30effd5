"""clubhouse: membership and attendance analytics for gyms, built on Spark.

Every operator is a function from DataFrames to a DataFrame. Operators never
read the wall clock: the reporting date ``as_of`` and instant ``now`` are
parameters, so the same inputs always give the same answer.
"""

from clubhouse.tables import Tables

__all__ = ["Tables"]
