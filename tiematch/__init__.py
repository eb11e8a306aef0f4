"""tiematch: one-to-one stable matching with incomplete lists and ties, on Spark.

Read preference lists (text lines, benchmark instance files, nested lists or
scored rows), match them with Gale-Shapley or with Kiraly's 2/3-approximation
for larger stable matchings, and audit any matching for invalid assignments and
blocking pairs. Everything is a DataFrame-to-DataFrame function built from
Spark SQL expressions, so it runs the same on a laptop and on a cluster.
"""

from tiematch.operators.solvers import MatchResult, gale_shapley, kiraly, resume, solve

__all__ = ["MatchResult", "gale_shapley", "kiraly", "resume", "solve"]
