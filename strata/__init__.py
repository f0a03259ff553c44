"""strata: Spark jobs for block-puzzle telemetry, board analytics and an ad exchange.

Raw client logs become move, round and game tables; logged 8x8 boards are scored
for complexity, solvability and risk as distributed jobs; exchange logs become an
hourly funnel and a creative-safety report.  Every job is a DataFrame plan that
Catalyst optimises; see README.md for the layout.
"""

__all__ = ["config"]
