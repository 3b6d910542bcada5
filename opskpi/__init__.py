"""Operations KPI engine on Spark.

Composable DataFrame operators over workflow task tables and a staff roster:
stage totals, backlog, throughput by day, week and month, peak periods, top
contributors, blocking reasons, headcount and attrition, and the four team
scorecards built from them. Every operator is lazy: it returns a DataFrame and
leaves the action (collect, write) to the caller.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
