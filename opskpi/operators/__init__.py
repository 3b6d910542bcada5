"""DataFrame operators: single-pass KPI tallies, calendars, roster measures,
current task state, global row positions and exact quantiles, and
data-quality profiles."""
