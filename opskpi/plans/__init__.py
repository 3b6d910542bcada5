"""Reports and jobs composed from the operators: the four team scorecards,
their component KPIs, workflow analytics and scheduled runs."""
