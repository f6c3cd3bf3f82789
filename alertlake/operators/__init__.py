"""DataFrame -> DataFrame operators: the alert transform, the incremental-load
rules, zone dimension handling, analytics, interval sweeps, supersession
chains, data-quality reports and approximate summaries."""
