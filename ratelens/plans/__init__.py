"""The jobs, grouped by subject, each beside the reference SQL it is tested against."""
