"""Jobs: ready-to-run reports, loads, merges, the report suite and incremental KPIs."""
