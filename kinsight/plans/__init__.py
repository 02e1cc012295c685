"""Jobs that write tables: profile refresh, exposure loads, segment refreshes,
the discovery session and the quality report."""
