"""The reports: zone profile, city reach, clustering, bot ranking, graph, tweet and data-quality reports."""
