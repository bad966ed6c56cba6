"""DataFrame-to-DataFrame operators: cleaning, KPIs, growth, the mart and its analyses."""
