"""Product analytics: version history, pricing and market basket analysis."""
