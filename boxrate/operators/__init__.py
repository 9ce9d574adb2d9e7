"""DataFrame-to-DataFrame jobs: staging, pricing, lookups, checks and analytics."""
