"""The cash-machine feed: schema, star model, reports, checks, landing, models and runnable jobs."""
