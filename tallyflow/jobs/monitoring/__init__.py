"""Monitoring jobs for scraped gauge samples: dashboard panels, resampling and target health."""
