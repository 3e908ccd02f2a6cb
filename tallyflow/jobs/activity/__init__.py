"""Jobs that process ingested media-player logs and content catalog snapshots."""
