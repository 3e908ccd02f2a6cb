"""Road-sensor messages: cleaning, windowed metrics, live gauges, feed audits and models."""
