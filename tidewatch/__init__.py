"""tidewatch: security-log analytics on Spark.

Raw log lines (web access logs, SSH auth syslog, honeypot logs, firewall CSV
exports and scorer JSON lines) become typed event tables, windowed behaviour
features, Isolation Forest detectors, rule-pack tags and monitoring reports,
all as DataFrame-in, DataFrame-out jobs that run the same on a laptop and on a
cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
