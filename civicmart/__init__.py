"""civicmart: a PySpark engine for city service-request data.

It lands a changing feed of service requests, upserts it into a keyed table,
cleans it into a staging view, rebuilds four marts (daily volume, resolution
time, open backlog and feed health), evaluates a configured data-quality suite
with anomaly scores, and produces the dashboard report datasets.  Every step is
a DataFrame function, so Catalyst plans the whole chain and the same code runs
on a laptop or a cluster.
"""

__all__ = ["schema"]
