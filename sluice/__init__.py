"""sluice: ingestion, cleaning and matching jobs on Apache Spark.

Four families of jobs, all written against the public DataFrame, SQL and
Structured Streaming APIs:

* change-data-capture (CDC): raw change messages to bronze, silver, current
  state, history and monitoring reports (``sluice.plans.cdc_jobs``);
* config-driven file flows: landed CSV files to bronze with rescued values,
  silver with select expressions and quality rules (``sluice.plans.flow_jobs``);
* REST ingestion: URL lists fetched in parallel with bounded retries, as a
  data source and as a per-row enrichment (``sluice.plans.rest_jobs``);
* entity resolution: embedding similarity join, pluggable pair verification
  and best-match selection (``sluice.plans.entity_jobs``).
"""

__version__ = "0.1.0"
