"""civicsift: Spark jobs that clean raw council returns and audit their quality.

The package turns raw, all-text council tables (regions, councils, infrastructure
spending, road surveys, deprivation scores, the project register and its update
feed) into typed clean tables, and answers the audit and analysis questions a
data team asks of them.  Every job is a lazy DataFrame plan built from Spark
built-in expressions so that Catalyst can prune, push down and fuse it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
