"""webkpi: a web-analytics KPI engine on Apache Spark.

It reads raw web-session exports (one row per visit, with serialized device,
location, traffic-source, totals and hit columns), decodes them without
executing any input, and computes a balanced scorecard of revenue,
conversion, visits, visit time, retention and bounce reports, together with
data-quality, content, merchandising, streaming and modelling jobs.

Modules:

* :mod:`webkpi.sources` - export batches, CSV reports, the shared work folder;
* :mod:`webkpi.functions` - column functions (measures, rates, literal decoding);
* :mod:`webkpi.operators` - decoding, sequencing, quantiles, dedup, graphs;
* :mod:`webkpi.plans` - the reports and jobs built from them;
* :mod:`webkpi.streaming` - the same reports kept current over arriving rows;
* :mod:`webkpi.jobs` - one runnable function per job, taking the table folder.
"""

__version__ = "0.1.0"
