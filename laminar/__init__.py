"""laminar: layered (raw, silver, gold) batch pipelines on Spark whose results can be checked.

The package is organised by what the code works on:

* ``sources``   - reading the claim feed, policy extracts, logs and seed copies;
* ``functions`` - column expressions (value text, row hashes, fingerprints, rule predicates);
* ``operators`` - DataFrame-to-DataFrame building blocks (incremental filters, merges,
  checks, quarantine, reconciliation, audit rows, latest state, sampling, estimates);
* ``plans``     - the insurance pipeline and reports built from those operators, plus the
  catalog-backed warehouse the pipeline writes to;
* ``streaming`` - Structured Streaming versions of the claim-feed jobs.
"""

__version__ = "0.1.0"
