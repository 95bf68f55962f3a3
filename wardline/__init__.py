"""wardline: hospital readmission analytics on Spark.

The package turns raw health-record tables (patients, encounters and their
clinical child tables) into a labelled 30-day readmission dataset, trains and
evaluates class-weighted classifiers, explains them with gain importance and
TreeSHAP, and audits their error rates across demographic groups.

Layout:

* ``sources``   - reading raw tables by name with declared types; CSV, JSON,
  Parquet and model stores.
* ``functions`` - column expressions (length of stay, age, age bands, parsing).
* ``operators`` - DataFrame-to-DataFrame building blocks (cohort, skew-safe
  timeline windows, child counts, episodes, chains, search, exact split).
* ``plans``     - whole jobs: the dataset build, summaries, features, models,
  metrics, fairness, explanations, validation and incremental merge.
* ``streaming`` - Structured Streaming versions of the dataset and its counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
