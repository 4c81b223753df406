"""bagspark: multiple-instance analytics on Spark.

A labelled entity (a *bag*, such as a patient) owns a variable number of
unlabelled instances (images, embeddings, per-image scores).  The package
cleans and joins bag and instance tables, profiles and pools bags, makes
reproducible stratified splits, transforms image tables, fits and scores
bag-level models, and compares cohorts and training runs -- all as Spark
DataFrame jobs that partition and shuffle on the bag key.

Subpackages:

* ``functions``  -- Column expressions (dates, gender flags, paths, hashes).
* ``sources``    -- reading, validating and writing the raw tables.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``plans``      -- end-to-end jobs over a folder of tables.
* ``streaming``  -- incremental versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
