"""Reading, validating and writing the raw tables.

``tables`` reads a folder of ``<table>.parquet`` inputs; ``files`` reads the
original layouts (annotation and assignment CSV files, bag folders of image
files, per-run metric files) into the same tables and saves fitted runs;
``sinks`` writes versioned snapshots and prediction files.
"""
