"""The warehouse's tables and the jobs that build, test and report on them.

Every area has a module ``queries`` with its ready-to-run jobs. They take a session and
``source_dir``, a folder of ``<table>.parquet`` inputs, and return a DataFrame. Jobs that store
tables also take ``target``, which defaults to a new folder in the cluster's scratch space.
"""
