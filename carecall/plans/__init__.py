"""The follow-up jobs: whole plans over the tracker tables, each returning DataFrames."""
