"""The analyses, one module per subject.  Every function takes and returns
lazy DataFrames and never collects."""
