"""DataFrame operators: the reconciliation rules, snapshot handling, the curated-book
merge, audit rows, data-quality profiles, BI aggregates and sketches."""
