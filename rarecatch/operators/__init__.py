"""DataFrame-to-DataFrame operators: cleaning, sampling, features, scoring and reports."""
