"""DataFrame-to-DataFrame operators: cleaning, validation, modeling, scoring, reports."""
