"""DataFrame-to-DataFrame operators over series, features, models and SLOs."""
