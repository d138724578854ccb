"""End-to-end jobs: collect features, train and evaluate, detect, report SLOs."""
