"""Readers and writers: raw samples, query-API answers, labelled runs, models."""
