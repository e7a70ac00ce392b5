"""Distributed classifier training, model selection and reporting."""
