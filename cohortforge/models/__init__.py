"""Embedding and clustering models. Each task aggregates its own points; only model parameters are collected."""
