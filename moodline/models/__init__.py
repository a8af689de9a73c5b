"""Sentiment model training, scoring, persistence, updates and evaluation."""
