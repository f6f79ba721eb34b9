"""Dish images: file and manifest ingestion, preprocessing, and linear models."""
